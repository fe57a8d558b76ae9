"""URL filtering: explicit rules first, then the reputation of the host.

A host's reputation is the share of bad pages expected on it.  Few pages of a host
are labelled, so its share is shrunk towards that of its registered domain, which
is shrunk towards that of its suffix, and this towards the overall share.  Each
step is a beta-binomial posterior whose prior strength is estimated from how much
the groups of that level differ (empirical Bayes).  A host is blocked if even the
lower bound of its posterior exceeds a limit, so an unknown host is never blocked
for lack of evidence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")
#: Suffixes of several labels under which domains are registered.  Callers with a fuller list pass their own.
SUFFIXES = ("ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.hk", "com.mx",
            "com.sg", "com.tr", "com.tw", "edu.au", "gov.au", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.nz", "org.uk")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path-prefix`` -> verdict) that fits, and its verdict; null if none fits.

    A rule fits its own host and all subdomains.  Rules are a small table held by the caller.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return name, verdict


def _with_levels(frame: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Adds suffix (the longest of ``suffixes`` that ``host`` is or ends in, else its last label) and domain (one label more)."""
    host, labels = F.concat(F.lit("."), "host"), F.lit(1)
    for suffix in sorted(set(suffixes), key=lambda s: (s.count("."), s)):
        labels = F.when(host.endswith(f".{suffix}"), F.lit(suffix.count(".") + 1)).otherwise(labels)
    last = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    return frame.withColumns({"domain": last(labels + 1), "suffix": last(labels)})


def _prior_strength(moments: Row, most: float) -> float:
    """The prior's weight in pages: small if the groups' shares differ by more than sampling explains.

    ``seen`` is the weighted spread of the shares, ``sampling`` what it would be if all groups were alike.
    """
    if not moments.room:
        return 1.0
    rho = min(0.5, max(1 / (1 + most), (moments.seen - moments.sampling) / moments.room))
    return 1 / rho - 1


def host_reputation(outcomes: DataFrame, max_strength: float = 1000.0, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """Posterior share of bad pages from labelled pages ``(host string, bad boolean)``.

    Returns one row per suffix, domain and host with a label: level, name, mean, alpha, beta.  Rows with a null
    label or host are left out; without any labels the result is empty.
    """
    hosts = (_with_levels(outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull()), suffixes)
             .groupBy("suffix", "domain", "host").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("k"))).persist()
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0.0)).alias("n"), F.coalesce(F.sum("k"), F.lit(0.0)).alias("k")).first()
    parents, levels = None, []
    for depth, level in enumerate(LEVELS):
        up = LEVELS[depth - 1:depth] if depth else ()
        groups = hosts.groupBy(*up, level).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.join(parents, list(up)) if depth else groups.withColumn("mean", F.lit((total.k + 1) / (total.n + 2)))
        m, p = F.col("mean"), F.col("k") / F.col("n")
        strength = _prior_strength(groups.agg(F.sum(F.col("n") * (p - m) ** 2).alias("seen"), F.sum(m * (1 - m)).alias("sampling"),
                                              F.sum((F.col("n") - 1) * m * (1 - m)).alias("room")).first(), max_strength)
        groups = groups.withColumn("alpha", F.col("k") + strength * m).withColumn("beta", F.col("n") - F.col("k") + strength * (1 - m))
        groups = groups.withColumn("mean", F.col("alpha") / (F.col("alpha") + F.col("beta")))
        levels.append(groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), "mean", "alpha", "beta"))
        parents = groups.select(level, "mean")
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def filter_urls(urls: DataFrame, url: str, rules: dict[str, str], outcomes: DataFrame, limit: float = 0.5, z: float = 1.64,
                suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """``urls`` with host, path, rule, verdict (``allow`` or ``block``) and bad_share.

    Without a fitting rule, a url is blocked if the ``z``-sigma lower bound of the posterior of the nearest known
    level (host, else domain, else suffix) exceeds ``limit``.  Every row stays; a url without a host is allowed.
    """
    host, path = url_parts(F.col(url))
    parts = urls.select(F.struct("*").alias("__row"), host.alias("host"), path.alias("path"))
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    parts = _with_levels(parts.withColumns({"rule": rule, "__verdict": verdict}), suffixes)
    total = F.col("alpha") + F.col("beta")
    low = F.col("mean") - z * F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    scores = host_reputation(outcomes, suffixes=suffixes).select("level", "name", F.struct(F.col("mean").alias("share"), low.alias("low")).alias("score"))
    for level in LEVELS:
        own = scores.where(F.col("level") == level).select(F.col("name").alias(level), F.col("score").alias(f"__{level}"))
        parts = parts.join(own, level, "left")
    score = F.coalesce("__host", "__domain", "__suffix")
    judged = F.when(score["low"] > limit, "block").otherwise("allow")
    added = ("host", "path", "rule", "verdict", "bad_share")
    return parts.select(*(F.col("__row")[c].alias(c) for c in urls.columns if c not in added), "host", "path", "rule",
                        F.coalesce("__verdict", judged).alias("verdict"), score["share"].alias("bad_share"))
