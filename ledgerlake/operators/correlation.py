"""Return correlations between same-sector tickers, computed block by block.

Correlating every pair of tickers in a sector is quadratic by definition.  The
work is split into blocks of tickers: every (block, block) pair of a sector is
one task that pivots its tickers' returns into a date x ticker matrix and
correlates the columns with vectorized pandas code.  A task emits only what
the reports need -- each ticker's three best peers and a spanning forest of
the strong-correlation edges -- so no row per ticker pair is ever created and
the shuffled data grows with tickers times blocks, not with pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


BLOCK_TICKERS = 256

CANDIDATE_SCHEMA = "kind string, ticker string, peer string, corr double, common long"


def sector_returns(returns: DataFrame, lookup: DataFrame, year: int = 2026) -> DataFrame:
    """(sector, ticker, trade_date, daily_return) for one calendar year, tickers with a sector."""
    dim = lookup.select("ticker", "sector")
    r = returns.where((F.year("trade_date") == year) & F.col("daily_return").isNotNull())
    return r.join(dim, "ticker", "inner").select("sector", "ticker", "trade_date", "daily_return")


def _blocks(series: DataFrame, block_tickers: int) -> tuple[DataFrame, DataFrame]:
    """Assign every ticker a block within its sector and list the block pairs (i <= j)."""
    tickers = series.select("sector", "ticker").distinct()
    per_sector = Window.partitionBy("sector")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)).over(per_sector) / block_tickers)).cast("int")
    tickers = tickers.select("sector", "ticker", n_blocks.alias("nb")).withColumn(
        "block", F.pmod(F.xxhash64("ticker"), F.col("nb")).cast("int"))
    pairs = tickers.select("sector", "nb").distinct().select(
        "sector", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bi"), "nb").select(
        "sector", "bi", F.explode(F.sequence(F.col("bi"), F.col("nb") - 1)).alias("bj"))
    return tickers.select("sector", "ticker", "block"), pairs


def _pair_task(min_common: int, top: int, edge_corr: float):
    """The per block-pair function; self-contained so Python workers need no package import."""

    def spanning_edges(a, b):
        """Edges of a spanning forest of the graph given by edge lists ``a``-``b``."""
        parent = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        kept = []
        for x, y in zip(a.tolist(), b.tolist()):
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[rx] = ry
                kept.append((x, y))
        return kept

    def run(key, pdf):
        bi, bj = int(key[1]), int(key[2])
        mat = pdf.pivot_table(index="trade_date", columns="ticker", values="daily_return", aggfunc="first")
        names = np.asarray(mat.columns, dtype=object)
        block_of = pdf.drop_duplicates("ticker").set_index("ticker")["block"].reindex(names).to_numpy()
        corr = mat.corr(min_periods=min_common).to_numpy()
        flat = (mat.nunique() <= 1).to_numpy()
        corr[flat, :] = np.nan
        corr[:, flat] = np.nan
        present = (~mat.isna()).to_numpy().astype(np.float64)
        common = present.T @ present
        i, j = np.nonzero(~np.isnan(corr))
        cross = (i != j) & (((block_of[i] == bi) & (block_of[j] == bj)) | ((block_of[i] == bj) & (block_of[j] == bi)))
        i, j = i[cross], j[cross]
        if len(i) == 0:
            return pd.DataFrame(columns=["kind", "ticker", "peer", "corr", "common"])
        cand = pd.DataFrame({"ticker": names[i], "peer": names[j], "corr": corr[i, j],
                             "common": common[i, j].astype("int64")})
        cand = cand.sort_values(["ticker", "corr", "peer"], ascending=[True, False, True])
        best = cand.groupby("ticker", sort=False).head(top).assign(kind="peer")
        strong = cand[(cand["corr"] >= edge_corr) & (cand["ticker"] < cand["peer"])]
        forest = spanning_edges(strong["ticker"].to_numpy(), strong["peer"].to_numpy())
        edges = pd.DataFrame(forest, columns=["ticker", "peer"]).assign(kind="edge", corr=np.nan, common=0)
        return pd.concat([best, edges], ignore_index=True)[["kind", "ticker", "peer", "corr", "common"]]

    return run


def correlation_candidates(series: DataFrame, min_common: int = 60, top: int = 3, edge_corr: float = 0.6,
                           block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Per block pair: each ticker's best ``top`` peers and a spanning forest of strong edges."""
    tickers, pairs = _blocks(series, block_tickers)
    with_block = series.join(tickers, ["sector", "ticker"], "inner")
    left = with_block.join(pairs, (with_block.sector == pairs.sector) & (with_block.block == pairs.bi), "inner") \
        .select(with_block.sector, "bi", "bj", "ticker", "block", "trade_date", "daily_return")
    right = with_block.join(pairs, (with_block.sector == pairs.sector) & (with_block.block == pairs.bj)
                            & (pairs.bi != pairs.bj), "inner") \
        .select(with_block.sector, "bi", "bj", "ticker", "block", "trade_date", "daily_return")
    routed = left.unionByName(right)
    return routed.groupBy("sector", "bi", "bj").applyInPandas(_pair_task(min_common, top, edge_corr),
                                                              CANDIDATE_SCHEMA)


def return_correlation_peers(candidates: DataFrame, top: int = 3) -> DataFrame:
    """Each ticker's ``top`` peers by correlation (ties by peer ticker)."""
    peers = candidates.where(F.col("kind") == "peer")
    w = Window.partitionBy("ticker").orderBy(F.desc("corr"), F.asc("peer"))
    ranked = peers.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("ticker", "rank", "peer", "corr", "common")


def connected_components(spark: SparkSession, edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(vertex, component): the smallest vertex reachable from each vertex of an undirected graph.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label.  Rounds repeat until no label changes; lineage is cut with
    ``checkpoint()`` in the session's checkpoint folder.
    """
    from ..session import work_dir

    work_dir(spark)
    ways = F.array(*(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("ticker", "peer"), ("peer", "ticker"))))
    both = edges.select(F.explode(ways).alias("edge")).select("edge.*").distinct()
    both = both.checkpoint()
    labels = both.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        via_edges = both.join(labels.withColumnRenamed("v", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("nl")).withColumnRenamed("dst", "v")
        step = labels.join(via_edges, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left").select(
            F.col("a.v").alias("v"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
            .alias("label"))
        jumped = jumped.checkpoint() if rounds % checkpoint_every == 0 else jumped.cache()
        before = labels.select("v", F.col("label").alias("old_label"))
        changed = jumped.join(before, "v").where(F.col("label") != F.col("old_label")).limit(1).count()
        labels.unpersist()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("ticker"), F.col("label").alias("component"))


def peer_components(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    edges = candidates.where(F.col("kind") == "edge").select("ticker", "peer")
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("ticker", "component", "size")
