"""Queries without reference SQL, checked against brute force on small built rows and the landed tables."""

import datetime as dt
import itertools
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import approx, correlation
from ledgerlake.plans.refresh import BronzeRefresher
from ledgerlake.plans.silver import silver_statements
from tests.builders import LOOKUP_SCHEMA, body, key, listing


def brute_peers(series: pd.DataFrame, min_common=60, top=3):
    out = {}
    for sector, g in series.groupby("sector"):
        mat = g.pivot(index="trade_date", columns="ticker", values="daily_return")
        for a, b in itertools.permutations(mat.columns, 2):
            both = mat[[a, b]].dropna()
            if len(both) < min_common or both[a].nunique() == 1 or both[b].nunique() == 1:
                continue
            out.setdefault(a, []).append((b, float(np.corrcoef(both[a], both[b])[0, 1]), len(both)))
    ranked = {}
    for t, peers in out.items():
        peers.sort(key=lambda p: (-p[1], p[0]))
        ranked[t] = peers[:top]
    return ranked


def test_correlation_peers_match_brute_force_with_several_blocks(spark):
    rng = np.random.default_rng(7)
    dates = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    base = rng.normal(0, 0.01, len(dates))
    rows = []
    for i in range(14):
        sector = "Energy" if i < 9 else "Healthcare"
        noise = rng.normal(0, 0.01, len(dates))
        mix = base * (i % 4) + noise
        for d, r in zip(dates, mix):
            if (i == 3 and d.day % 5 == 0) or (i == 5 and d.month == 3):
                continue  # holes, so pairs have different common dates
            rows.append((sector, f"T{i:02d}", d, float(r)))
    rows += [("Energy", "FLAT", d, 0.001) for d in dates]  # constant returns: never a peer
    series = spark.createDataFrame(rows, "sector string, ticker string, trade_date date, daily_return double")
    cands = correlation.correlation_candidates(series, block_tickers=3)
    got = {}
    for r in correlation.return_correlation_peers(cands).collect():
        got.setdefault(r.ticker, []).append((r.rank, r.peer, r.corr, r.common))
    expected = brute_peers(series.toPandas())
    assert set(got) == set(expected)
    for t, peers in expected.items():
        mine = sorted(got[t])
        assert [p[1] for p in mine] == [p[0] for p in peers]
        assert np.allclose([p[2] for p in mine], [p[1] for p in peers], rtol=1e-9)
        assert [p[3] for p in mine] == [p[2] for p in peers]


def test_connected_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "c"), ("g", "h"), ("h", "i"), ("i", "j"), ("j", "k")]
    df = spark.createDataFrame(edges, "ticker string, peer string")
    got = {r.ticker: r.component for r in correlation.connected_components(spark, df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "f": "a", "d": "d", "e": "d",
                   "g": "g", "h": "g", "i": "g", "j": "g", "k": "g"}


def test_peer_components_edges_agree_with_brute_force(spark, sf001):
    comps = jobs.peer_components(spark, sf001).collect()
    series = correlation.sector_returns(jobs.daily_returns(spark, sf001),
                                        spark.read.parquet(os.path.join(sf001, "sector_lookup.parquet"))).toPandas()
    strong = set()
    for sector, g in series.groupby("sector"):
        mat = g.pivot(index="trade_date", columns="ticker", values="daily_return")
        for a, b in itertools.combinations(mat.columns, 2):
            both = mat[[a, b]].dropna()
            if len(both) >= 60 and both[a].nunique() > 1 and both[b].nunique() > 1:
                if np.corrcoef(both[a], both[b])[0, 1] >= 0.6:
                    strong |= {a, b}
    assert {r.ticker for r in comps} == strong


def test_heavy_tickers_bounds_against_exact_counts(spark, sf001):
    prices = spark.read.parquet(os.path.join(sf001, "provider_prices.parquet"))
    exact = {r.ticker: r["count"] for r in prices.groupBy("ticker").count().collect()}
    n = sum(exact.values())
    got = {r.ticker: r.est_rows for r in approx.approx_heavy_tickers(prices).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n


def test_distinct_tickers_per_day_within_bounds(spark, sf001):
    prices = spark.read.parquet(os.path.join(sf001, "provider_prices.parquet"))
    exact = {r.trade_date: r.n for r in prices.groupBy(F.to_date(F.substring("bar_time", 1, 10)).alias("trade_date"))
             .agg(F.countDistinct("ticker").alias("n")).collect()}
    got = {r.trade_date: r.tickers for r in approx.approx_distinct_tickers_daily(prices).collect()}
    assert set(got) == set(exact)
    within5 = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d] - exact[d]) <= 0.10 * exact[d] for d in exact)


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    a = jobs.audit_sample(spark, sf001, k=2, seed=3)
    b = jobs.audit_sample(spark, sf001, k=2, seed=3)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    silver = jobs.silver(spark, sf001)
    sizes = {(r.sector, r.data_quality_flag): r["count"] for r in silver.groupBy("sector", "data_quality_flag").count().collect()}
    got = {}
    for r in a.collect():
        got[(r.sector, r.data_quality_flag)] = got.get((r.sector, r.data_quality_flag), 0) + 1
    assert got == {k: min(2, m) for k, m in sizes.items()}


def test_incremental_refresh_equals_full_rebuild(spark):
    ts = ["2025-01-0%dT00:00:00.000000" % i for i in range(1, 6)]
    rows = [
        (key("AAA", 2024), body("AAA", ts[0], income_statement={"2024-12-31": {"Total Revenue": 1, "X": 1}}), "2025-01-01"),
        (key("BBB", 2024), body("BBB", ts[1], income_statement={"2024-12-31": {"Total Revenue": 2}}), "2025-01-02"),
        (key("CCC", 2024), "[]", "2025-01-02"),
        # later arrivals: a restatement, a replaced version that drops a period, a late older snapshot
        (key("AAA", 2025), body("AAA", ts[3], income_statement={"2024-12-31": {"Total Revenue": 10}}), "2025-02-01"),
        (key("BBB", 2024), body("BBB", ts[4], income_statement={"2023-12-31": {"Total Revenue": 3}}), "2025-02-02"),
        (key("DDD", 2023), body("AAA", ts[2], income_statement={"2024-12-31": {"Total Revenue": 99}}), "2025-02-03"),
        (key("CCC", 2024), body("CCC", ts[2], income_statement={"2024-12-31": {"Total Revenue": 5}}), "2025-02-04"),
    ]
    objs = listing(spark, rows)
    lookup = spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA)
    refresher = BronzeRefresher(spark, tempfile.mkdtemp(prefix="refresh-"), lookup, alerts=True)
    cut = dt.datetime(2025, 2, 1)
    refresher.apply(objs.where(F.col("last_modified") < cut))
    refresher.apply(objs.where(F.col("last_modified") >= cut))
    refresher.apply(objs.where(F.col("last_modified") >= cut))  # a repeated delivery changes nothing
    cols = ["ticker", "date", "sector", "total_revenue", "data_quality_flag", "year"]
    full = sorted(tuple(r) for r in silver_statements(objs, lookup).select(*cols).collect())
    inc = sorted(tuple(r) for r in refresher.current_silver().select(*cols).collect())
    assert inc == full
    assert refresher.current_rejects().count() == 0
    alerts = refresher.current_alerts().collect()
    assert [(a.old_value, a.new_value) for a in sorted(alerts, key=lambda a: a.new_timestamp)] == [(1, 99), (99, 10)]
