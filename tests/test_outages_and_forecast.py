"""Outages and revenue forecasts against plain Python versions.

Requests, companies and amounts are made up for the tests, unless they come from the tables.
"""

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

from ledgerlake import jobs
from ledgerlake.operators.forecast import next_year_revenue
from ledgerlake.operators.outages import provider_outages
from ledgerlake.streaming.monitors import FETCH_SCHEMA, read_outages, run_outage_log_stream

START = dt.datetime(2025, 3, 1, 5, 50)
GAP = dt.timedelta(minutes=30)


def request(i, at, status, ticker="AAA", run="r1"):
    return i, run, ticker, at, status, None, 1


def plain_outages(rows):
    failed = sorted((r for r in rows if r[4] == "error" and r[3]), key=lambda r: r[3])
    spells = []
    for r in failed:
        if spells and r[3] - spells[-1][-1][3] <= GAP:
            spells[-1].append(r)
        else:
            spells.append([r])
    return [(s[0][3], s[-1][3], len(s), len({r[2] for r in s}), sorted({r[1] for r in s}),
             sum(r[4] != "error" and r[3] is not None and s[0][3] <= r[3] <= s[-1][3] for r in rows)) for s in spells]


def test_outages_equal_plain_version(spark):
    rng = random.Random(5)
    rows = [request(i, START + dt.timedelta(minutes=rng.randrange(20_000) / 2), rng.choice(["error", "error", "ok", "empty"]),
                    rng.choice("ABC"), rng.choice(["r1", "r2"])) for i in range(600)]
    exact = START + dt.timedelta(days=30)
    rows += [request(900, exact, "error"), request(901, exact + GAP, "error"), request(902, exact + 2 * GAP + dt.timedelta(microseconds=1), "error"),
             request(903, exact + GAP, "ok"), request(904, exact + GAP + dt.timedelta(microseconds=1), "ok"), request(905, None, "error")]
    rows += rows[:5]
    got = sorted(map(tuple, provider_outages(spark.createDataFrame(rows, FETCH_SCHEMA)).collect()))
    assert got == plain_outages(rows)
    assert {g[2] for g in got} > {1, 2} and got[-1][2] == 1 and got[-2][5] == 1
    assert provider_outages(spark.createDataFrame([], FETCH_SCHEMA)).count() == 0


def test_late_failure_joins_outages_after_a_restart(spark):
    run = tempfile.mkdtemp(prefix="outages-")
    at = lambda minutes: START + dt.timedelta(minutes=minutes)

    def arrive(*rows):
        spark.createDataFrame(rows, FETCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/source")
        run_outage_log_stream(spark, f"{run}/source", f"{run}/log", f"{run}/checkpoint")
        return sorted((r.started, r.ended, r.failures, r.answered) for r in read_outages(spark, f"{run}/log").collect())

    assert arrive(request(1, at(0), "error"), request(2, at(50), "error"), request(3, at(10), "ok")) == [(at(0), at(0), 1, 0), (at(50), at(50), 1, 0)]
    assert arrive(request(4, at(25), "error")) == [(at(0), at(50), 3, 1)]


def plain_forecasts(rows, market_years=2.0, no_change_years=20.0):
    rows = sorted(r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and 0 < r[2] < math.inf)
    own = defaultdict(list)
    for r in rows:
        own[r[0]].append(r)
    following = {r[:2]: next((n for n in own[r[0]] if 330 <= (n[1] - r[1]).days <= 400), None) for r in rows}
    growths = [(r[0], following[r[:2]][1], max(-math.log(10), min(math.log(10), math.log(following[r[:2]][2] / r[2])))) for r in rows if following[r[:2]]]
    out = {}
    for ticker, date, revenue in rows:
        market = [g for _, known, g in growths if known <= date]
        mine = [g for t, known, g in growths if known <= date and t == ticker]
        expected = (sum(mine) + market_years * sum(market) / (len(market) + no_change_years)) / (len(mine) + market_years)
        after = following[ticker, date]
        out[ticker, date] = (revenue, revenue * math.exp(expected), after and after[1], after and after[2])
    return out


def test_forecasts_equal_plain_version_and_beat_no_change(spark, sf001):
    silver = [tuple(r) for r in jobs.silver_statements(spark, sf001).select("ticker", "date", "total_revenue").collect()]
    day = dt.date(2020, 1, 1)
    silver += [("new", day, 5.0), ("new", day + dt.timedelta(330), 5e9), ("new", day + dt.timedelta(400), 7.0), ("new", day + dt.timedelta(731), math.nan),
               ("new", None, 1.0), (None, day, 1.0), ("zero", day, 0.0), ("none", day, None), ("inf", day, math.inf)]
    frame = spark.createDataFrame(silver, "ticker string, date date, total_revenue double")
    got = {(r.ticker, r.base_date): tuple(r)[2:] for r in next_year_revenue(frame).collect()}
    wanted = plain_forecasts(silver)
    assert got.keys() == wanted.keys()
    for k, (base, predicted, date, actual) in got.items():
        assert (base, date, actual) == (wanted[k][0], wanted[k][2], wanted[k][3])
        assert math.isclose(predicted, wanted[k][1], rel_tol=1e-5)
    known = [g for (ticker, _), g in got.items() if g[3] and ticker != "new"]
    assert sum(abs(math.log(p / a)) for _, p, _, a in known) < sum(abs(math.log(b / a)) for b, _, _, a in known)

    cut = sorted(d for _, d in wanted)[len(wanted) // 2]
    early = {(r.ticker, r.base_date): r.predicted_revenue for r in next_year_revenue(frame.where(f"date <= '{cut}'")).collect()}
    assert early == {k: g[1] for k, g in got.items() if k[1] <= cut}
