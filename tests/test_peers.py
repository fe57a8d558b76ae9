"""Backtest groups, implied prices and positions, against plain Python."""

import datetime as dt
import math
from statistics import fmean, median

import pytest

from ledgerlake import jobs
from ledgerlake.operators.peers import peer_implied_price, value_backtest
from ledgerlake.operators.ranking import with_positions

from .support import assert_same_rows
from .test_silver_bruteforce import is_num


def good(v):
    return is_num(v) and v > 0


def rank_of(f):
    """The newest value wins; ties go to numbers, then statements, then size."""
    order = {"income": 3, "balance": 2, "cash_flow": 1}[f.statement]
    return f.ingestion_timestamp, is_num(f.value), order, f.value if is_num(f.value) else -math.inf


def brute_backtest(known, facts):
    ends = {}
    for r in known:
        if good(r.close):
            k = r.ticker, r.trade_date.replace(day=1)
            ends[k] = max(ends.get(k, r), r, key=lambda x: x.trade_date)
    months = {}
    for (ticker, month), r in ends.items():
        seen = [f for f in facts if f.metric_name == "ordinary_shares_number" and f.ticker == ticker and f.date == r.period_date and r.period_date
                and f.ingestion_timestamp and f.ingestion_timestamp[:10] <= str(r.trade_date)]
        shares = max(seen, key=rank_of).value if seen else None
        if good(shares) and good(r.revenue):
            after = ends.get((ticker, (month + dt.timedelta(days=31)).replace(day=1)))
            months.setdefault(month, []).append((r.close * shares / r.revenue, ticker, after.close / r.close - 1 if after else None))
    out = []
    for month, rows in months.items():
        rows.sort()
        size, larger = divmod(len(rows), 5)
        for q in range(5):
            n = size + (q < larger)
            part, rows = rows[:n], rows[n:]
            priced = [x for *_, x in part if x is not None]
            if part:
                out.append((month, q + 1, n, len(priced), fmean(priced) if priced else None))
    return out


def test_backtest_equals_brute_force(spark, sf001):
    known, facts = jobs.point_in_time_revenue(spark, sf001).collect(), jobs.normalized_facts(spark, sf001).collect()
    expected = brute_backtest(known, facts)
    assert len(expected) > 100
    assert_same_rows(jobs.value_backtest(spark, sf001).collect(), expected)


def test_groups_of_a_month_use_only_what_was_known(spark):
    day = lambda m, d=28: dt.date(2025, m, d)
    known = [(f"T{i}", day(m), 10.0 + i * m, day(1, 1), 100.0) for i in range(7) for m in (2, 3, 5)] + [("T0", day(2, 27), 99.0, day(1, 1), 1.0), ("T0", day(4), -1.0, None, None)]
    facts = [(f"T{i}", day(1, 1), "ordinary_shares_number", "2025-01-05T00:00:00", "balance", 10.0) for i in range(7)]
    facts += [("T0", day(1, 1), "ordinary_shares_number", "2025-03-01T00:00:00", "balance", 1000.0)]  # known from March on
    known = spark.createDataFrame(known, "ticker string, trade_date date, close double, period_date date, revenue double")
    facts = spark.createDataFrame(facts, "ticker string, date date, metric_name string, ingestion_timestamp string, statement string, value double")
    got = value_backtest(known, facts)
    assert_same_rows(got.collect(), brute_backtest(known.collect(), facts.collect()))
    assert sorted(r.members for r in got.where("month = '2025-02-01'").collect()) == [1, 1, 1, 2, 2]
    assert value_backtest(known.limit(0), facts).count() == 0


VALUED = ("ticker string, date date, close double, shares double, ev_to_ebitda double, pe_ratio double, sector string, year int, "
          "ebitda double, net_debt double, net_income double")


def brute_peers(rows):
    out = []
    for r in rows:
        if r.sector is None:
            continue
        others = [o for o in rows if o.sector == r.sector and o.year == r.year and o.ticker != r.ticker]
        ev, pe = ([o[c] for o in others if o[c] is not None] for c in ("ev_to_ebitda", "pe_ratio"))
        mid_ev, mid_pe = (median(v) if v else None for v in (ev, pe))
        by_ebitda = (mid_ev * r.ebitda - r.net_debt) / r.shares if ev and good(r.shares) and good(r.ebitda) and is_num(r.net_debt) else None
        by_earnings = mid_pe * r.net_income / r.shares if pe and good(r.shares) and good(r.net_income) else None
        out.append((r.ticker, r.date, r.sector, r.year, r.close, len(ev), mid_ev, by_ebitda, len(pe), mid_pe, by_earnings))
    return out


def test_implied_prices_equal_brute_force(spark):
    nan = float("nan")
    rows = [(f"T{i % 17}", dt.date(2024, 1 + i // 17, 28), None if i % 9 == 0 else 5.0, [3.0, 0.0, nan, None, 2.0][i % 5], None if i % 4 == 0 else float(i * 7 % 11),
             None if i % 3 else float(i), [None, "Even", "Odd", "Odd"][i % 4], 2023 + i % 2, [7.0, -1.0, nan, 2.0][i % 4], [1.0, None, 9.0][i % 3], float(i % 6)) for i in range(90)]
    rows += [("ONLY", dt.date(2024, 1, 1), 1.0, 1.0, 4.0, 4.0, "Single", 2024, 1.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, VALUED)
    assert_same_rows(peer_implied_price(frame).collect(), brute_peers(frame.collect()))
    assert peer_implied_price(frame.limit(0)).count() == 0


def test_implied_prices_cover_every_valued_company(spark, sf001):
    valued = jobs.valuation_multiples(spark, sf001).join(jobs.silver(spark, sf001).select("ticker", "date", "sector", "year", "ebitda", "net_debt", "net_income"), ["ticker", "date"])
    assert_same_rows(jobs.peer_implied_price(spark, sf001).collect(), brute_peers(valued.collect()))


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_in_groups_across_tasks(spark, partitions):
    rows = spark.range(500).selectExpr("id % 3 as g", "id * 37 % 500 as v").repartition(partitions)
    got = {(r.g, r.v): (r.position, r.members) for r in with_positions(rows, ["g"], ["v"]).collect()}
    groups = {g: sorted(v for h, v in got if h == g) for g in range(3)}
    assert got == {(g, v): (i + 1, len(of)) for g, of in groups.items() for i, v in enumerate(of)} and len(got) == 500
