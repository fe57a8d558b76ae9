"""Implied line items and volatility regimes against plain Python.  Companies and returns are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from ledgerlake import jobs
from ledgerlake.operators.completion import IDENTITIES, TERMS, completed_statements, contradictions
from ledgerlake.operators.regimes import best_cut, volatility_regimes

from .support import assert_same_rows
from .test_silver_bruteforce import CORE, is_num


def brute_completion(rows):
    out = []
    for r in rows:
        have, fills, turn = {k: v for k, v in r.asDict().items() if is_num(v if isinstance(v, (float, type(None))) else None)}, [], 0
        while True:
            turn, new = turn + 1, {}
            for number, (total, one, other) in enumerate(IDENTITIES, 1):
                for term, a, b, sign in ((total, one, other, 1), (one, total, other, -1), (other, total, one, -1)):
                    if term not in have and term not in new and a in have and b in have and math.isfinite(have[a] + sign * have[b]):
                        new[term] = (have[a] + sign * have[b], number, turn)
            if not new:
                break
            fills += [(k, *v) for k, v in new.items()]
            have.update({k: v[0] for k, v in new.items()})
        flag = "INVALID" if not have.get("total_revenue", 0) > 0 else "PARTIAL" if any(c not in have for c in CORE) else "CLEAN"
        out += [(r.ticker, r.date, *f, flag) for f in fills]
    return out


def test_completed_statements_equal_brute_force(spark, sf001):
    silver = jobs.silver(spark, sf001)
    expected = brute_completion(silver.collect())
    assert len(expected) > 20
    assert_same_rows(jobs.completed_statements(spark, sf001).collect(), expected)


def test_items_follow_over_several_rounds(spark):
    rng = random.Random(2)
    names = [*TERMS, "cash_and_cash_equivalents", "operating_cash_flow", "capital_expenditure"]
    value = lambda: rng.choice([None, float("nan"), float(rng.randrange(-50, 99)), float(rng.randrange(99)), 1e308])
    rows = [(None if i % 9 == 0 else f"T{i}", None if i % 7 == 0 else dt.date(2024, 1, 1), *(value() for _ in names)) for i in range(300)]
    frame = spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{n} double" for n in names))
    expected = brute_completion(frame.collect())
    assert max(e[5] for e in expected) >= 3
    assert_same_rows(completed_statements(frame).collect(), expected)
    assert completed_statements(frame.limit(0)).count() == 0
    broken = [(r.ticker, r.date, n) for r in frame.collect() for n, (t, a, b) in enumerate(IDENTITIES, 1)
              if all(is_num(r[c]) for c in (t, a, b)) and abs(r[t] - (r[a] + r[b])) > 0.01 * abs(r[t])]
    assert_same_rows(contradictions(frame).select("ticker", "date", "identity").collect(), broken)


def all_cuts(n, shortest, start=0):
    if start == n:
        yield []
    for end in range(start + shortest, n + 1):
        yield from ([start, *rest] for rest in all_cuts(n, shortest, end))


@pytest.mark.parametrize("seed", range(12))
def test_best_cut_equals_trying_all(seed):
    rng = np.random.default_rng(seed)
    squares = (rng.normal(size=13) * np.repeat([0.01, 0.2, 0.0], [5, 4, 4])) ** 2 if seed else np.zeros(13)

    def cost(starts):
        parts = [squares[a:b] for a, b in zip(starts, [*starts[1:], 13])]
        return round(sum(len(p) * math.log(max(p.mean(), 1e-8)) + 2 * math.log(13) for p in parts), 7), len(starts), starts

    assert best_cut(squares, 2) == min(all_cuts(13, 2), key=cost)
    assert best_cut(squares[:1], 2) == []


def test_planted_changes_are_found(spark):
    rng = np.random.default_rng(5)
    first = dt.date(2024, 1, 1)
    rows = [("A", first + dt.timedelta(i), float(rng.normal() * (0.05 if 100 <= i < 160 else 0.01))) for i in range(300)]
    rows += [("A", first - dt.timedelta(1), None), ("A", first - dt.timedelta(2), float("nan")), *(("SHORT", d, x) for _, d, x in rows[:19])]
    found = volatility_regimes(spark.createDataFrame(rows, "ticker string, trade_date date, log_return double").repartition(4)).orderBy("regime").collect()
    assert [(r.ticker, r.regime) for r in found] == [("A", 1), ("A", 2), ("A", 3)] and sum(r.returns for r in found) == 300
    assert all(abs((r.start_date - first).days - at) <= 4 for r, at in zip(found, (0, 100, 160)))
    assert found[1].volatility == pytest.approx(0.05 * 252**0.5, rel=0.3) and found[-1].end_date == first + dt.timedelta(299)
