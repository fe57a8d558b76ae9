"""Reports over facts with small inputs and results worked out by hand."""

import datetime as dt

from ledgerlake.operators import analytics, facts

from .builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements

DAY = dt.date(2024, 12, 31)


def test_capex_sign(spark):
    cases = {"SUB": (400.0, 250.0, 150.0), "ADD": (400.0, -250.0, 150.0), "ZERO": (400.0, 0.0, 400.0), "NONE": (400.0, 250.0, 390.0), "NAN": (400.0, float("nan"), 1.0)}
    names = ("operating_cash_flow", "capital_expenditure", "free_cash_flow")
    rows = [(t, DAY, n, v) for t, values in cases.items() for n, v in zip(names, values, strict=True)]
    rows.append(("HALF", DAY, "free_cash_flow", 1.0))
    got = analytics.capex_sign_check(spark.createDataFrame(rows, "ticker string, date date, metric_name string, value double")).collect()
    assert {r.ticker: (r.subtract, r.add, r.matches) for r in got} == {
        "SUB": (150.0, 650.0, "subtract"), "ADD": (650.0, 150.0, "add"), "ZERO": (400.0, 400.0, "subtract"), "NONE": (150.0, 650.0, "neither")}


def test_margin_quartiles(spark):
    rows = [("T%d" % i, DAY, "Energy", 2024, i / 100) for i in range(1, 101)]
    silver = spark.createDataFrame(rows, "ticker string, date date, sector string, year int, ebitda_margin double")
    (r,) = analytics.approx_margin_quantiles(silver).collect()
    assert (r.sector, r.year, r.n, r.p25, r.p50, r.p75) == ("Energy", 2024, 100, 0.25, 0.5, 0.75)


def test_facts_carry_the_sector_or_null(spark):
    objects = listing(spark, [(key(t), body(t, "2025-02-01T00:00:00.000000", **split_statements(BASE)), "2025-02-01") for t in ("AAA", "BBB")])
    got = facts.facts_with_sector(objects, spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA)).collect()
    assert {(r.ticker, r.sector) for r in got} == {("AAA", "Energy"), ("BBB", None)}
    assert {(r.ticker, r.value) for r in got if r.metric_name == "total_revenue"} == {("AAA", 1000.0), ("BBB", 1000.0)}
