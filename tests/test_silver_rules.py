"""Hand-computed silver cases: measures, grades, newest-value rules and key normalization."""

import datetime as dt
import math

import pytest

from ledgerlake.operators.wide import CORE_METRICS
from ledgerlake.plans.silver import silver_statements
from tests.builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements

TS1 = "2025-02-01T00:00:00.000000"
TS2 = "2025-03-01T00:00:00.000000"


def silver_row(spark, metrics, **options):
    objs = listing(spark, [(key("AAA"), body("AAA", TS1, **split_statements(metrics)), "2025-02-01")])
    lookup = spark.createDataFrame([("AAA", "Technology")], LOOKUP_SCHEMA)
    rows = silver_statements(objs, lookup, **options).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12)


def changed(**kv):
    m = dict(BASE)
    for k, v in kv.items():
        name = k.replace("_", " ")
        if v is ...:
            m.pop(name, None)
        else:
            m[name] = v
    return m


NAN = float("nan")
CASES = [
    ("none", changed(), {}, (300, 0.4, 0.3, 150, 800, "CLEAN")),
    ("ebitda absent", changed(EBITDA=...), {}, (250, 0.4, 0.25, 150, 800, "CLEAN")),
    ("d&a absent", {k: v for k, v in BASE.items() if k != "Depreciation And Amortization"}, {},
     (300, 0.4, 0.3, 150, 800, "CLEAN")),
    ("both absent", {k: v for k, v in BASE.items() if k not in ("EBITDA", "Depreciation And Amortization")}, {},
     (None, 0.4, None, 150, 800, "PARTIAL")),
    ("ebitda nan", changed(EBITDA=NAN), {}, (NAN, 0.4, NAN, 150, 800, "PARTIAL")),
    ("ebitda nan as null", changed(EBITDA=NAN), {"nan_as_null": True}, (250, 0.4, 0.25, 150, 800, "CLEAN")),
    ("revenue zero", {**BASE, "Total Revenue": 0}, {}, (300, None, None, 150, 800, "INVALID")),
    ("revenue null", {**BASE, "Total Revenue": None}, {}, (300, None, None, 150, 800, "INVALID")),
    ("revenue nan", {**BASE, "Total Revenue": NAN}, {}, (300, NAN, NAN, 150, 800, "INVALID")),
    ("revenue negative", {**BASE, "Total Revenue": -1000}, {}, (300, -0.4, -0.3, 150, 800, "INVALID")),
    ("revenue zero debt null", {**BASE, "Total Revenue": 0, "Total Debt": None}, {},
     (300, None, None, 150, None, "INVALID")),
    ("capex negative", {**BASE, "Capital Expenditure": -250}, {}, (300, 0.4, 0.3, 650, 800, "CLEAN")),
    ("capex negative option", {**BASE, "Capital Expenditure": -250}, {"capex_sign": "negative"},
     (300, 0.4, 0.3, 150, 800, "CLEAN")),
    ("capex absent fcf reported",
     {**{k: v for k, v in BASE.items() if k != "Capital Expenditure"}, "Free Cash Flow": 150}, {},
     (300, 0.4, 0.3, None, 800, "PARTIAL")),
    ("capex absent prefer reported",
     {**{k: v for k, v in BASE.items() if k != "Capital Expenditure"}, "Free Cash Flow": 150},
     {"prefer_reported": True}, (300, 0.4, 0.3, 150, 800, "PARTIAL")),
]


@pytest.mark.parametrize("name,metrics,options,expected", CASES, ids=[c[0] for c in CASES])
def test_measures_and_grade(spark, name, metrics, options, expected):
    row = silver_row(spark, metrics, **options)
    got = (row["ebitda"], row["gross_margin"], row["ebitda_margin"], row["free_cash_flow"], row["net_debt"])
    assert all(same(g, e) for g, e in zip(got, expected[:5])), got
    assert row["data_quality_flag"] == expected[5]


def test_integer_amounts_and_partial_document(spark):
    # Only income, balance and cash-flow lines of the documented example; integer amounts.
    parts = {"income_statement": {"2024-12-31": {"Total Revenue": 1000, "Net Income": 200, "EBITDA": 300}},
             "balance_sheet": {"2024-12-31": {"Total Assets": 5000, "Total Liab": 2500}},
             "cash_flow": {"2024-12-31": {"Operating Cash Flow": 400, "Free Cash Flow": 150}}}
    objs = listing(spark, [(key("FAKE", 2024), body("FAKE", "2024-11-05T12:00:00", **parts), "2024-11-05")])
    row = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()[0]
    assert (row.ebitda, row.gross_margin, row.ebitda_margin, row.free_cash_flow, row.net_debt) == (
        300, None, 0.3, None, None)
    assert row.data_quality_flag == "PARTIAL" and row.sector is None


@pytest.mark.parametrize("newer,expected", [({"Total Revenue": 1100}, 1100), ({"Total Revenue": None}, None),
                                            ({"Gross Profit": 1}, 1000)])
def test_newest_value_per_metric(spark, newer, expected):
    old = body("AAA", TS1, income_statement={"2024-12-31": {"Total Revenue": 1000}})
    new = body("AAA", TS2, income_statement={"2024-12-31": newer})
    objs = listing(spark, [(key("AAA", 2024), old, "2025-02-01"), (key("AAA", 2025), new, "2025-03-01")])
    row = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()[0]
    assert row.total_revenue == expected


@pytest.mark.parametrize("income,expected", [(200, 200), (float("nan"), 210)])
def test_same_metric_in_two_statements(spark, income, expected):
    doc = body("AAA", TS1, income_statement={"2024-12-31": {"Net Income": income}},
               cash_flow={"2024-12-31": {"Net Income": 210}})
    objs = listing(spark, [(key("AAA"), doc, "2025-02-01")])
    assert silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()[0].net_income == expected


def test_document_with_timestamp_beats_null_timestamp(spark):
    a = body("AAA", None, income_statement={"2024-12-31": {"Total Revenue": 5}})
    b = body("AAA", "2020-01-01T00:00:00.000000", income_statement={"2024-12-31": {"Total Revenue": 7}})
    objs = listing(spark, [("k1", a, "2025-02-01"), ("k2", b, "2025-02-01")])
    assert silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()[0].total_revenue == 7


def test_period_keys_and_metric_names(spark):
    doc = body("AAA", TS1, income_statement={
        "2024-09-30": {"Total Revenue": 1, "Net  PPE": 2},
        "2024-09-30 00:00:00": {"R&D Exp.": 3, "Sector": 4},
        "TTM": {"Total Revenue": 9}})
    objs = listing(spark, [(key("AAA"), doc, "2025-02-01")])
    rows = {r.date: r for r in silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()}
    assert set(rows) == {None, dt.date(2024, 9, 30)}
    q3 = rows[dt.date(2024, 9, 30)].asDict()
    assert q3["fiscal_quarter"] == 3 and q3["year"] == 2024
    assert (q3["net__ppe"], q3["r&d_exp."], q3["metric_sector"]) == (2, 3, 4)
    assert rows[None].total_revenue == 9 and rows[None].fiscal_quarter is None


def test_absent_null_or_empty_statements_give_no_facts(spark):
    doc = body("AAA", TS1, income_statement={"2024-12-31": {"Total Revenue": 1}}, balance_sheet=None,
               cash_flow={})
    objs = listing(spark, [(key("AAA"), doc, "2025-02-01")])
    row = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()[0]
    assert row.total_revenue == 1 and row.total_debt is None


def test_unknown_ticker_keeps_row_with_null_sector(spark):
    objs = listing(spark, [(key("ZZZ"), body("ZZZ", TS1, **split_statements(BASE)), "2025-02-01")])
    lookup = spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA)
    rows = silver_statements(objs, lookup).collect()
    assert len(rows) == 1 and rows[0].sector is None


def test_no_documents_gives_no_rows_with_all_columns(spark):
    objs = listing(spark, [])
    out = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA))
    assert out.count() == 0
    for c in ("ticker", "date", "fiscal_quarter", "sector", "gross_margin", "ebitda_margin", "free_cash_flow",
              "net_debt", "data_quality_flag", "year", *CORE_METRICS):
        assert c in out.columns


def test_metric_discovery_refuses_an_unbounded_pivot(spark):
    import pytest as _pytest

    from ledgerlake.operators.wide import metric_names

    names = spark.createDataFrame([(f"m{i}",) for i in range(30)], "metric_name string")
    assert len(metric_names(names, max_names=30)) == 30
    with _pytest.raises(ValueError):
        metric_names(names, max_names=29)
