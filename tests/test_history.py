"""Every past state of silver, against silver rebuilt for single moments.  The documents here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_text
from ledgerlake.operators.history import STATE, first_moment, silver_history
from ledgerlake.plans.silver import silver_as_of, silver_columns

from .builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements
from .support import assert_same_rows

COLUMNS = ("ticker", "date", "sector", *STATE, "year")


def at(history, moment):
    return [tuple(r[c] for c in COLUMNS) for r in history if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)]


def check(spark, objects, lookup, moments):
    history = silver_history(objects, lookup).collect()
    for moment in moments:
        text = moment.strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert_same_rows(at(history, moment), silver_columns(silver_as_of(objects, lookup, text), COLUMNS).collect())
    spans = {}
    for r in history:
        spans.setdefault((r.ticker, r.date), []).append(r)
    for rows in spans.values():
        rows.sort(key=lambda r: r.valid_from)
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to and a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or repr([a[c] for c in STATE]) != repr([b[c] for c in STATE])
    return history


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_silver_of_any_moment(spark, data_root, folder):
    t = lambda name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")
    written = sorted({r[0] for r in t("bronze_objects").select("last_modified").collect()})
    middle = written[len(written) // 2]
    check(spark, t("bronze_objects"), t("sector_lookup"), [middle, middle - dt.timedelta(microseconds=1), dt.datetime(2030, 1, 1)])


def test_restated_vanished_and_late_documents(spark):
    def doc(ts, **changed):
        return body("T", ts, **split_statements(BASE | {k.replace("_", " "): v for k, v in changed.items()}))

    rows = [(key("T", 2024), doc("2024-02-01T00:00:00.000000"), "2024-02-02"),
            (key("T", 2024), doc("2024-02-01T00:00:00.000000"), "2024-02-02"),
            (key("T", 2024), doc("2024-03-01T00:00:00", Total_Revenue=7), "2024-03-02"),
            (key("T", 2024), "not a document", "2024-04-01"),
            (key("T", 2024), doc("2024-05-01T00:00:00.000000"), "2024-05-01"),
            (key("T", 2025), doc("2024-04-15T00:00:00.000000", Total_Revenue=None), "2024-06-01"),
            (key("T", 2026), doc("2024-08-01T12:00:00.000000", Total_Revenue=9), "2024-07-01"),
            (key("T", 2027), doc(None, Total_Revenue=11), "2024-07-01"), (key("T", 2028), doc("soon", Total_Revenue=12), "2024-07-01")]
    lookup = spark.createDataFrame([("T", "Energy")], LOOKUP_SCHEMA)
    days = [dt.datetime(2024, month, day) for month, day in ((2, 2), (4, 1), (7, 1), (8, 2))]
    history = check(spark, listing(spark, rows), lookup, days)
    d = dt.datetime
    assert sorted((r.valid_from, r.valid_to, r.total_revenue) for r in history if r.valid_to) == [
        (d(2024, 2, 2), d(2024, 3, 2), 1000), (d(2024, 3, 2), d(2024, 4, 1), 7), (d(2024, 5, 1), d(2024, 8, 1, 12), 1000)]
    assert [r.total_revenue for r in history if not r.valid_to] == [9]


def test_many_versions_of_two_keys(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(key("T", 2024 + n % 2), body("T", f"{day(n * 7 % 40):%Y-%m-%d}", **split_statements(BASE | {"Total Revenue": n % 5})), day(n)) for n in range(40)]
    check(spark, listing(spark, rows), spark.createDataFrame([], LOOKUP_SCHEMA), [day(n) for n in (0, 22, 39)])


def test_first_moment_of_any_text(spark):
    texts = ["2024-02-01T00:00:00.000000", "2024-02-01", "2024-02-01T00:00:00Z", "2024-13", "2024-02-01T00:00:00.0000001", "", "soon", "9999-12-31T23:59:59.999999"]
    got = [r.m for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(
        utc_text(F.timestamp_micros(first_moment(F.col("t")))).alias("m")).collect()]
    assert got[:6] == ["2024-02-01T00:00:00.000000", "2024-02-01T00:00:00.000000", "2024-02-01T00:00:01.000000", "2025-01-01T00:00:00.000000",
                       "2024-02-01T00:00:00.000001", "0001-01-01T00:00:00.000000"]
    assert got[6].startswith("+") and got[7] == texts[7]  # never, and the last moment of all
