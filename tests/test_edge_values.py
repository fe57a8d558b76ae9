"""Hand-computed cases at the edges: time zones, extreme closes, text after a document, stores without rows.

All companies, prices and bodies here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_text
from ledgerlake.operators.ingestion import ingestion_freshness
from ledgerlake.operators.prices import moving_averages, sector_daily_index
from ledgerlake.plans.refresh import BronzeRefresher
from ledgerlake.plans.silver import run_silver_job
from ledgerlake.sources.bronze import current_documents, read_bronze_store

from .builders import BASE, LISTING_SCHEMA, LOOKUP_SCHEMA, body, key, listing, split_statements


def test_utc_text_in_a_zone_with_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1741487400123456,), (-1,), (None,)], "m long").select(utc_text(F.timestamp_micros("m")).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.t for r in rows] == ["2025-03-09T02:30:00.123456", "1969-12-31T23:59:59.999999", None]


def test_an_extreme_close_leaves_no_trace_in_later_averages(spark):
    closes = [1e17, 1.0, 2.0, 1.0, 2.0]
    bars = spark.createDataFrame([("AAA", dt.date(2025, 1, 1 + i), c) for i, c in enumerate(closes)], "ticker string, trade_date date, close double")
    got = [r.sma_2 for r in moving_averages(bars, (2,)).orderBy("trade_date").collect()]
    assert got == [None, (1e17 + 1) / 2, 1.5, 1.5, 1.5]


def test_index_level_is_the_product_of_its_factors(spark):
    returns = [0.5, -3.0, -1.5, -1.0, 0.2]
    rows = [("AAA", dt.date(2025, 1, 1 + i), r) for i, r in enumerate(returns)]
    out = sector_daily_index(spark.createDataFrame(rows, "ticker string, trade_date date, daily_return double"), spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA))
    assert [r.index_level for r in out.orderBy("trade_date").collect()] == pytest.approx([1.5, -3.0, 1.5, 0.0, 0.0])


def test_freshness_counts_whole_days(spark):
    watch = spark.createDataFrame([("AAA", "l", dt.datetime(2025, 1, 1))], "ticker string, list_name string, added_at timestamp")
    log = spark.createDataFrame([(1, "AAA", dt.datetime(2026, 12, 1, 0, 0, 0, 500000))], "fetch_id long, ticker string, requested_at timestamp")
    cells = spark.createDataFrame([(1, "financials")], "fetch_id long, statement string")
    row = ingestion_freshness(watch, log, cells, listing(spark, [])).first()
    assert row.days_since == 30


def test_text_after_the_document_is_unparseable(spark):
    good = body("AAA", "2025-01-01T00:00:00.000000", **split_statements(BASE))
    rows = [(key("A"), good, "2025-02-01"), (key("B"), good + " garbage", "2025-02-01"), (key("C"), good + good, "2025-02-01"), (key("D"), "[1]", "2025-02-01"), (key("E"), good + "\n", "2025-02-01")]
    got = {r.object_key: r.reason for r in current_documents(listing(spark, rows)).collect()}
    assert got == {key("A"): None, key("B"): "unparseable", key("C"): "unparseable", key("D"): "not_object", key("E"): None}


def test_first_batch_of_rejects_only(spark, tmp_path):
    refresher = BronzeRefresher(spark, str(tmp_path / "state"), spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA))
    refresher.apply(spark.createDataFrame([], LISTING_SCHEMA))
    refresher.apply(listing(spark, [(key("AAA"), "oops", "2025-02-01")]))
    refresher.apply(listing(spark, [(key("AAA"), body("AAA", "2025-01-01T00:00:00.000000", **split_statements(BASE)), "2025-03-01")]))
    assert [(r.ticker, r.sector) for r in refresher.current_silver().collect()] == [("AAA", "Energy")]
    assert refresher.current_rejects().count() == 0


def test_store_keys_keep_plus_and_percent(spark, tmp_path):
    names = ["A+B", "C%D", "E.L"]
    spark.createDataFrame([("2025", n, "{}") for n in names], "year string, ticker string, body string").write.partitionBy("year", "ticker").text(str(tmp_path / "store"))
    assert sorted(r.object_key for r in read_bronze_store(spark, str(tmp_path / "store")).collect()) == [key(n) for n in names]
