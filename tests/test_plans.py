"""Physical plans: one scan and one parse of bronze, broadcast dimensions, no Python UDFs, pruned scans."""

import contextlib
import io
import os

from ledgerlake import jobs
from ledgerlake.operators.ingestion import provider_duplicate_rows
from ledgerlake.operators.prices import price_revisions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_reads_bodies_once_and_never_shuffles_them(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.silver(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = text.splitlines()
    assert sum("ReadSchema" in line and "body:string" in line for line in lines) == 1
    nodes = text.split("\n\n")
    assert not any(") Exchange" in n and "body#" in n for n in nodes)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_newest_value_and_pivot_share_one_exchange(spark, sf001):
    text = plan_text(jobs.silver(spark, sf001))
    fact_exchanges = [line for line in text.splitlines() if "hashpartitioning(ticker" in line]
    # The facts are shuffled once, on (ticker, date); the pivot reuses that clustering.
    assert len(fact_exchanges) == 1, fact_exchanges


def test_price_reconciliation_prunes_and_broadcasts(spark, sf001):
    text = plan_text(jobs.latest_price_bars(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<fetch_id:bigint,requested_at:timestamp>" in text
    assert "PartialAggregate" in text or "partial_max" in text


def test_as_of_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.silver_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(last_modified), LessThanOrEqual(last_modified" in text


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.fetch_run_summary(spark, sf001))
    assert "ReadSchema: struct<fetch_id:bigint>" in text  # statement and price rows are only counted
    assert not any("message" in line for line in text.splitlines() if "ReadSchema" in line)


def test_no_python_in_price_and_silver_reports(spark, sf001):
    for job in (jobs.moving_averages, jobs.point_in_time_revenue, jobs.sector_period_summary,
                jobs.valuation_multiples):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text, job.__name__
    assert os.path.isdir(sf001)


def test_larger_price_tables_are_aggregated_in_more_parts(spark):
    # Bars made up for the test: each day is in two fetches, whose closes differ by the given factor.
    rows = [(fetch, "AAA", f"2026-01-{day:02d} 00:00:00-05:00", 1.0 * fetch) for fetch in (1, 2) for day in range(1, 29)]
    bars = spark.createDataFrame(rows, "fetch_id long, ticker string, bar_time string, close double")
    for report in (price_revisions, lambda p: provider_duplicate_rows(p, p)):
        for parts in (2, 20):
            assert f", {4 * parts}), REPARTITION_BY_NUM" in plan_text(report(bars.repartition(parts).localCheckpoint()))
    assert {(r.n_fetches, r.spread) for r in price_revisions(bars).collect()} == {(2, 1.0)}
