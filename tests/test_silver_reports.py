"""Reports over silver compared with reference SQL run by DuckDB over Spark's own silver table."""

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.operators import analytics, valuation
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def con(spark, sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    silver = jobs.silver(spark, sf001).toArrow()
    bars = jobs.latest_price_bars(spark, sf001).toArrow()
    c.register("silver", silver)
    c.register("bars", bars)
    return c


CASES = {
    "sector_period_summary": (jobs.sector_period_summary, analytics.SECTOR_PERIOD_SUMMARY_FROM_SILVER_SQL),
    "partial_reasons": (jobs.partial_reasons, analytics.PARTIAL_REASONS_FROM_SILVER_SQL),
    "top_revenue_per_sector": (jobs.top_revenue_per_sector, analytics.TOP_REVENUE_PER_SECTOR_FROM_SILVER_SQL),
    "margin_rank_in_sector": (jobs.margin_rank_in_sector, analytics.MARGIN_RANK_IN_SECTOR_FROM_SILVER_SQL),
    "metric_outliers": (jobs.metric_outliers, analytics.METRIC_OUTLIERS_FROM_SILVER_SQL),
    "yoy_growth": (jobs.yoy_growth, analytics.YOY_GROWTH_FROM_SILVER_SQL),
    "balance_sheet_check": (jobs.balance_sheet_check, analytics.BALANCE_SHEET_CHECK_FROM_SILVER_SQL),
    "price_at_period_end": (jobs.price_at_period_end, valuation.PRICE_AT_PERIOD_END_FROM_SILVER_SQL),
    "valuation_multiples": (jobs.valuation_multiples, valuation.VALUATION_MULTIPLES_FROM_SILVER_SQL),
    "sector_valuation_medians": (jobs.sector_valuation_medians, valuation.SECTOR_VALUATION_MEDIANS_FROM_SILVER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_over_silver(spark, sf001, con, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    assert list(got.columns) == columns
    assert_same_rows([tuple(r) for r in got.collect()], cur.fetchall())
