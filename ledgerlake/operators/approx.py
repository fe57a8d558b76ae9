"""Approximate feed statistics for very large price extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import trade_date


def approx_distinct_tickers_daily(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tickers with a bar on each trading date."""
    return prices.groupBy(trade_date(F.col("bar_time")).alias("trade_date")).agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"))


def approx_heavy_tickers(prices: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Tickers holding at least ``min_share`` of all price rows, without counting every ticker.

    Spark's frequent-items sketch follows ``tracked`` tickers, which puts an estimate off by some ten-thousandths of
    all rows at most.  A reporting threshold of 0.95 * min_share thus keeps every ticker at or above the share while
    excluding every ticker below 0.9 of it.
    """
    most = int(1 / (0.9 * min_share)) + 1  # no more tickers can hold such a share
    sketch = prices.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(ticker, {most}, {tracked})").alias("top"))
    found = sketch.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("ticker"), F.col("t.count").alias("est_rows"))
    return found.where(F.col("ticker").isNotNull() & (F.col("est_rows") >= 0.95 * min_share * F.col("n"))).select(
        "ticker", "est_rows", (F.col("est_rows") / F.col("n")).alias("share"))
