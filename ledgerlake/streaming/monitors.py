"""Streaming monitors over the provider feeds: latest prices and per-run fetch counters.

Both are streaming aggregations (a third stream keeps a log of requests for outage
reports, see ``run_outage_log_stream``) whose state lives in the checkpoint's state
store, so a restart resumes without double counting.  Neither sets a
watermark: a late row is never dropped, and state is bounded by the number of
tickers (latest prices) or runs (fetch monitor).  Each micro-batch replaces
the output folder with the complete current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_number, trade_date
from ..operators.outages import provider_outages

PRICE_SCHEMA = ("fetch_id bigint, ticker string, bar_time string, open double, high double, low double, "
                "close double, volume bigint, dividends double, stock_splits double")

FETCH_SCHEMA = ("fetch_id bigint, run_id string, ticker string, requested_at timestamp, status string, "
                "message string, attempt int")


def latest_price_state(prices: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per ticker, the bar of its greatest trading date, the latest fetch winning for that date.

    The ordering (trade date, request time, fetch id, close) is a maximum, so a
    late bar from an older fetch can never replace the bar of a newer one.
    """
    bars = prices.join(fetch_log.select("fetch_id", "requested_at"), "fetch_id", "inner")
    close = F.col("close")
    key = F.struct(trade_date(F.col("bar_time")).alias("trade_date"), F.col("requested_at").alias("t"),
                   F.col("fetch_id").alias("f"), is_number(close).alias("num"),
                   F.when(is_number(close), close).alias("c"))
    best = F.max(F.struct(key.alias("k"), F.col("close"), F.col("volume"), F.col("fetch_id"))).alias("w")
    return bars.groupBy("ticker").agg(best).select(
        "ticker", F.col("w.k.trade_date").alias("trade_date"), F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"), F.col("w.fetch_id").alias("fetch_id"))


def run_counters(fetches: DataFrame) -> DataFrame:
    """Per run: attempts, outcomes and time span."""
    s = F.col("status")
    return fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(s == "ok", 1)).alias("n_ok"),
        F.count(F.when(s == "empty", 1)).alias("n_empty"),
        F.count(F.when(s == "error", 1)).alias("n_error"),
        F.min("requested_at").alias("started"),
        F.max("requested_at").alias("ended"))


def _replace_output(uri: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(uri)

    return write


def _run(result: DataFrame, output_uri: str, checkpoint_uri: str, available_now: bool) -> None:
    writer = (result.writeStream.outputMode("complete").foreachBatch(_replace_output(output_uri))
              .option("checkpointLocation", checkpoint_uri))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def run_latest_prices_stream(spark: SparkSession, source_uri: str, fetch_log: DataFrame, output_uri: str,
                             checkpoint_uri: str, files_per_batch: int | None = None, available_now: bool = True) -> None:
    prices = spark.readStream.schema(PRICE_SCHEMA).options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})).parquet(source_uri)
    _run(latest_price_state(prices, fetch_log), output_uri, checkpoint_uri, available_now)


def run_fetch_monitor_stream(spark: SparkSession, source_uri: str, output_uri: str, checkpoint_uri: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> None:
    fetches = spark.readStream.schema(FETCH_SCHEMA).options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})).parquet(source_uri)
    _run(run_counters(fetches), output_uri, checkpoint_uri, available_now)


def run_outage_log_stream(spark: SparkSession, source_uri: str, log_uri: str, checkpoint_uri: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> None:
    """Appends what outages depend on to a log of requests; ``read_outages`` tells them from it at any time.

    The file sink commits each micro-batch once, so a restart neither loses nor repeats a request.  A late request is
    logged like any other and may join two outages into one.
    """
    fetches = spark.readStream.schema(FETCH_SCHEMA).options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})).parquet(source_uri)
    writer = (fetches.select("requested_at", "status", "ticker", "run_id").writeStream.format("parquet")
              .option("path", log_uri).option("checkpointLocation", checkpoint_uri))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def read_outages(spark: SparkSession, log_uri: str, gap_minutes: float = 30) -> DataFrame:
    """The provider's outages by all requests logged so far."""
    return provider_outages(spark.read.schema("requested_at timestamp, status string, ticker string, run_id string").parquet(log_uri), gap_minutes)
