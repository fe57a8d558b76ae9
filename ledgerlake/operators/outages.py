"""Spells in which the data provider kept failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def provider_outages(fetches: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """One row per outage: failed requests (status ``error``) of which each comes at most ``gap_minutes`` after the last.

    Time is cut into slots as long as the gap.  Failures of one slot always belong together, so only each slot's first and
    last failure decide where an outage begins, and the one ordered pass sees a row per slot however many requests there are.
    Requests without a time are left out.
    """
    gap = round(gap_minutes * 60_000_000)
    at = F.unix_micros("requested_at")
    rows = fetches.where(F.col("requested_at").isNotNull()).select(
        at.alias("at"), (at - F.pmod(at, F.lit(gap))).alias("slot"), F.col("status").eqNullSafe("error").alias("failed"), "ticker", "run_id")
    order = Window.orderBy("slot")
    slots = rows.where("failed").groupBy("slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    slots = slots.withColumn("begun", F.when(begins, F.col("first"))).select(
        "slot", F.last("begun", ignorenulls=True).over(order).alias("started"), "last")
    outages = (rows.where("failed").join(slots.select("slot", "started"), "slot").groupBy("started")
               .agg(F.max("at").alias("ended"), F.count(F.lit(1)).alias("failures"), F.count_distinct("ticker").alias("tickers"),
                    F.sort_array(F.collect_set("run_id")).alias("runs")))
    # A slot's other requests can only lie in its own outage: between two slots with failures of one outage there is none without.
    ends = slots.select("slot", "started", F.max("last").over(Window.partitionBy("started")).alias("ended"))
    answered = (rows.where(~F.col("failed")).join(ends, "slot").where(F.col("at").between(F.col("started"), F.col("ended")))
                .groupBy("started").agg(F.count(F.lit(1)).alias("answered")))
    return outages.join(answered, "started", "left").select(
        F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "failures", "tickers", "runs",
        F.coalesce("answered", F.lit(0)).cast("long").alias("answered"))
