"""Incremental maintenance of silver (and friends) as bronze object versions arrive.

State lives in one folder:

* ``log/bucket=B/batch=N`` every object version that arrived in batch N, with the
                        body's ticker, the key's ticker and a content digest,
                        bucketed by a hash of the key;
* ``silver/v=N``        the silver table after batch N (partitioned by sector, year);
* ``rejects/v=N``       current versions whose body is rejected, after batch N;
* ``alerts/v=N``        restatement alerts after batch N (when maintained);
* ``commits``           one row per committed batch, appended last.

A batch is applied by (1) dropping versions already in the committed log,
(2) writing the log partition, (3) finding the affected tickers -- the body
and key tickers of the new versions and the body tickers of the versions they
replace -- (4) recomputing only those tickers from their current documents and
(5) writing new snapshots that copy every other ticker's rows unchanged, then
(6) appending the commit row.  Every write of batch N overwrites its own
folders, so a batch that is retried after a stop commits exactly once, and a
version that arrives twice is folded in once.  Readers use the latest
committed snapshot only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.facts import changes_between_snapshots, latest_facts_from, normalize_facts, snapshot_values
from ..operators.wide import metric_names
from ..sources.bronze import current_documents, statement_cells_of
from .silver import silver_from_latest
from .storage import key_parts, read_silver, write_silver

LOG_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("key_ticker", T.StringType()),
    T.StructField("body_ticker", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("batch", T.LongType()),
])

# The version log is partitioned by a hash bucket of the object key, so a batch
# reads back only the bodies of buckets holding affected keys.
LOG_BUCKETS = 8

REJECT_SCHEMA = "object_key string, last_modified timestamp, reason string"

ALERT_SCHEMA = ("ticker string, date date, metric_name string, old_timestamp string, new_timestamp string, "
                "old_value double, new_value double, rel_change double")


def _null_safe_anti(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not among ``keys[col]`` (NULL matches NULL)."""
    k = keys.select(F.col(col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_anti")


def _null_safe_semi(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_semi")


class BronzeRefresher:
    """Folds batches of bronze object versions into maintained snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lookup: DataFrame, alerts: bool = False,
                 silver: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookup = lookup
        self.alerts = alerts
        self.silver = silver
        self._committed: int | None = None

    # -- paths and state -------------------------------------------------------
    def _path(self, name: str, n: int | None = None) -> str:
        return f"{self.root}/{name}" if n is None else f"{self.root}/{name}/v={n}"

    def last_committed(self) -> int:
        """The newest committed batch (read from the commit log once, then tracked)."""
        if self._committed is None:
            self._committed = self._read_committed()
        return self._committed

    def _read_committed(self) -> int:
        try:
            rows = self.spark.read.parquet(self._path("commits")).agg(F.max("batch")).collect()
        except Exception as err:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
                return 0
            raise
        return int(rows[0][0] or 0)

    def _log(self, upto: int) -> DataFrame:
        if upto <= 0:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._path("log")).where(F.col("batch") <= upto)

    def _snapshot(self, name: str, n: int, schema: str | None) -> DataFrame | None:
        if n <= 0:
            return self.spark.createDataFrame([], schema) if schema else None
        if name == "silver":
            return read_silver(self.spark, self._path(name, n))
        return self.spark.read.schema(schema).parquet(self._path(name, n))

    # -- reading -----------------------------------------------------------------
    def current_silver(self) -> DataFrame | None:
        return self._snapshot("silver", self.last_committed(), None)

    def current_rejects(self) -> DataFrame:
        return self._snapshot("rejects", self.last_committed(), REJECT_SCHEMA)

    def current_alerts(self) -> DataFrame:
        return self._snapshot("alerts", self.last_committed(), ALERT_SCHEMA)

    # -- applying a batch --------------------------------------------------------
    def apply(self, versions: DataFrame) -> int:
        """Fold ``(object_key, body, last_modified)`` rows in; returns the committed batch number."""
        prev = self.last_committed()
        n = prev + 1
        log = self._log(prev)
        incoming = versions.select("object_key", "body", F.col("last_modified").cast("timestamp")).dropDuplicates()
        incoming = incoming.withColumn("digest", F.sha2("body", 256))
        fresh = incoming.join(log.select("object_key", "last_modified", "digest"),
                              ["object_key", "last_modified", "digest"], "left_anti")
        loose = F.from_json("body", "struct<ticker: string>", {"mode": "PERMISSIVE"})
        _, key_ticker = key_parts(F.col("object_key"))
        fresh = fresh.select("object_key", "last_modified", "body", "digest", key_ticker.alias("key_ticker"),
                             loose.getField("ticker").alias("body_ticker"),
                             F.pmod(F.xxhash64("object_key"), F.lit(LOG_BUCKETS)).cast("int").alias("bucket"),
                             F.lit(n).cast("long").alias("batch"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch")
         .parquet(self._path("log")))
        new = self.spark.read.schema(LOG_SCHEMA).parquet(self._path("log")).where(F.col("batch") == n)
        full = self._log(n)

        replaced = full.join(new.select("object_key").distinct(), "object_key", "left_semi")
        affected = (new.select(F.col("body_ticker").alias("t"))
                    .unionByName(new.select(F.col("key_ticker").alias("t")))
                    .unionByName(replaced.select(F.col("body_ticker").alias("t"))).distinct()
                    .withColumnRenamed("t", "ticker"))
        # Keys whose versions may carry an affected ticker, then their current documents.
        keys = _null_safe_semi(full.withColumnRenamed("body_ticker", "ticker"), affected, "ticker").select(
            "bucket", "object_key").unionByName(new.select("bucket", "object_key")).distinct()
        # At most LOG_BUCKETS small numbers reach the driver; they prune the scan of bodies.
        buckets = [r[0] for r in keys.select("bucket").distinct().collect()]
        listing = full.where(F.col("bucket").isin(buckets)).join(keys, ["bucket", "object_key"], "left_semi").select(
            "object_key", "body", "last_modified")
        # The affected documents are parsed once and kept for the outputs of this batch.
        docs = current_documents(listing).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        held = [docs]
        try:
            mine = _null_safe_semi(docs.where(F.col("accepted")), affected, "ticker")
            cells = statement_cells_of(mine.select("object_key", "ticker", "ingestion_timestamp",
                                                   "income_statement", "balance_sheet", "cash_flow"))
            normalized = normalize_facts(cells.select(
                "object_key", "ticker", "ingestion_timestamp", "statement", "period_date", "metric_name",
                F.col("value").cast("double")))

            if self.silver:
                latest = latest_facts_from(normalized).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(latest)
                recomputed = silver_from_latest(latest, self.lookup, metric_names(latest))
                before = self._snapshot("silver", prev, None)
                if before is None:
                    after = recomputed
                else:
                    after = _null_safe_anti(before, affected, "ticker").unionByName(recomputed,
                                                                                     allowMissingColumns=True)
                write_silver(after, self._path("silver", n))

            new_keys = new.select("object_key").distinct()
            rejected_now = docs.join(new_keys, "object_key", "left_semi").where(~F.col("accepted")).select(
                "object_key", "last_modified", "reason")
            kept = self._snapshot("rejects", prev, REJECT_SCHEMA).join(new_keys, "object_key", "left_anti")
            kept.unionByName(rejected_now).write.mode("overwrite").parquet(self._path("rejects", n))

            if self.alerts:
                fresh_alerts = changes_between_snapshots(snapshot_values(normalized))
                old_alerts = _null_safe_anti(self._snapshot("alerts", prev, ALERT_SCHEMA), affected, "ticker")
                old_alerts.unionByName(fresh_alerts).write.mode("overwrite").parquet(self._path("alerts", n))
        finally:
            for df in held:
                df.unpersist()

        commit = self.spark.createDataFrame([(n,)], "batch long").withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(self._path("commits"))
        self._committed = n
        return n
