"""Streaming bronze: keep silver, rejects and restatement alerts current as versions arrive.

Bronze object versions arrive as files of ``(object_key, body, last_modified)``
rows.  Each micro-batch is folded in by :class:`ledgerlake.plans.refresh.BronzeRefresher`,
which recomputes only the affected tickers and commits a new snapshot.  The
stream's checkpoint records which files were consumed; the refresher's own
commit log makes a re-delivered batch a no-op, so a restart resumes without
loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.refresh import BronzeRefresher

VERSION_SCHEMA = "object_key string, body string, last_modified timestamp"


def bronze_version_stream(spark: SparkSession, source_uri: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of object versions from Parquet files landing in ``source_uri``."""
    return (spark.readStream.schema(VERSION_SCHEMA).options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
            .parquet(source_uri))


def run_bronze_stream(spark: SparkSession, source_uri: str, state_uri: str, checkpoint_uri: str,
                      lookup: DataFrame, silver: bool = True, alerts: bool = False,
                      files_per_batch: int | None = None, available_now: bool = True) -> BronzeRefresher:
    """Fold every available version file into the maintained snapshots.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running and the caller owns the returned query via
    ``spark.streams``.
    """
    refresher = BronzeRefresher(spark, state_uri, lookup, alerts=alerts, silver=silver)

    def fold(batch: DataFrame, batch_id: int) -> None:
        refresher.apply(batch)

    writer = (bronze_version_stream(spark, source_uri, files_per_batch).writeStream
              .foreachBatch(fold).option("checkpointLocation", checkpoint_uri))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return refresher
