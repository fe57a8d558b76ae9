"""The silver job: bronze documents in, one graded row per company and period out.

    current versions -> parse (rejects aside) -> flatten -> normalize
      -> newest value per metric -> pivot -> sector -> derive -> grade -> year

The whole chain is one lazy plan.  The flattening reads each body once, the
newest-value step and the pivot share one shuffle on (ticker, date), and the
sector dimension joins the pivoted rows; Spark chooses how by its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col_of
from ..operators.facts import latest_facts_from, normalized_facts
from ..operators.wide import derive_measures, flag_quality, metric_names, wide_statements

SILVER_HEAD = ("ticker", "date", "fiscal_quarter", "sector")


def silver_from_latest(latest: DataFrame, lookup: DataFrame, names: Sequence[str] | None = None,
                       **options) -> DataFrame:
    wide = wide_statements(latest, lookup, names)
    graded = flag_quality(derive_measures(wide, **options))
    return graded.withColumn("year", F.year("date").cast("int"))


def silver_statements(objects: DataFrame, lookup: DataFrame, names: Sequence[str] | None = None,
                      **options) -> DataFrame:
    """The graded silver table from a bronze object listing and the sector dimension.

    ``names`` fixes the metric columns; without it they are discovered as the
    distinct normalized names, a map-side distinct that needs no shuffle of the
    facts.  ``options`` are the opt-in rules of
    :func:`ledgerlake.operators.wide.derive_measures`.
    """
    normalized = normalized_facts(objects)
    if names is None:
        names = metric_names(normalized)
    return silver_from_latest(latest_facts_from(normalized), lookup, names, **options)


def latest_from_documents(docs: DataFrame) -> DataFrame:
    """Newest facts from parsed current documents (see :func:`ledgerlake.sources.bronze.parse_documents`)."""
    from ..operators.facts import normalize_facts
    from ..sources.bronze import current_documents, statement_cells_of

    cells = statement_cells_of(docs.select("object_key", "ticker", "ingestion_timestamp", "accepted",
                                           "income_statement", "balance_sheet", "cash_flow"),
                               keep=F.col("accepted"))
    raw = cells.select("object_key", "ticker", "ingestion_timestamp", "statement", "period_date", "metric_name",
                       F.col("value").cast("double"))
    return latest_facts_from(normalize_facts(raw))


def run_silver_job(objects: DataFrame, lookup: DataFrame, silver_uri: str, rejects_uri: str,
                   names: Sequence[str] | None = None, listed: DataFrame | None = None, **options) -> None:
    """The batch job: parse current bronze once, quarantine rejects, write silver.

    ``listed`` (optional) has every ``object_key`` of the store; a key without a document in ``objects`` could not be
    read and joins the rejects as ``unreadable``, with no modification time.

    The parsed documents and the newest facts are persisted for the job's
    actions (rejects, metric-name discovery, silver) and released after, so
    every body is parsed once and the facts are shuffled once.  Both
    destinations are replaced whole, so a rerun leaves one copy.
    """
    from pyspark import StorageLevel

    from ..sources.bronze import current_documents
    from .storage import write_silver, write_table

    docs = current_documents(objects).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    latest = latest_from_documents(docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = docs.where(~F.col("accepted")).select("object_key", "last_modified", "reason")
        if listed is not None:
            missing = listed.select("object_key").join(docs.select("object_key"), "object_key", "left_anti")
            rejects = rejects.unionByName(missing.select("object_key", F.lit(None).cast("timestamp").alias("last_modified"), F.lit("unreadable").alias("reason")))
        write_table(rejects, rejects_uri)
        if names is None:
            names = metric_names(latest)
        write_silver(silver_from_latest(latest, lookup, names, **options), silver_uri)
    finally:
        latest.unpersist()
        docs.unpersist()


def run_silver_from_store(spark: SparkSession, store_uri: str, lookup: DataFrame, silver_uri: str, rejects_uri: str, **options) -> None:
    """:func:`run_silver_job` over a store of files.  It goes on past files that it can't read and reports each of them."""
    from ..sources.bronze import read_listed_store

    listed, objects = read_listed_store(spark, store_uri)
    run_silver_job(objects, lookup, silver_uri, rejects_uri, listed=listed, **options)


def versions_as_of(objects: DataFrame, as_of: str) -> DataFrame:
    """Object versions written no later than ``as_of`` (UTC text)."""
    from ..functions.columns import utc_text_to_timestamp

    return objects.where(F.col("last_modified") <= utc_text_to_timestamp(F.lit(as_of)))


def silver_as_of(objects: DataFrame, lookup: DataFrame, as_of: str = "2025-01-01T00:00:00.000000") -> DataFrame:
    """Silver as it stood at ``as_of``: only versions and snapshots known by then."""
    from ..operators.facts import normalize_facts
    from ..sources.bronze import current_documents, statement_cells_of

    docs = current_documents(versions_as_of(objects, as_of))
    ts = F.col("ingestion_timestamp")
    keep = F.col("accepted") & ts.isNotNull() & (ts <= F.lit(as_of))
    cells = statement_cells_of(docs.select("object_key", "ticker", "ingestion_timestamp", "accepted",
                                           "income_statement", "balance_sheet", "cash_flow"), keep=keep)
    raw = cells.select("object_key", "ticker", "ingestion_timestamp", "statement", "period_date", "metric_name",
                       F.col("value").cast("double"))
    normalized = normalize_facts(raw)
    return silver_from_latest(latest_facts_from(normalized), lookup, metric_names(normalized))


def silver_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the named columns, adding absent metric columns as NULL doubles."""
    return df.select(*[col_of(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in columns])
