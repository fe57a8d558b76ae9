"""Long facts: flattening documents, typing them and keeping the newest values.

A fact is one cell of a statement: (document, statement, period, metric, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    is_number,
    normalize_metric_name,
    period_date,
    statement_rank,
    value_preference,
    values_equal,
)
from ..sources.bronze import accepted_documents, current_documents, statement_cells_of, statement_periods_of

DOC_COLUMNS = ("object_key", "ticker", "ingestion_timestamp")


def _accepted_docs(objects: DataFrame) -> DataFrame:
    """Current documents, with statements emptied for rejected bodies (no filter, one parse)."""
    return current_documents(objects)


def statement_periods(objects: DataFrame) -> DataFrame:
    """One row per accepted document, statement and period key, with its metric count."""
    docs = _accepted_docs(objects)
    periods = statement_periods_of(docs.select(*DOC_COLUMNS, "accepted", "income_statement", "balance_sheet",
                                               "cash_flow"), keep=F.col("accepted"))
    return periods.select(*DOC_COLUMNS, "statement", "period_date",
                          F.coalesce(F.size("metrics"), F.lit(0)).cast("int").alias("n_metrics"))


def statement_facts(objects: DataFrame) -> DataFrame:
    """Raw long facts of accepted current documents: keys exactly as written, nothing deduplicated."""
    docs = _accepted_docs(objects)
    cells = statement_cells_of(docs.select(*DOC_COLUMNS, "accepted", "income_statement", "balance_sheet",
                                           "cash_flow"), keep=F.col("accepted"))
    return cells.select(*DOC_COLUMNS, "statement", "period_date", "metric_name", F.col("value").cast("double"))


def normalize_facts(raw_facts: DataFrame) -> DataFrame:
    """Typed facts: the period key becomes a date and quarter, the metric name is normalized."""
    d = period_date(F.col("period_date"))
    return raw_facts.select(
        *DOC_COLUMNS,
        "statement",
        d.alias("date"),
        F.quarter(d).cast("int").alias("fiscal_quarter"),
        normalize_metric_name(F.col("metric_name")).alias("metric_name"),
        "value",
    )


def normalized_facts(objects: DataFrame) -> DataFrame:
    return normalize_facts(statement_facts(objects))


def newest_first_key(ts, statement, value):
    """Ordering for 'newest value wins' (greatest is best).

    The timestamp compares as text with NULL last; ties go to a number before
    NULL or NaN, then income before balance before cash flow, then the larger value.
    """
    return F.struct(
        ts.isNotNull().alias("has_ts"),
        ts.alias("ts"),
        value_preference(value).getField("num").alias("num"),
        statement_rank(statement).alias("srank"),
        value_preference(value).getField("v").alias("v"),
    )


def latest_of(facts: DataFrame, keys: list[str], ts: str = "ingestion_timestamp") -> DataFrame:
    """Newest value per key group, as one grouped ``max`` (reduced map-side)."""
    best = F.max(F.struct(
        newest_first_key(F.col(ts), F.col("statement"), F.col("value")).alias("k"),
        F.col("value").alias("value"),
        F.col("statement").alias("statement"),
        F.col(ts).alias(ts),
    )).alias("w")
    return facts.groupBy(*keys).agg(best).select(*keys, "w.value", "w.statement", f"w.{ts}")


def latest_facts_from(normalized: DataFrame) -> DataFrame:
    """One row per (ticker, date, metric_name): the winning value, statement and timestamp.

    The input is clustered on (ticker, date) first, so the later pivot to one
    row per company and period needs no second shuffle.
    """
    keyed = normalized.repartition("ticker", "date")
    latest = latest_of(keyed, ["ticker", "date", "metric_name"])
    return latest.select("ticker", "date", F.quarter("date").cast("int").alias("fiscal_quarter"),
                         "metric_name", "value", "statement", "ingestion_timestamp")


def latest_facts(objects: DataFrame) -> DataFrame:
    return latest_facts_from(normalized_facts(objects))


def metric_name_map(objects: DataFrame, provider_statements: DataFrame) -> DataFrame:
    """Every raw line-item name with its normalized form and collisions after normalization."""
    bronze_names = statement_facts(objects).select(F.col("metric_name").alias("raw_name"))
    provider_names = provider_statements.select(F.col("metric").alias("raw_name"))
    counted = bronze_names.unionByName(provider_names).groupBy("raw_name").agg(F.count(F.lit(1)).alias("cells"))
    named = counted.withColumn("normalized", normalize_metric_name(F.col("raw_name")))
    w = Window.partitionBy("normalized")
    return named.select(
        "raw_name", "normalized", "cells",
        F.count(F.lit(1)).over(w).cast("int").alias("raw_variants"),
    ).withColumn("collides", F.col("raw_variants") > 1)


def period_calendar(objects: DataFrame, provider_statements: DataFrame) -> DataFrame:
    """Every distinct period key text with its date, calendar quarter and year."""
    bronze = statement_periods(objects).select(F.col("period_date").alias("period_text"))
    provider = provider_statements.select(F.col("period").alias("period_text"))
    texts = bronze.unionByName(provider).distinct()
    d = period_date(F.col("period_text"))
    return texts.select("period_text", d.alias("date"), F.quarter(d).cast("int").alias("fiscal_quarter"),
                        F.year(d).cast("int").alias("year"))


def attach_sector(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join to the sector dimension on the exact ticker text; unknown tickers keep a NULL sector."""

    dim = lookup.select("ticker", "sector")
    return df.join(dim, on="ticker", how="left")


def facts_with_sector(objects: DataFrame, lookup: DataFrame) -> DataFrame:
    latest = latest_facts(objects)
    return attach_sector(latest, lookup).select("ticker", "date", "metric_name", "value", "sector")


def snapshot_values(normalized: DataFrame) -> DataFrame:
    """One value per (ticker, date, metric_name, snapshot timestamp), ties as for the newest value."""
    facts = normalized.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()
                             & F.col("ingestion_timestamp").isNotNull())
    best = F.max(F.struct(
        newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), F.col("value")).alias("k"),
        F.col("value").alias("value"))).alias("w")
    return facts.groupBy("ticker", "date", "metric_name", "ingestion_timestamp").agg(best).select(
        "ticker", "date", "metric_name", "ingestion_timestamp", "w.value")


def changes_between_snapshots(values: DataFrame) -> DataFrame:
    """Consecutive snapshots (by timestamp text) of one metric whose values differ."""
    w = Window.partitionBy("ticker", "date", "metric_name").orderBy("ingestion_timestamp")
    paired = values.select(
        "ticker", "date", "metric_name",
        F.lag("ingestion_timestamp").over(w).alias("old_timestamp"),
        F.col("ingestion_timestamp").alias("new_timestamp"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    changed = paired.where(F.col("old_timestamp").isNotNull()
                           & ~values_equal(F.col("old_value"), F.col("new_value")))
    rel = F.when(is_number(F.col("old_value")) & is_number(F.col("new_value")) & (F.col("old_value") != 0),
                 F.col("new_value") / F.col("old_value") - 1)
    return changed.withColumn("rel_change", rel)


def restatement_changes(objects: DataFrame) -> DataFrame:
    return changes_between_snapshots(snapshot_values(normalized_facts(objects)))


def cross_statement_conflicts(objects: DataFrame) -> DataFrame:
    """Metrics that one document reports in two statements with values that are not all equal."""
    facts = normalized_facts(objects)
    v = F.col("value")
    grouped = facts.groupBy("object_key", "date", "metric_name").agg(
        F.first("ticker").alias("ticker"),
        F.array_sort(F.collect_set("statement")).alias("statements"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
        F.min(F.when(is_number(v), v)).alias("min_value"),
        F.max(F.when(is_number(v), v)).alias("max_value"),
        F.max(F.struct(newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), v).alias("k"),
                       v.alias("value"))).getField("value").alias("winner"),
    )
    n_num = F.col("n") - F.col("n_null") - F.col("n_nan")
    all_equal = ((F.col("n_null") == F.col("n")) | (F.col("n_nan") == F.col("n"))
                 | ((n_num == F.col("n")) & (F.col("min_value") == F.col("max_value"))))
    return grouped.where((F.size("statements") >= 2) & ~all_equal).select(
        "object_key", "ticker", "date", "metric_name", "statements", "min_value", "max_value", "winner")


def metric_coverage(latest: DataFrame) -> DataFrame:
    """Share of a year's companies that report each metric with a number."""
    facts = latest.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).withColumn(
        "year", F.year("date").cast("int"))
    per_year = facts.groupBy("year").agg(F.countDistinct("ticker").alias("companies_in_year"))
    per_metric = facts.groupBy("metric_name", "year").agg(
        F.countDistinct(F.when(is_number(F.col("value")), F.col("ticker"))).alias("reporting"))
    return per_metric.join(per_year, "year").select(
        "metric_name", "year", "reporting", "companies_in_year",
        (F.col("reporting") / F.col("companies_in_year")).alias("coverage"))


def provider_latest_facts(provider_statements: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Newest value per (ticker, date, metric_name) straight from the provider's cells.

    Order: latest request time, then greater fetch id, then a number before
    NULL or NaN, then financials, balance sheet, cash flow, then larger value.
    """
    cells = provider_statements.join(fetch_log.select("fetch_id", "requested_at"), "fetch_id", "inner")
    d = period_date(F.col("period"))
    facts = cells.select(
        "ticker", "fetch_id", "requested_at", "statement", d.alias("date"),
        normalize_metric_name(F.col("metric")).alias("metric_name"), "value")
    pref = value_preference(F.col("value"))
    best = F.max(F.struct(
        F.struct(F.col("requested_at").alias("t"), F.col("fetch_id").alias("f"), pref.getField("num").alias("num"),
                 statement_rank(F.col("statement")).alias("s"), pref.getField("v").alias("v")).alias("k"),
        F.col("value").alias("value"), F.col("statement").alias("statement"), F.col("fetch_id").alias("fetch_id"),
    )).alias("w")
    latest = facts.groupBy("ticker", "date", "metric_name").agg(best)
    return latest.select("ticker", "date", F.quarter("date").cast("int").alias("fiscal_quarter"),
                         "metric_name", "w.value", "w.statement", "w.fetch_id")


def bronze_provider_drift(objects: DataFrame, provider_statements: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Keys whose newest bronze value and newest provider value disagree."""
    from ..functions.columns import utc_text_to_timestamp

    bronze = latest_facts(objects).where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date", "metric_name", F.col("value").alias("bronze_value"), "ingestion_timestamp")
    provider = provider_latest_facts(provider_statements, fetch_log).where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date", "metric_name", F.col("value").alias("provider_value"), "fetch_id")
    joined = bronze.join(provider, ["ticker", "date", "metric_name"], "inner")
    joined = joined.join(fetch_log.select("fetch_id", "requested_at"), "fetch_id", "left")
    b, p = F.col("bronze_value"), F.col("provider_value")
    rel = F.when(is_number(b) & is_number(p) & (b != 0), p / b - 1)
    newer = F.when(F.col("requested_at") > utc_text_to_timestamp(F.col("ingestion_timestamp")),
                   F.lit("provider")).otherwise(F.lit("bronze"))
    return joined.where(~values_equal(b, p)).select(
        "ticker", "date", "metric_name", "bronze_value", "provider_value", rel.alias("rel_diff"),
        newer.alias("newer_source"))


__all__ = [
    "accepted_documents",
    "attach_sector",
    "bronze_provider_drift",
    "cross_statement_conflicts",
    "facts_with_sector",
    "latest_facts",
    "latest_facts_from",
    "metric_coverage",
    "metric_name_map",
    "normalize_facts",
    "normalized_facts",
    "period_calendar",
    "provider_latest_facts",
    "restatement_changes",
    "statement_facts",
    "statement_periods",
]


# Reference SQL (DuckDB) for the newest provider value of every line item.
# NaN is tested as 'neither finite nor infinite': DuckDB evaluates isnan() on
# Parquet columns as false from column statistics.
PROVIDER_LATEST_FACTS_SQL = r"""
WITH cells AS (
  SELECT DISTINCT s.ticker, s.fetch_id, f.requested_at, s.statement,
         CASE WHEN regexp_full_match(s.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN TRY_CAST(substr(s.period, 1, 10) AS DATE) END AS date,
         CASE WHEN replace(lower(s.metric), ' ', '_') IN
                   ('ticker', 'date', 'fiscal_quarter', 'sector', 'year', 'data_quality_flag')
              THEN 'metric_' || replace(lower(s.metric), ' ', '_')
              ELSE replace(lower(s.metric), ' ', '_') END AS metric_name,
         s.value
  FROM provider_statements s JOIN fetch_log f ON f.fetch_id = s.fetch_id
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY ticker, date, metric_name
      ORDER BY requested_at DESC, fetch_id DESC, (value IS NOT NULL AND (isfinite(value) OR isinf(value))) DESC,
               CASE statement WHEN 'financials' THEN 3 WHEN 'balance_sheet' THEN 2 WHEN 'cashflow' THEN 1
                    ELSE 0 END DESC,
               CASE WHEN (isfinite(value) OR isinf(value)) THEN value END DESC NULLS LAST) AS rn
  FROM cells
)
SELECT ticker, date, CAST(quarter(date) AS INTEGER) AS fiscal_quarter, metric_name, value, statement, fetch_id
FROM ranked WHERE rn = 1
"""


def fiscal_year_ends(normalized: DataFrame) -> DataFrame:
    """Each company's fiscal year-end convention, from the period dates its statements report.

    ``convention`` is ``last_saturday_september`` when every period ends on the
    last Saturday of September, ``month_end_MM`` when every period ends on the
    last day of the same month MM, else ``mixed``.  ``end_month`` is the month
    most periods end in (the smaller month on a tie).
    """
    periods = normalized.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date").distinct()
    d = F.col("date")
    last_saturday_sep = (F.month(d) == 9) & (F.dayofweek(d) == 7) & (F.month(F.date_add(d, 7)) == 10)
    per_month = periods.groupBy("ticker", F.month(d).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    mode = per_month.groupBy("ticker").agg(
        F.max(F.struct(F.col("n"), (-F.col("m")).alias("neg_m"))).getField("neg_m").alias("neg_m"))
    summary = periods.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("periods"), F.min("date").alias("first_period"), F.max("date").alias("last_period"),
        F.countDistinct(F.month(d)).alias("months"),
        F.min(d == F.last_day(d)).alias("all_month_ends"),
        F.min(last_saturday_sep).alias("all_last_saturday_sep"))
    out = summary.join(mode, "ticker").withColumn("end_month", (-F.col("neg_m")).cast("int"))
    convention = (F.when(F.col("all_last_saturday_sep"), F.lit("last_saturday_september"))
                  .when(F.col("all_month_ends") & (F.col("months") == 1),
                        F.concat(F.lit("month_end_"), F.lpad(F.col("end_month").cast("string"), 2, "0")))
                  .otherwise(F.lit("mixed")))
    return out.select("ticker", "periods", "first_period", "last_period", "end_month", convention.alias("convention"))
