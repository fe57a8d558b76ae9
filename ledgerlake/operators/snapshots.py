"""Building bronze snapshots from the provider's long extracts.

A snapshot is everything one provider request returned for one company:
three statements as ``period -> metric -> value`` maps, the profile and the
price history, stamped with the request time.  Every step groups by
``fetch_id``; the extracts are clustered on it once and all later
aggregations and joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_number, utc_text
from ..sources.bronze import STATEMENT_TYPE

# Provider statement names and the document fields they fill.
PROVIDER_STATEMENTS = (("financials", "income_statement"), ("balance_sheet", "balance_sheet"),
                       ("cashflow", "cash_flow"))

DEFAULT_SOURCE = "quotes_api"

PRICE_RECORD = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("Stock Splits", T.DoubleType()),
])


def nest_statements(statements: DataFrame) -> DataFrame:
    """One row per (fetch_id, statement) with its ``period -> metric -> value`` map.

    Repeated identical cells count once; when one period and metric carry
    different values, a number beats NULL or NaN, then the larger number wins.
    """
    v = F.col("value")
    by_fetch = statements.repartition("fetch_id")
    cells = by_fetch.groupBy("fetch_id", "statement", "period", "metric").agg(
        F.max("ticker").alias("ticker"),
        F.max(F.struct(is_number(v).alias("num"), F.when(is_number(v), v).alias("n"), v.alias("value")))
        .getField("value").alias("value"))
    # Entries are sorted by key, so the same cells always give the same map and the same JSON text.
    periods = cells.groupBy("fetch_id", "statement", "period").agg(
        F.max("ticker").alias("ticker"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("metrics"))
    by_period = F.array_sort(F.collect_list(F.struct("period", "metrics")),
                             lambda a, b: F.when(a["period"] < b["period"], -1)
                             .when(a["period"] > b["period"], 1).otherwise(0))
    nested = periods.groupBy("fetch_id", "statement").agg(
        F.max("ticker").alias("ticker"), F.map_from_entries(by_period).alias("statement_map"))
    return nested.select(
        "fetch_id", "ticker", "statement", "statement_map",
        F.size("statement_map").cast("int").alias("n_periods"),
        F.aggregate(F.map_values("statement_map"), F.lit(0),
                    lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0))).alias("n_cells"))


def pack_price_history(prices: DataFrame) -> DataFrame:
    """One row per fetch with its distinct bars as ordered records."""
    bars = prices.repartition("fetch_id").distinct()
    sort_key = F.struct(
        F.col("bar_time").alias("k0"), F.col("close").alias("k1"), F.col("volume").alias("k2"),
        F.col("open").alias("k3"), F.col("high").alias("k4"), F.col("low").alias("k5"),
        F.col("dividends").alias("k6"), F.col("stock_splits").alias("k7"))
    packed = bars.groupBy("fetch_id").agg(F.max("ticker").alias("ticker"),
                                          F.array_sort(F.collect_list(sort_key)).alias("bars"))

    def record(b):
        return F.struct(b["k0"].alias("Date"), b["k3"].alias("Open"), b["k4"].alias("High"), b["k5"].alias("Low"),
                        b["k1"].alias("Close"), b["k2"].alias("Volume"), b["k6"].alias("Dividends"),
                        b["k7"].alias("Stock Splits"))

    history = F.transform("bars", record)
    return packed.select(
        "fetch_id", "ticker", history.alias("price_history"), F.size("bars").cast("int").alias("n_bars"),
        F.substring(F.element_at("bars", 1)["k0"], 1, 10).alias("first_date"),
        F.substring(F.element_at("bars", -1)["k0"], 1, 10).alias("last_date"))


def statement_cell_counts(statements: DataFrame) -> DataFrame:
    """Per fetch: income rows and other statement rows (repeats included)."""
    return statements.groupBy("fetch_id").agg(
        F.count(F.when(F.col("statement") == "financials", 1)).alias("income_cells"),
        F.count(F.when(F.col("statement").isin("balance_sheet", "cashflow"), 1)).alias("other_cells"))


def require_income_statement(fetch_log: DataFrame, statements: DataFrame) -> DataFrame:
    """Per request: may a snapshot be built?  Only with a non-empty income statement."""
    counts = statement_cell_counts(statements)
    df = fetch_log.select("fetch_id", "ticker", "status").join(counts, "fetch_id", "left")
    income = F.coalesce(F.col("income_cells"), F.lit(0)).cast("bigint")
    other = F.coalesce(F.col("other_cells"), F.lit(0)).cast("bigint")
    return df.select("fetch_id", "ticker", "status", income.alias("income_cells"), other.alias("other_cells"),
                     (income > 0).alias("keep"))


def assemble_snapshots(fetch_log: DataFrame, statements: DataFrame, prices: DataFrame, profiles: DataFrame,
                       data_source: str = DEFAULT_SOURCE, with_prices: bool = True) -> DataFrame:
    """One stamped snapshot per request that returned an income statement.

    Absent optional parts are empty: balance sheet and cash flow maps, the
    profile map and the price history.
    """
    nested = nest_statements(statements)
    maps = nested.groupBy("fetch_id").agg(*[
        F.first(F.when(F.col("statement") == name, F.col("statement_map")), ignorenulls=True).alias(field)
        for name, field in PROVIDER_STATEMENTS])
    maps = maps.where(F.col("income_statement").isNotNull() & (F.size("income_statement") > 0))
    empty_stmt = F.create_map().cast(STATEMENT_TYPE)
    snap = fetch_log.select("fetch_id", "ticker", "requested_at").join(maps, "fetch_id", "inner")
    snap = snap.join(profiles.select("fetch_id", "info"), "fetch_id", "left")
    cols = [
        "fetch_id", "ticker",
        utc_text(F.col("requested_at")).alias("ingestion_timestamp"),
        F.lit(data_source).alias("data_source"),
        *[F.coalesce(F.col(field), empty_stmt).alias(field) for _, field in PROVIDER_STATEMENTS],
        F.coalesce(F.col("info"), F.create_map().cast("map<string,string>")).alias("info"),
        "requested_at",
    ]
    snap = snap.select(*cols)
    return with_price_history(snap, prices) if with_prices else snap


def with_price_history(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Snapshots with the price history of their request, empty if it has no bars."""
    packed = pack_price_history(prices).select("fetch_id", "price_history")
    empty_hist = F.array().cast(T.ArrayType(PRICE_RECORD))
    return snapshots.join(packed, "fetch_id", "left").withColumn(
        "price_history", F.coalesce(F.col("price_history"), empty_hist))


SNAPSHOT_FIELDS = ("ticker", "ingestion_timestamp", "data_source", "income_statement", "balance_sheet",
                   "cash_flow", "info", "price_history")


def encode_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each snapshot as one JSON object text; NULL written as null, NaN as "NaN"."""
    body = F.to_json(F.struct(*SNAPSHOT_FIELDS), {"ignoreNullFields": "false"})
    return snapshots.select("*", body.alias("body"))


# Reference SQL (DuckDB) for the per-request snapshot decision.
REQUIRE_INCOME_STATEMENT_SQL = """
WITH c AS (
  SELECT fetch_id,
         count(*) FILTER (WHERE statement = 'financials') AS income_cells,
         count(*) FILTER (WHERE statement IN ('balance_sheet', 'cashflow')) AS other_cells
  FROM provider_statements GROUP BY fetch_id
)
SELECT f.fetch_id, f.ticker, f.status, CAST(coalesce(c.income_cells, 0) AS BIGINT) AS income_cells,
       CAST(coalesce(c.other_cells, 0) AS BIGINT) AS other_cells, coalesce(c.income_cells, 0) > 0 AS keep
FROM fetch_log f LEFT JOIN c ON c.fetch_id = f.fetch_id
"""
