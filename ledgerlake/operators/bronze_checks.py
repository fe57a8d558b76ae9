"""Checks of the bronze store: parse summaries, key layout, duplicates, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.bronze import STATEMENTS, current_documents, json_object, newest_versions


def _cells(stmt):
    return F.aggregate(F.map_values(stmt), F.lit(0).cast("bigint"),
                       lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0)))


def parse_summary(objects: DataFrame) -> DataFrame:
    """One row per accepted current document: the five fields, sizes and whether prices exist."""
    prices = F.from_json("body", "struct<price_history: array<string>>", {"mode": "PERMISSIVE"})
    has_prices = F.coalesce(F.size(prices.getField("price_history")) > 0, F.lit(False))
    docs = current_documents(objects, {"has_prices": has_prices}).where("accepted")
    n_cells = _cells(F.col("income_statement")) + _cells(F.col("balance_sheet")) + _cells(F.col("cash_flow"))
    return docs.select(
        "object_key", "ticker", "ingestion_timestamp",
        *[F.size(field).cast("int").alias(name) for name, field in
          zip(("n_income", "n_balance", "n_cash"), (f for _, f in STATEMENTS))],
        n_cells.alias("n_cells"),
        "has_prices",
    )


def read_report(listed: DataFrame, fetched: DataFrame) -> DataFrame:
    """What became of every listed object: accepted, rejected or unreadable, and how many facts it gave.

    ``listed`` has the key and modification time of each object of the store, ``fetched`` the documents that could be
    read from it.  An object that is listed but was not read is unreadable.
    """
    n_cells = _cells(F.col("income_statement")) + _cells(F.col("balance_sheet")) + _cells(F.col("cash_flow"))
    read = current_documents(fetched).select("object_key", "accepted", n_cells.alias("n"))
    outcome = F.when(F.col("accepted").isNull(), "unreadable").when(F.col("accepted"), "accepted").otherwise("rejected")
    return listed.select("object_key", "last_modified").join(read, "object_key", "left").select(
        "object_key", "last_modified", outcome.alias("outcome"), F.when(F.col("accepted"), F.col("n")).otherwise(0).alias("facts"))


def expected_key(ticker, ingestion_timestamp):
    """The store key a document belongs under: ingestion year and ticker."""
    return F.concat(F.lit("financials/year="), F.substring(ingestion_timestamp, 1, 4), F.lit("/ticker="),
                    ticker, F.lit("/data.json"))


def partition_key_check(objects: DataFrame) -> DataFrame:
    docs = current_documents(objects).where("accepted")
    exp = expected_key(F.col("ticker"), F.col("ingestion_timestamp"))
    return docs.select("object_key", exp.alias("expected_key"),
                       F.when(exp.isNotNull(), exp == F.col("object_key")).alias("matches"))


def duplicate_bodies(objects: DataFrame) -> DataFrame:
    """Body texts listed at least twice, over every version (exact byte equality).

    Candidates are found from SHA-256 digests alone, so only the rows whose
    digest repeats reach the exact grouping by body text; unique bodies -- the
    bulk of the store -- are never shuffled.
    """
    hashed = objects.select("object_key", "last_modified", "body", F.unhex(F.sha2("body", 256)).alias("digest"))
    repeated = hashed.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("digest")
    candidates = hashed.join(repeated, "digest", "left_semi")
    grouped = candidates.groupBy("body").agg(
        F.min("object_key").alias("object_key"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("object_key").alias("distinct_keys"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )
    return grouped.where("copies >= 2").drop("body")


def field_inventory(objects: DataFrame) -> DataFrame:
    """Top-level fields of current bodies that parse as JSON objects, with null counts and shares."""
    members = json_object(F.col("body"), "map<string,string>")
    fields = newest_versions(objects.select("object_key", "last_modified", "body", members.alias("m"))).where("m IS NOT NULL")
    # A name that a document repeats counts once, with the first value.
    names = F.transform(F.array_distinct(F.map_keys("m")), lambda n: F.struct(n.alias("field"), F.try_element_at("m", n).isNull().alias("is_null")))
    per_field = fields.select(F.inline(names)).groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("is_null").alias("null_values"))
    total = fields.agg(F.count(F.lit(1)).alias("n_docs")).withColumn("k", F.lit(1))
    # A one-row total joined on a constant key: a broadcast hash join, not a pairing of rows.
    return per_field.withColumn("k", F.lit(1)).join(F.broadcast(total), "k").select(
        "field", "documents", "null_values", (F.col("documents") / F.col("n_docs")).alias("share"))


# Reference SQL (DuckDB) for repeated body texts over every listed version.
BRONZE_DUPLICATE_BODIES_SQL = """
SELECT min(object_key) AS object_key, count(*) AS copies, count(DISTINCT object_key) AS distinct_keys,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM bronze_objects GROUP BY body HAVING count(*) >= 2
"""


# Price records as stored in a bronze document.  Volume is read as a double so
# that both integer and decimal spellings parse, then cast to a whole number.
PRICE_HISTORY_SCHEMA = ("struct<price_history: array<struct<Date: string, Open: double, High: double, Low: double, "
                        "Close: double, Volume: double, Dividends: double, `Stock Splits`: double>>>")


def bronze_price_bars(objects: DataFrame) -> DataFrame:
    """The daily bars stored in accepted current documents, one row per price record."""
    hist = F.from_json("body", PRICE_HISTORY_SCHEMA, {"mode": "PERMISSIVE"}).getField("price_history")
    docs = current_documents(objects, {"bars": hist}).where("accepted")
    bars = docs.select("object_key", "ticker", "ingestion_timestamp", F.posexplode("bars").alias("pos", "b"))
    b = F.col("b")
    return bars.select(
        "object_key", "ticker", "ingestion_timestamp", (F.col("pos") + 1).cast("int").alias("position"),
        b["Date"].alias("bar_time"), F.try_to_date(F.substring(b["Date"], 1, 10), "yyyy-MM-dd").alias("trade_date"),
        b["Open"].alias("open"), b["High"].alias("high"), b["Low"].alias("low"), b["Close"].alias("close"),
        b["Volume"].try_cast("bigint").alias("volume"), b["Dividends"].alias("dividends"),
        b["Stock Splits"].alias("stock_splits"))
