"""The ingestion side: the universe, landing snapshots in bronze and run monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_ticker, utc_text, utc_text_to_timestamp
from ..sources.bronze import current_documents, current_versions, json_object
from ..sources.tables import brought_together
from .bronze_checks import expected_key
from .snapshots import DEFAULT_SOURCE, assemble_snapshots, encode_snapshot, with_price_history


def universe_tickers(watchlist: DataFrame) -> DataFrame:
    """Clean tickers to request: trimmed, upper-cased, distinct, with their lists."""
    df = watchlist.select(clean_ticker(F.col("ticker")).alias("ticker"), "list_name", "added_at")
    return df.where(F.col("ticker") != "").groupBy("ticker").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"), F.min("added_at").alias("first_added"))


def sector_dimension(lookup: DataFrame) -> DataFrame:
    """The dimension as given, with the number of companies in each sector.

    The per-sector counts are an aggregate (reduced map-side, so a sector with
    most of the companies is no hot spot) joined back on the sector.
    """

    counts = lookup.groupBy("sector").agg(F.count(F.lit(1)).alias("companies_in_sector"))
    return lookup.select("ticker", "sector").join(counts, "sector", "left").select(
        "ticker", "sector", "companies_in_sector")


def income_fetches(statements: DataFrame) -> DataFrame:
    """The requests that returned an income statement."""
    return statements.where(F.col("statement") == "financials").select("fetch_id").distinct()


def winning_fetches(watchlist: DataFrame, fetch_log: DataFrame, statements: DataFrame) -> DataFrame:
    """The request to land for each year and ticker: the latest of a universe ticker that returned an income statement."""
    universe = universe_tickers(watchlist).select("ticker")
    candidates = fetch_log.join(universe, "ticker", "left_semi").join(income_fetches(statements), "fetch_id", "left_semi")
    keyed = candidates.select("fetch_id", "requested_at", expected_key(
        F.col("ticker"), utc_text(F.col("requested_at"))).alias("object_key"))
    best = F.max(F.struct(F.col("requested_at"), F.col("fetch_id"))).alias("w")
    return keyed.groupBy("object_key").agg(best).select(F.col("w.fetch_id").alias("fetch_id"))


def snapshots_to_land(watchlist: DataFrame, fetch_log: DataFrame, statements: DataFrame, prices: DataFrame,
                      profiles: DataFrame, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The snapshots an ingestion run lands, without their prices: one per year and ticker, the latest request winning."""
    winners = winning_fetches(watchlist, fetch_log, statements)
    snaps = assemble_snapshots(
        fetch_log.join(winners, "fetch_id", "left_semi"), statements.join(winners, "fetch_id", "left_semi"),
        prices, profiles.join(winners, "fetch_id", "left_semi"), data_source, with_prices=False)
    return snaps.withColumns({"object_key": expected_key(F.col("ticker"), F.col("ingestion_timestamp")),
                              "year": F.substring("ingestion_timestamp", 1, 4).cast("int")})


def landed_snapshots(watchlist: DataFrame, fetch_log: DataFrame, statements: DataFrame, prices: DataFrame,
                     profiles: DataFrame, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The snapshots an ingestion run lands, each with its document's text.

    The winning fetch of every key is chosen from the fetch log first, and only
    the winners' extracts are nested and packed: a ticker polled many times a
    day lands one document per year, and so does the work.
    """
    winners = winning_fetches(watchlist, fetch_log, statements)
    snaps = with_price_history(snapshots_to_land(watchlist, fetch_log, statements, prices, profiles, data_source),
                               prices.join(winners, "fetch_id", "left_semi"))
    return encode_snapshot(snaps).select("object_key", "ticker", "year", "fetch_id", "ingestion_timestamp", "body")


def skipped_tickers(watchlist: DataFrame, fetch_log: DataFrame, statements: DataFrame) -> DataFrame:
    """Universe tickers that landed nothing, with the reason."""
    universe = universe_tickers(watchlist).select("ticker")
    fetches = fetch_log.join(income_fetches(statements).withColumn("has_income", F.lit(True)), "fetch_id", "left")
    per_ticker = fetches.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(F.coalesce(F.col("has_income"), F.lit(False))).alias("landed"),
        F.min((F.col("status") == "error")).alias("all_error"))
    df = universe.join(per_ticker, "ticker", "left").where(~F.coalesce(F.col("landed"), F.lit(False)))
    reason = (F.when(F.col("attempts").isNull(), F.lit("never_fetched"))
              .when(F.col("all_error"), F.lit("error")).otherwise(F.lit("no_income_statement")))
    return df.select("ticker", reason.alias("reason"),
                     F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"), "last_requested_at")


def body_timestamp(body) -> F.Column:
    """The document's ingestion_timestamp as text; NULL when absent or the body does not parse."""
    return json_object(body, "struct<ingestion_timestamp: string>")["ingestion_timestamp"]


def merge_landings(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """The store after an upsert: landed keys take the new document, all others stay as they are."""
    existing = current_versions(objects).select("object_key", "body").join(
        landed.select("object_key"), "object_key", "left_anti").withColumn("origin", F.lit("existing"))
    new = landed.select("object_key", "body").withColumn("origin", F.lit("landed"))
    merged = existing.unionByName(new)
    return merged.select("object_key", "origin", body_timestamp(F.col("body")).alias("ingestion_timestamp"),
                         "body")


def accepted_tickers(objects: DataFrame) -> DataFrame:
    """Body tickers of accepted current documents with their latest snapshot time."""
    docs = current_documents(objects).where("accepted")
    return docs.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.max(utc_text_to_timestamp(F.col("ingestion_timestamp"))).alias("last_snapshot"))


def ingestion_freshness(watchlist: DataFrame, fetch_log: DataFrame, statements: DataFrame, objects: DataFrame,
                        as_of: str = "2027-01-01 00:00:00", stale_days: int = 45) -> DataFrame:
    universe = universe_tickers(watchlist).select("ticker")
    fetched = fetch_log.join(income_fetches(statements), "fetch_id", "left_semi").groupBy("ticker").agg(
        F.max("requested_at").alias("last_fetch"))
    df = universe.join(fetched, "ticker", "left").join(accepted_tickers(objects), "ticker", "left")
    latest = F.greatest("last_fetch", "last_snapshot")
    as_of_ts = utc_text_to_timestamp(F.lit(as_of))
    days = F.floor((F.unix_micros(as_of_ts) - F.unix_micros(latest)) / 86_400_000_000).cast("int")
    return df.select("ticker", "last_fetch", "last_snapshot", days.alias("days_since"),
                     (days.isNull() | (days > stale_days)).alias("stale"))


def universe_coverage(watchlist: DataFrame, fetch_log: DataFrame, lookup: DataFrame,
                      objects: DataFrame) -> DataFrame:
    """Which tickers appear in the universe, the fetch log, the dimension and bronze."""
    flag = ("in_universe", "fetched", "in_lookup", "in_bronze")
    sources = [
        universe_tickers(watchlist).select("ticker"),
        fetch_log.select("ticker"),
        lookup.select("ticker"),
        accepted_tickers(objects).select("ticker"),
    ]
    tagged = None
    for i, src in enumerate(sources):
        part = src.select("ticker", *[F.lit(j == i).alias(f) for j, f in enumerate(flag)],
                          F.lit(0).alias("ok"))
        tagged = part if tagged is None else tagged.unionByName(part)
    oks = fetch_log.where(F.col("status") == "ok").select("ticker", *[F.lit(False).alias(f) for f in flag],
                                                            F.lit(1).alias("ok"))
    tagged = tagged.unionByName(oks)
    return tagged.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        *[F.max(f).alias(f) for f in flag], F.sum("ok").cast("bigint").alias("ok_fetches"))


def fetch_run_summary(fetch_log: DataFrame, statements: DataFrame, prices: DataFrame) -> DataFrame:
    """Per run: attempts, outcomes, time span and rows returned."""
    st = statements.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("statement_rows"))
    pr = prices.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("price_rows"))
    df = fetch_log.join(st, "fetch_id", "left").join(pr, "fetch_id", "left")
    s = F.col("status")
    return df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("ticker").alias("tickers"),
        F.count(F.when(s == "ok", 1)).alias("n_ok"),
        F.count(F.when(s == "empty", 1)).alias("n_empty"),
        F.count(F.when(s == "error", 1)).alias("n_error"),
        F.min("requested_at").alias("started"),
        F.max("requested_at").alias("ended"),
        F.coalesce(F.sum("statement_rows"), F.lit(0)).cast("bigint").alias("statement_rows"),
        F.coalesce(F.sum("price_rows"), F.lit(0)).cast("bigint").alias("price_rows"),
    ).withColumn("restart", F.col("run_id").endswith("-restart"))


def provider_duplicate_rows(statements: DataFrame, prices: DataFrame) -> DataFrame:
    """Per fetch: rows and exact extra copies (NULL equals NULL, NaN equals NaN)."""

    def dupes(df: DataFrame, source: str) -> DataFrame:
        # Clustered on fetch_id once, so both aggregations run in one stage.
        per_row = brought_together(df, "fetch_id").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_fetch = per_row.groupBy("fetch_id").agg(F.sum("copies").alias("rows"),
                                                    F.sum(F.col("copies") - 1).alias("extra_copies"))
        return per_fetch.where("extra_copies > 0").select(F.lit(source).alias("source"), "fetch_id",
                                                          F.col("rows").cast("bigint"),
                                                          F.col("extra_copies").cast("bigint"))

    return dupes(statements, "statements").unionByName(dupes(prices, "prices"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the ingestion reports return; the tests compare the jobs with it.

UNIVERSE_TICKERS_SQL = r"""
WITH w AS (SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, list_name, added_at
           FROM watchlist)
SELECT ticker, list_sort(list_distinct(list(list_name))) AS lists, min(added_at) AS first_added
FROM w WHERE ticker <> '' GROUP BY ticker
"""

SECTOR_DIMENSION_SQL = """
SELECT ticker, sector, count(*) OVER (PARTITION BY sector) AS companies_in_sector FROM sector_lookup
"""

FETCH_RUN_SUMMARY_SQL = """
WITH s AS (SELECT fetch_id, count(*) AS n FROM provider_statements GROUP BY fetch_id),
     p AS (SELECT fetch_id, count(*) AS n FROM provider_prices GROUP BY fetch_id)
SELECT f.run_id, count(*) AS attempts, count(DISTINCT f.ticker) AS tickers,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'error') AS n_error,
       min(requested_at) AS started, max(requested_at) AS ended,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS statement_rows,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS price_rows,
       f.run_id LIKE '%-restart' AS restart
FROM fetch_log f LEFT JOIN s ON s.fetch_id = f.fetch_id LEFT JOIN p ON p.fetch_id = f.fetch_id
GROUP BY f.run_id
"""

INGEST_SKIPPED_TICKERS_SQL = f"""
WITH u AS (SELECT ticker FROM ({UNIVERSE_TICKERS_SQL})),
inc AS (SELECT DISTINCT fetch_id FROM provider_statements WHERE statement = 'financials'),
per AS (
  SELECT f.ticker, count(*) AS attempts, max(requested_at) AS last_requested_at,
         bool_or(inc.fetch_id IS NOT NULL) AS landed, bool_and(f.status = 'error') AS all_error
  FROM fetch_log f LEFT JOIN inc ON inc.fetch_id = f.fetch_id GROUP BY f.ticker
)
SELECT u.ticker,
       CASE WHEN per.attempts IS NULL THEN 'never_fetched' WHEN per.all_error THEN 'error'
            ELSE 'no_income_statement' END AS reason,
       CAST(coalesce(per.attempts, 0) AS BIGINT) AS attempts, per.last_requested_at
FROM u LEFT JOIN per ON per.ticker = u.ticker
WHERE NOT coalesce(per.landed, false)
"""

PROVIDER_DUPLICATE_ROWS_SQL = """
WITH s AS (SELECT fetch_id, count(*) AS c FROM provider_statements GROUP BY ALL_COLUMNS_S),
     p AS (SELECT fetch_id, count(*) AS c FROM provider_prices GROUP BY ALL_COLUMNS_P)
SELECT 'statements' AS source, fetch_id, sum(c)::BIGINT AS rows, sum(c - 1)::BIGINT AS extra_copies
FROM s GROUP BY fetch_id HAVING sum(c - 1) > 0
UNION ALL
SELECT 'prices' AS source, fetch_id, sum(c)::BIGINT AS rows, sum(c - 1)::BIGINT AS extra_copies
FROM p GROUP BY fetch_id HAVING sum(c - 1) > 0
""".replace("ALL_COLUMNS_S", "fetch_id, ticker, statement, period, metric, value").replace(
    "ALL_COLUMNS_P", "fetch_id, ticker, bar_time, open, high, low, close, volume, dividends, stock_splits")
