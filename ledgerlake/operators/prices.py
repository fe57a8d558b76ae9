"""Daily price bars: reconciling overlapping fetches and per-ticker time-series measures.

Every provider request returns up to five years of bars, so the same
(ticker, trading date) arrives many times, most of all for a ticker that is
polled intraday.  Reconciliation is a grouped ``max`` on (ticker, trade_date),
reduced map-side before the shuffle, so the hot ticker's copies collapse early.
After it a ticker holds at most one bar per trading day, which bounds every
per-ticker window below by the calendar, not by the number of fetches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number, trade_date
from ..sources.tables import brought_together

BAR_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")


def fetch_times(fetch_log: DataFrame) -> DataFrame:
    """(fetch_id, requested_at): what ranks the bars of overlapping fetches."""
    return fetch_log.select("fetch_id", "requested_at")


def latest_price_bars(prices: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the latest request wins, then the greater fetch id,
    then the greater close (NaN last).  Bars of fetches missing from the log are ignored."""
    bars = prices.join(fetch_times(fetch_log), "fetch_id", "inner").withColumn(
        "trade_date", trade_date(F.col("bar_time")))
    close = F.col("close")
    order = F.struct(F.col("requested_at").alias("t"), F.col("fetch_id").alias("f"),
                     is_number(close).alias("num"), F.when(is_number(close), close).alias("c"))
    best = F.max(F.struct(order.alias("k"), *[F.col(c) for c in BAR_COLUMNS], F.col("fetch_id"))).alias("w")
    latest = bars.groupBy("ticker", "trade_date").agg(best)
    return latest.select("ticker", "trade_date", *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS], "w.fetch_id")


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close simple and log returns against the previous available bar."""
    prev = F.lag("close").over(_by_ticker())
    df = bars.select("ticker", "trade_date", "close", prev.alias("prev_close"))
    c, p = F.col("close"), F.col("prev_close")
    ok = is_number(c) & is_number(p) & (c != 0) & (p != 0)
    return df.select("ticker", "trade_date", "close", "prev_close",
                     F.when(ok, c / p - 1).alias("daily_return"),
                     F.when(ok, F.log(c / p)).alias("log_return"))


def _rolling(n: int, end: int = 0):
    return _by_ticker().rowsBetween(-(n - 1) + end, end)


def full_window_mean(value, n: int, end: int = 0):
    """Mean over the last ``n`` rows ending ``end`` rows from the current one;
    NULL unless all ``n`` rows exist and hold numbers."""
    w = _rolling(n, end)
    rows = F.count(F.lit(1)).over(w)
    numbers = F.sum(F.when(is_number(value), 1).otherwise(0)).over(w)
    return F.when((rows == n) & (numbers == n), F.avg(value).over(w))


def moving_averages(bars: DataFrame, lengths=(20, 50, 200)) -> DataFrame:
    """Simple moving averages of the close over the last ``n`` rows of each ticker.

    Each average sums its own rows only, so an extreme close leaves no trace in
    later ones; a window holding a NULL or NaN close is NULL.
    """
    return bars.select("ticker", "trade_date", "close",
                       *[full_window_mean(F.col("close"), n).alias(f"sma_{n}") for n in lengths])


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Annualized sample standard deviation of the last ``n`` log returns."""
    w = _rolling(n)
    r = F.col("log_return")
    full = (F.count(F.lit(1)).over(w) == n) & (F.count(r).over(w) == n)
    vol = F.when(full, F.stddev_samp(r).over(w) * math.sqrt(periods_per_year))
    return returns.select("ticker", "trade_date", vol.alias("vol_20"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Worst peak-to-trough decline of the close per ticker and calendar year."""
    df = bars.where(is_number(F.col("close")) & (F.col("close") > 0)).withColumn(
        "year", F.year("trade_date").cast("int"))
    w = Window.partitionBy("ticker", "year").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    dd = df.select("ticker", "year", (F.col("close") / F.max("close").over(w) - 1).alias("drawdown"))
    return dd.groupBy("ticker", "year").agg(F.min("drawdown").alias("max_drawdown"),
                                            F.count(F.lit(1)).alias("bars"))


def price_gaps(bars: DataFrame, max_days: int = 4) -> DataFrame:
    nxt = F.lead("trade_date").over(_by_ticker())
    df = bars.select("ticker", F.col("trade_date").alias("gap_start"), nxt.alias("gap_end"))
    days = F.datediff("gap_end", "gap_start")
    return df.where(F.col("gap_end").isNotNull() & (days > max_days)).select(
        "ticker", "gap_start", "gap_end", days.cast("int").alias("days_apart"))


def volume_spikes(bars: DataFrame, lookback: int = 20, factor: float = 4.0) -> DataFrame:
    w = _by_ticker().rowsBetween(-lookback, -1)
    v = F.col("volume")
    avg_prev = F.when((F.count(F.lit(1)).over(w) == lookback) & (F.count(v).over(w) == lookback),
                      F.avg(v).over(w))
    df = bars.select("ticker", "trade_date", "volume", avg_prev.alias("avg_prev_20"))
    a = F.col("avg_prev_20")
    return df.where(v.isNotNull() & (a > 0) & (v > factor * a)).select(
        "ticker", "trade_date", "volume", "avg_prev_20", (v / a).alias("ratio"))


def dividend_yield_ttm(bars: DataFrame, days: int = 365) -> DataFrame:
    """Trailing dividends over (last_date - days, last_date] and their yield on the last close."""
    last = F.max("trade_date").over(Window.partitionBy("ticker"))
    df = bars.select("ticker", "trade_date", "close", "dividends", last.alias("last_date"))
    in_ttm = (F.col("trade_date") > F.date_sub("last_date", days)) & (F.col("trade_date") <= F.col("last_date"))
    agg = df.groupBy("ticker", "last_date").agg(
        F.max(F.when(F.col("trade_date") == F.col("last_date"), F.struct(F.lit(1), F.col("close"))))
        .getField("close").alias("last_close"),
        F.sum(F.when(in_ttm, F.coalesce(F.col("dividends"), F.lit(0.0))).otherwise(0.0)).alias("dividends_ttm"),
    )
    lc = F.col("last_close")
    return agg.select("ticker", "last_date", "last_close", "dividends_ttm",
                      F.when(is_number(lc) & (lc > 0), F.col("dividends_ttm") / lc).alias("yield_ttm"))


def sector_daily_index(returns: DataFrame, lookup: DataFrame) -> DataFrame:
    """Equal-weighted daily sector return and its compounded level."""
    dim = lookup.select("ticker", "sector")
    daily = returns.where(F.col("daily_return").isNotNull()).join(dim, "ticker", "inner")
    per_day = daily.groupBy("sector", "trade_date").agg(F.count(F.lit(1)).alias("members"),
                                                       F.avg("daily_return").alias("avg_return"))
    w = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    # The product of the daily factors: its size through logarithms, its sign from the number of negative factors.
    factor = F.col("avg_return") + 1
    size = F.exp(F.sum(F.when(factor == 0, 0.0).when(factor < 0, F.log(-factor)).otherwise(F.log1p("avg_return"))).over(w))
    negative = F.sum(F.when(factor < 0, 1).otherwise(0)).over(w) % 2 == 1
    level = F.when(F.max(factor == 0).over(w), 0.0).when(negative, -size).otherwise(size)
    return per_day.select("sector", "trade_date", "members", "avg_return", level.alias("index_level"))


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Dividends and stock splits per ticker and calendar year."""
    div, split = F.col("dividends"), F.coalesce(F.col("stock_splits"), F.lit(0.0))
    df = bars.withColumn("year", F.year("trade_date").cast("int"))
    agg = df.groupBy("ticker", "year").agg(
        F.count(F.when(div > 0, 1)).alias("n_dividends"),
        F.coalesce(F.sum(F.when(div > 0, div)), F.lit(0.0)).alias("total_dividends"),
        F.array_sort(F.collect_list(F.when(split != 0, F.struct(F.col("trade_date").alias("d"),
                                                                 split.alias("s"))))).alias("sp"),
    )
    splits = F.transform("sp", lambda x: x.getField("s"))
    return agg.where((F.col("n_dividends") > 0) | (F.size("sp") > 0)).select(
        "ticker", "year", "n_dividends", "total_dividends", splits.alias("splits"),
        F.exists(splits, lambda s: s < 1).alias("reverse_split"))


def venue(ticker) -> F.Column:
    """Listing venue: the text after the ticker's last '.', or 'US' without a suffix."""
    return F.when(F.instr(ticker, ".") > 0, F.substring_index(ticker, ".", -1)).otherwise(F.lit("US"))


def exchange_daily_turnover(bars: DataFrame) -> DataFrame:
    c, v = F.col("close"), F.col("volume")
    traded = F.when(is_number(c) & v.isNotNull(), c * v)
    return bars.groupBy(venue(F.col("ticker")).alias("venue"), "trade_date").agg(
        F.count(F.lit(1)).alias("tickers"), F.coalesce(F.sum(traded), F.lit(0.0)).alias("turnover"))


def price_revisions(prices: DataFrame) -> DataFrame:
    """How far the provider re-adjusted a day's close across fetches."""
    c = F.col("close")
    df = prices.where(is_number(c) & (c > 0)).select("ticker", trade_date(F.col("bar_time")).alias("trade_date"), "fetch_id", "close")
    # Hardly any two rows agree in day and fetch, so nothing is gained by aggregating before the shuffle.
    agg = brought_together(df, "ticker", "trade_date").groupBy("ticker", "trade_date").agg(F.countDistinct("fetch_id").alias("n_fetches"),
                                                F.min("close").alias("min_close"),
                                                F.max("close").alias("max_close"))
    return agg.where("n_fetches >= 2").withColumn("spread", F.col("max_close") / F.col("min_close") - 1)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the price queries return; the tests compare the jobs with it.
# NaN is tested as 'neither finite nor infinite': DuckDB evaluates isnan() on
# Parquet columns as false from column statistics.

LATEST_PRICE_BARS_SQL = """
WITH bars AS (
  SELECT DISTINCT p.*, f.requested_at
  FROM provider_prices p JOIN fetch_log f ON p.fetch_id = f.fetch_id
), ranked AS (
  SELECT *, TRY_CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date,
         row_number() OVER (
           PARTITION BY ticker, TRY_CAST(substr(bar_time, 1, 10) AS DATE)
           ORDER BY requested_at DESC, fetch_id DESC,
                    (close IS NOT NULL AND (isfinite(close) OR isinf(close))) DESC,
                    CASE WHEN (isfinite(close) OR isinf(close)) THEN close END DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
                    dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM bars
)
SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, fetch_id
FROM ranked WHERE rn = 1
"""

DAILY_RETURNS_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
x AS (
  SELECT ticker, trade_date, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
  FROM lb
), ok AS (
  SELECT *, (close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND prev_close IS NOT NULL AND (isfinite(prev_close) OR isinf(prev_close))
             AND close <> 0 AND prev_close <> 0) AS good
  FROM x
)
SELECT ticker, trade_date, close, prev_close,
       CASE WHEN good THEN close / prev_close - 1 END AS daily_return,
       CASE WHEN good THEN ln(close / prev_close) END AS log_return
FROM ok
"""

PRICE_GAPS_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
x AS (
  SELECT ticker, trade_date AS gap_start,
         lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap_end
  FROM lb
)
SELECT ticker, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS INTEGER) AS days_apart
FROM x WHERE gap_end IS NOT NULL AND date_diff('day', gap_start, gap_end) > 4
"""

MAX_DRAWDOWN_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
x AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year,
         close / max(close) OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM lb WHERE close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND close > 0
)
SELECT ticker, year, min(drawdown) AS max_drawdown, count(*) AS bars FROM x GROUP BY ticker, year
"""

EXCHANGE_DAILY_TURNOVER_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL})
SELECT CASE WHEN strpos(ticker, '.') > 0 THEN regexp_extract(ticker, '\\.([^.]*)$', 1) ELSE 'US' END AS venue,
       trade_date, count(*) AS tickers,
       coalesce(sum(CASE WHEN close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND volume IS NOT NULL
                         THEN close * volume END), 0.0) AS turnover
FROM lb GROUP BY 1, 2
"""

PRICE_REVISIONS_SQL = """
WITH x AS (
  SELECT ticker, TRY_CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date, fetch_id, close
  FROM provider_prices WHERE close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND close > 0
)
SELECT ticker, trade_date, count(DISTINCT fetch_id) AS n_fetches, min(close) AS min_close,
       max(close) AS max_close, max(close) / min(close) - 1 AS spread
FROM x GROUP BY ticker, trade_date HAVING count(DISTINCT fetch_id) >= 2
"""

DIVIDEND_YIELD_TTM_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
last AS (SELECT ticker, max(trade_date) AS last_date FROM lb GROUP BY ticker),
agg AS (
  SELECT l.ticker, l.last_date,
         max(CASE WHEN b.trade_date = l.last_date THEN b.close END) AS last_close,
         sum(CASE WHEN b.trade_date > l.last_date - INTERVAL 365 DAY AND b.trade_date <= l.last_date
                  THEN coalesce(b.dividends, 0.0) ELSE 0.0 END) AS dividends_ttm
  FROM last l JOIN lb b ON b.ticker = l.ticker GROUP BY l.ticker, l.last_date
)
SELECT ticker, last_date, last_close, dividends_ttm,
       CASE WHEN last_close IS NOT NULL AND (isfinite(last_close) OR isinf(last_close)) AND last_close > 0
            THEN dividends_ttm / last_close END AS yield_ttm
FROM agg
"""

MOVING_AVERAGES_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
x AS (
  SELECT ticker, trade_date, close,
         count(*) OVER w20 AS n20, sum(CASE WHEN close IS NOT NULL AND (isfinite(close) OR isinf(close)) THEN 1 ELSE 0 END) OVER w20 AS g20,
         avg(close) OVER w20 AS a20,
         count(*) OVER w50 AS n50, sum(CASE WHEN close IS NOT NULL AND (isfinite(close) OR isinf(close)) THEN 1 ELSE 0 END) OVER w50 AS g50,
         avg(close) OVER w50 AS a50,
         count(*) OVER w200 AS n200, sum(CASE WHEN close IS NOT NULL AND (isfinite(close) OR isinf(close)) THEN 1 ELSE 0 END) OVER w200 AS g200,
         avg(close) OVER w200 AS a200
  FROM lb
  WINDOW w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT ticker, trade_date, close,
       CASE WHEN n20 = 20 AND g20 = 20 THEN a20 END AS sma_20,
       CASE WHEN n50 = 50 AND g50 = 50 THEN a50 END AS sma_50,
       CASE WHEN n200 = 200 AND g200 = 200 THEN a200 END AS sma_200
FROM x
"""

VOLUME_SPIKES_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
x AS (
  SELECT ticker, trade_date, volume,
         count(*) OVER w AS n, count(volume) OVER w AS nv, avg(volume) OVER w AS a
  FROM lb
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), y AS (SELECT ticker, trade_date, volume, CASE WHEN n = 20 AND nv = 20 THEN a END AS avg_prev_20 FROM x)
SELECT ticker, trade_date, volume, avg_prev_20, volume / avg_prev_20 AS ratio
FROM y WHERE volume IS NOT NULL AND avg_prev_20 > 0 AND volume > 4 * avg_prev_20
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
x AS (
  SELECT ticker, trade_date, count(*) OVER w AS n, count(log_return) OVER w AS nr,
         stddev_samp(log_return) OVER w AS sd
  FROM r
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, trade_date, CASE WHEN n = 20 AND nr = 20 THEN sd * sqrt(252) END AS vol_20 FROM x
"""

SECTOR_DAILY_INDEX_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
d AS (
  SELECT s.sector, r.trade_date, count(*) AS members, avg(r.daily_return) AS avg_return
  FROM r JOIN sector_lookup s ON s.ticker = r.ticker
  WHERE r.daily_return IS NOT NULL GROUP BY s.sector, r.trade_date
)
SELECT sector, trade_date, members, avg_return,
       product(1 + avg_return) OVER (PARTITION BY sector ORDER BY trade_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM d
"""

CORPORATE_ACTIONS_SQL = f"""
WITH lb AS ({LATEST_PRICE_BARS_SQL}),
a AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year,
         count(*) FILTER (WHERE dividends > 0) AS n_dividends,
         coalesce(sum(dividends) FILTER (WHERE dividends > 0), 0.0) AS total_dividends,
         coalesce(list(coalesce(stock_splits, 0.0) ORDER BY trade_date)
                  FILTER (WHERE coalesce(stock_splits, 0.0) <> 0), []) AS splits
  FROM lb GROUP BY ticker, year(trade_date)
)
SELECT ticker, year, n_dividends, total_dividends, splits, coalesce(list_min(splits) < 1, false) AS reverse_split
FROM a WHERE n_dividends > 0 OR len(splits) > 0
"""
