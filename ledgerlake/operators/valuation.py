"""Prices meet statements: period-end prices, valuation multiples, point-in-time revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number
from .facts import newest_first_key


def price_at_period_end(silver: DataFrame, bars: DataFrame, max_days: int = 10,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """The last positive close within ``max_days`` before (or on) each period end.

    Each silver row is expanded into its ``max_days + 1`` candidate dates and
    joined on (ticker, trade_date): an equi-join that touches at most that many
    bars per row, never every bar of the ticker.
    """
    rows = silver.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select("ticker", "date", *carry)
    candidates = rows.select("ticker", "date", F.explode(F.sequence(F.date_sub("date", max_days), F.col("date")))
                             .alias("trade_date"))
    c = F.col("close")
    good = bars.where(is_number(c) & (c > 0)).select("ticker", "trade_date", "close")
    hits = candidates.join(good, ["ticker", "trade_date"], "inner").groupBy("ticker", "date").agg(
        F.max(F.struct("trade_date", "close")).alias("b"))
    return rows.join(hits, ["ticker", "date"], "left").select(
        "ticker", "date", F.col("b.trade_date").alias("price_date"), F.col("b.close").alias("close"), *carry)


VALUATION_INPUTS = ("ordinary_shares_number", "net_debt", "ebitda", "net_income", "stockholders_equity",
                    "sector", "year")


def valuation_multiples(silver: DataFrame, bars: DataFrame, keep: tuple[str, ...] = ("sector", "year")) -> DataFrame:
    """Market capitalization, enterprise value and the three multiples at the period-end price.

    ``keep`` names columns of silver to return beside them.
    """
    from ..plans.silver import silver_columns

    base = silver_columns(silver, ("ticker", "date") + VALUATION_INPUTS)
    priced = price_at_period_end(base, bars, carry=VALUATION_INPUTS)
    close, shares = F.col("close"), F.col("ordinary_shares_number")
    mcap = F.when(is_number(close) & (close > 0) & is_number(shares) & (shares > 0), close * shares)
    nd = F.col("net_debt")
    df = priced.select("*", mcap.alias("market_cap"))
    ev = F.when(F.col("market_cap").isNotNull() & is_number(nd), F.col("market_cap") + nd)
    df = df.select("*", ev.alias("enterprise_value"))

    def multiple(num, den):
        return F.when(num.isNotNull() & is_number(den) & (den > 0), num / den)

    return df.select(
        "ticker", "date", "close", shares.alias("shares"), "market_cap", "enterprise_value",
        multiple(F.col("enterprise_value"), F.col("ebitda")).alias("ev_to_ebitda"),
        multiple(F.col("market_cap"), F.col("net_income")).alias("pe_ratio"),
        multiple(F.col("market_cap"), F.col("stockholders_equity")).alias("price_to_book"),
        *keep)


def sector_valuation_medians(multiples: DataFrame) -> DataFrame:
    df = multiples.where(F.col("sector").isNotNull())
    return df.groupBy("sector", "year").agg(
        F.count("ev_to_ebitda").alias("n_ev"), F.median("ev_to_ebitda").alias("median_ev_to_ebitda"),
        F.count("pe_ratio").alias("n_pe"), F.median("pe_ratio").alias("median_pe"))


def point_in_time_revenue(normalized: DataFrame, latest: DataFrame, bars: DataFrame) -> DataFrame:
    """For every bar, the newest annual revenue known on its trading day, and price to sales.

    An as-of join without pairs: revenue facts (at the day they became known)
    and bars are merged into one series per ticker; a running maximum of the
    facts' ordering key carries the best known fact forward to each bar.
    """
    facts = normalized.where((F.col("metric_name") == "total_revenue") & F.col("ticker").isNotNull()
                             & F.col("date").isNotNull())
    known_on = F.try_to_date(F.substring("ingestion_timestamp", 1, 10), "yyyy-MM-dd")
    order = F.struct(F.col("date").alias("period"),
                     newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), F.col("value")).alias("k"),
                     F.col("value").alias("value"))
    fact_events = facts.where(known_on.isNotNull()).select(
        "ticker", known_on.alias("t"), F.lit(0).alias("kind"), order.alias("fact"),
        F.lit(None).cast("double").alias("close"))
    bar_events = bars.select("ticker", F.col("trade_date").alias("t"), F.lit(1).alias("kind"),
                             F.lit(None).cast(fact_events.schema["fact"].dataType).alias("fact"), "close")
    w = Window.partitionBy("ticker").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = fact_events.unionByName(bar_events).select("ticker", "t", "kind", "close",
                                                         F.max("fact").over(w).alias("best"))
    known = merged.where(F.col("kind") == 1).select(
        "ticker", F.col("t").alias("trade_date"), "close", F.col("best.period").alias("period_date"),
        F.col("best.value").alias("revenue"))
    shares = latest.where(F.col("metric_name") == "ordinary_shares_number").select(
        "ticker", F.col("date").alias("period_date"), F.col("value").alias("shares"))
    df = known.join(shares, ["ticker", "period_date"], "left")
    close, rev, sh = F.col("close"), F.col("revenue"), F.col("shares")
    ps = F.when(is_number(close) & is_number(sh) & is_number(rev) & (rev > 0), close * sh / rev)
    return df.select("ticker", "trade_date", "close", "period_date", "revenue", ps.alias("ps_ratio"))



# Reference SQL (DuckDB) over views ``silver`` (the silver table) and ``bars``
# (the reconciled daily bars); the tests register Spark's results there.
PRICE_AT_PERIOD_END_FROM_SILVER_SQL = """
WITH s AS (SELECT ticker, date FROM silver WHERE ticker IS NOT NULL AND date IS NOT NULL),
h AS (
  SELECT s.ticker, s.date, max(b.trade_date) AS price_date
  FROM s JOIN bars b ON b.ticker = s.ticker AND b.trade_date <= s.date
   AND b.trade_date >= CAST(s.date - INTERVAL 10 DAY AS DATE)
   AND (isfinite(b.close) OR isinf(b.close)) AND b.close > 0
  GROUP BY s.ticker, s.date
)
SELECT s.ticker, s.date, h.price_date, b.close
FROM s LEFT JOIN h ON h.ticker = s.ticker AND h.date = s.date
LEFT JOIN bars b ON b.ticker = h.ticker AND b.trade_date = h.price_date
"""

VALUATION_MULTIPLES_FROM_SILVER_SQL = f"""
WITH p AS ({PRICE_AT_PERIOD_END_FROM_SILVER_SQL}),
v AS (
  SELECT p.ticker, p.date, p.close, s.ordinary_shares_number AS shares, s.net_debt, s.ebitda, s.net_income,
         s.stockholders_equity, s.sector, s.year,
         CASE WHEN (isfinite(p.close) OR isinf(p.close)) AND p.close > 0
                   AND (isfinite(s.ordinary_shares_number) OR isinf(s.ordinary_shares_number))
                   AND s.ordinary_shares_number > 0
              THEN p.close * s.ordinary_shares_number END AS market_cap
  FROM p JOIN silver s ON s.ticker = p.ticker AND s.date = p.date
), e AS (
  SELECT *, CASE WHEN market_cap IS NOT NULL AND (isfinite(net_debt) OR isinf(net_debt))
                 THEN market_cap + net_debt END AS enterprise_value
  FROM v
)
SELECT ticker, date, close, shares, market_cap, enterprise_value,
       CASE WHEN enterprise_value IS NOT NULL AND (isfinite(ebitda) OR isinf(ebitda)) AND ebitda > 0
            THEN enterprise_value / ebitda END AS ev_to_ebitda,
       CASE WHEN market_cap IS NOT NULL AND (isfinite(net_income) OR isinf(net_income)) AND net_income > 0
            THEN market_cap / net_income END AS pe_ratio,
       CASE WHEN market_cap IS NOT NULL AND (isfinite(stockholders_equity) OR isinf(stockholders_equity))
                 AND stockholders_equity > 0 THEN market_cap / stockholders_equity END AS price_to_book
FROM e
"""

SECTOR_VALUATION_MEDIANS_FROM_SILVER_SQL = f"""
WITH m AS ({VALUATION_MULTIPLES_FROM_SILVER_SQL}),
j AS (SELECT m.*, s.sector, s.year FROM m JOIN silver s ON s.ticker = m.ticker AND s.date = m.date)
SELECT sector, year, count(ev_to_ebitda) AS n_ev, median(ev_to_ebitda) AS median_ev_to_ebitda,
       count(pe_ratio) AS n_pe, median(pe_ratio) AS median_pe
FROM j WHERE sector IS NOT NULL GROUP BY sector, year
"""
