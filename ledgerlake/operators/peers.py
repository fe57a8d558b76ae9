"""Comparing companies with each other: returns of cheap shares, and prices implied by peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number
from ..session import work_dir
from .facts import newest_first_key
from .ranking import equal_part, with_positions


def _positive(c: Column) -> Column:
    return is_number(c) & (c > 0)


def shares_known(month_ends: DataFrame, normalized: DataFrame) -> DataFrame:
    """``month_ends`` with the number of shares of ``period_date`` as it was known on ``trade_date``.

    A company's facts of one period are few, one for each document that reports it, so they are joined by company and
    period, and the newest that was known wins.
    """
    facts = normalized.where("metric_name = 'ordinary_shares_number'").select(
        "ticker", F.col("date").alias("period_date"), F.try_to_date(F.substring("ingestion_timestamp", 1, 10), "yyyy-MM-dd").alias("known_on"),
        F.struct(newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), F.col("value")).alias("rank"), "value").alias("fact"))
    known = month_ends.select("ticker", "trade_date", "period_date").join(facts, ["ticker", "period_date"]).where("known_on <= trade_date")
    shares = known.groupBy("ticker", "trade_date").agg(F.max("fact")["value"].alias("shares"))
    return month_ends.join(shares, ["ticker", "trade_date"], "left")


def value_backtest(revenue_known: DataFrame, normalized: DataFrame, groups: int = 5) -> DataFrame:
    """The next month's mean return of companies grouped each month by price to sales, the cheapest first.

    ``revenue_known`` has a row for each ticker and trading day with the revenue known then; its last day with a positive
    close stands for a month.  Only what was known on that day decides the group.
    """
    month = F.trunc("trade_date", "month")
    last = F.max(F.struct("trade_date", "close", "period_date", "revenue"))
    ends = revenue_known.where(_positive(F.col("close"))).groupBy("ticker", month.alias("month")).agg(last.alias("day")).select("ticker", "month", "day.*")
    later = Window.partitionBy("ticker").orderBy("month")
    follows = F.lead("month").over(later) == F.add_months("month", 1)
    ends = ends.withColumn("next_return", F.when(follows, F.lead("close").over(later) / F.col("close") - 1))
    priced = shares_known(ends, normalized).where(_positive(F.col("shares")) & _positive(F.col("revenue")))
    ranked = with_positions(priced.select("month", (F.col("close") * F.col("shares") / F.col("revenue")).alias("ps"), "ticker", "next_return"), ["month"], ["ps", "ticker"])
    return ranked.groupBy("month", equal_part(F.col("position"), F.col("members"), groups).alias("quintile")).agg(
        F.count(F.lit(1)).alias("members"), F.count("next_return").alias("priced"), F.avg("next_return").alias("avg_return"))


def _median_of_others(rows: DataFrame, value: str) -> DataFrame:
    """(ticker, date, peers, median) of ``value`` over the rows of other tickers in the same sector and year.

    Without its own rows, the k-th value of a group is the k-th in order, moved on past each own row before it.  So a
    company needs only its own positions and the one or two values at the middle, and no company meets another.
    """
    group = ["sector", "year"]
    placed = with_positions(rows.where(F.col(value).isNotNull()).select(*group, value, "ticker", "date"), group, [value, "ticker", "date"]).checkpoint()
    own = placed.groupBy(*group, "ticker").agg(F.array_sort(F.collect_list("position")).alias("own"))
    sizes = placed.groupBy(*group).agg(F.first("members").alias("members"))
    wanted = rows.select(*group, "ticker").distinct().join(sizes, group, "left").join(own, [*group, "ticker"], "left").select(
        *group, "ticker", F.coalesce("own", F.array().cast("array<long>")).alias("own"), F.coalesce("members", F.lit(0)).alias("members"))
    wanted = wanted.withColumn("peers", F.col("members") - F.size("own"))
    moved = lambda k: F.aggregate("own", k, lambda at, mine: F.when(mine <= at, at + 1).otherwise(at))
    middle = F.when(F.col("peers") > 0, F.array(moved(F.floor((F.col("peers") + 1) / 2)), moved(F.floor(F.col("peers") / 2) + 1)))
    wanted = wanted.select(*group, "ticker", "peers", middle.alias("at"))
    # The companies of a group want the same few values; those are looked up once and handed out as a small map.
    near = wanted.select(*group, F.explode("at").alias("position")).distinct().join(placed.select(*group, "position", value), [*group, "position"])
    values = near.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("position", value))).alias("values"))
    found = lambda k: F.element_at("values", F.col("at")[k])
    return wanted.join(values, group, "left").select(*group, "ticker", "peers", F.when(F.col("peers") > 0, (found(0) + found(1)) / 2).alias("median"))


def peer_implied_price(valued: DataFrame) -> DataFrame:
    """The share price at which a company would trade on the median multiples of its sector's other companies.

    ``valued`` has a row for each company and period with its multiples, shares, ebitda, net_debt, net_income, sector
    and year.
    """
    work_dir(valued.sparkSession)
    rows = valued = valued.where("sector IS NOT NULL").checkpoint()  # few narrow rows, read several times below
    for value, peers, median in (("ev_to_ebitda", "ev_peers", "peer_ev_to_ebitda"), ("pe_ratio", "pe_peers", "peer_pe")):
        others = _median_of_others(valued, value).withColumnsRenamed({"peers": peers, "median": median})
        rows = rows.join(others, ["sector", "year", "ticker"])
    shares, ebitda, debt, income = (F.col(c) for c in ("shares", "ebitda", "net_debt", "net_income"))
    by_ebitda = F.when(_positive(shares) & _positive(ebitda) & is_number(debt), (F.col("peer_ev_to_ebitda") * ebitda - debt) / shares)
    by_earnings = F.when(_positive(shares) & _positive(income), F.col("peer_pe") * income / shares)
    return rows.select("ticker", "date", "sector", "year", "close", "ev_peers", "peer_ev_to_ebitda", by_ebitda.alias("price_by_ebitda"),
                       "pe_peers", "peer_pe", by_earnings.alias("price_by_earnings"))
