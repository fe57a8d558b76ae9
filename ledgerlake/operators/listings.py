"""Listings of one company under different tickers, found by names that are alike and prices that move together.

Exchanges differ in currency, in holidays and in how they write a name.  So prices are compared by their moves from one
calendar day to the next, less the average move of all listings on that day, and names by their letters.

Pairs are proposed by blocks: two listings meet if their names start with the same letters, in whatever order, and two of
their largest moves in a half-year fall on the same days in the same directions.  Companies that only share a name, or
only a market, hardly ever meet, so that blocks stay small however many listings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number

LETTERS = 4  # of a name's start, in a block's key
LARGEST = 5  # moves of a half-year; two of them are in a block's key
MIN_DAYS, MIN_CORRELATION = 40, 0.9
MAX_EDITS = 0.2  # of the shorter name's length, and two at least


def plain_name(name: Column) -> Column:
    """The name in capitals, with letters and digits only."""
    return F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]+", "")


def price_moves(bars: DataFrame) -> DataFrame:
    """(ticker, trade_date, move): log returns over one calendar day, less the day's average over all tickers."""
    order = Window.partitionBy("ticker").orderBy("trade_date")
    usable = bars.where(F.col("trade_date").isNotNull() & is_number(F.col("close")) & (F.col("close") > 0))
    returns = usable.select("ticker", "trade_date", F.log(F.col("close") / F.lag("close").over(order)).alias("move"),
                            F.datediff("trade_date", F.lag("trade_date").over(order)).alias("days")).where("days = 1")
    market = returns.groupBy("trade_date").agg(F.avg("move").alias("market"))
    return returns.join(market, "trade_date").select("ticker", "trade_date", (F.col("move") - F.col("market")).alias("move"))


def _proposed(names: DataFrame, moves: DataFrame) -> DataFrame:
    """Pairs of listings that meet in a block, each once, with the names' letters."""
    half = F.year("trade_date") * 2 + F.floor((F.month("trade_date") - 1) / 6)
    largest = Window.partitionBy("ticker", "half").orderBy(F.desc(F.abs("move")), "trade_date")
    marked = moves.withColumn("half", half).withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= LARGEST)
    days = marked.groupBy("ticker", "half").agg(F.sort_array(F.collect_list(F.struct("trade_date", (F.col("move") > 0).alias("up")))).alias("days"))
    both = F.flatten(F.transform("days", lambda a: F.transform(F.filter("days", lambda b: b["trade_date"] > a["trade_date"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    head = F.array_join(F.array_sort(F.split(F.substring("letters", 1, LETTERS), "")), "")
    keyed = days.join(names, "ticker").select("ticker", "letters", head.alias("head"), F.explode(both).alias("days"))
    other = keyed.select(F.col("ticker").alias("other_ticker"), F.col("letters").alias("other_letters"), "head", "days")
    return keyed.join(other, ["head", "days"]).where("ticker < other_ticker").select("ticker", "other_ticker", "letters", "other_letters").distinct()


def cross_listed_companies(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Pairs of ``listings`` (ticker, name) that are one company, going by names and ``bars`` (ticker, trade_date, close).

    A name may be cut short and have a few letters wrong or swapped.  Listings without a name, or with fewer than
    ``MIN_DAYS`` moves on common days, are in no pair.
    """
    names = listings.where("ticker IS NOT NULL").dropDuplicates(["ticker"]).select("ticker", "name", plain_name(F.col("name")).alias("letters")).where("letters != ''")
    moves = price_moves(bars)
    shorter = F.least(F.length("letters"), F.length("other_letters"))
    edits = F.levenshtein(F.substring("letters", F.lit(1), shorter), F.substring("other_letters", F.lit(1), shorter))
    alike = _proposed(names.drop("name"), moves).where(edits <= F.greatest(F.lit(2.0), MAX_EDITS * shorter)).select("ticker", "other_ticker")
    other = moves.select(F.col("ticker").alias("other_ticker"), "trade_date", F.col("move").alias("other_move"))
    together = alike.join(moves, "ticker").join(other, ["other_ticker", "trade_date"]).groupBy("ticker", "other_ticker").agg(
        F.corr("move", "other_move").alias("correlation"), F.count(F.lit(1)).alias("days"))
    found = together.where((F.col("days") >= MIN_DAYS) & (F.col("correlation") >= MIN_CORRELATION)).select("ticker", "other_ticker")
    return found.join(names.select("ticker", "name"), "ticker").join(
        names.select(F.col("ticker").alias("other_ticker"), F.col("name").alias("other_name")), "other_ticker").select(
        "ticker", "other_ticker", "name", "other_name")
