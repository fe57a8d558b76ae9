"""Revenue forecasts for the next fiscal year, replayed for all past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days from one fiscal year's end to the next one's.
NEXT_YEAR = (330, 400)


def next_year_revenue(silver: DataFrame, market_years: float = 2.0, no_change_years: float = 20.0) -> DataFrame:
    """For every period with revenue, the revenue forecast for a fiscal year later and, where it is known, the actual one.

    A company is expected to grow as it did on average, where its own years weigh against ``market_years`` years of average
    growth of all companies, and these against ``no_change_years`` years without growth.  A forecast uses only periods that
    ended by its own date.  Growth is averaged as a logarithm, in millionths, so that sums don't depend on the order of rows;
    a year counts as tenfold growth or shrinkage at most.
    """
    revenue = F.col("total_revenue")
    known = (silver.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & (revenue > 0) & (revenue < float("inf")))
             .select("ticker", F.col("date").alias("base_date"), revenue.alias("base_revenue"), F.unix_date("date").alias("day")))
    company = Window.partitionBy("ticker").orderBy("day")
    following = F.first(F.struct(F.col("base_date").alias("date"), F.col("base_revenue").alias("revenue"))).over(company.rangeBetween(*NEXT_YEAR))
    years = known.withColumn("next", following)
    ratio = F.ln(F.col("next.revenue")) - F.ln("base_revenue")
    limit = F.ln(F.lit(10.0))
    growth = F.round(1e6 * F.greatest(-limit, F.least(limit, ratio))).cast("long")
    grown = (years.where("next IS NOT NULL").groupBy("ticker", F.unix_date("next.date").alias("day"))
             .agg(F.sum(growth).alias("growth"), F.count(F.lit(1)).alias("n")))
    by_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day on which periods end
    market = (known.select("day").distinct().join(grown.groupBy("day").agg(F.sum("growth").alias("growth"), F.sum("n").alias("n")), "day", "left")
              .select("day", (F.coalesce(F.sum("growth").over(by_day), F.lit(0)) / (F.coalesce(F.sum("n").over(by_day), F.lit(0)) + no_change_years)).alias("market")))
    past = company.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, n = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in ("growth", "n"))
    expected = (own + market_years * F.col("market")) / (n + market_years) / 1e6
    forecast = years.join(grown, ["ticker", "day"], "left").join(market, "day").withColumn("expected", expected)
    largest = F.lit(1.7976931348623157e308)
    predicted = F.greatest(F.lit(5e-324), F.least(largest, F.col("base_revenue") * F.exp("expected")))
    return forecast.select("ticker", "base_date", "base_revenue", predicted.alias("predicted_revenue"),
                           F.col("next.date").alias("next_date"), F.col("next.revenue").alias("actual_revenue"))
