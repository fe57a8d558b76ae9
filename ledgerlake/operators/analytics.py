"""Reports over the silver table: summaries, explanations, growth, ranks and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col_of, is_missing, is_number
from .wide import CORE_METRICS


def sector_period_summary(silver: DataFrame) -> DataFrame:
    """Per sector and fiscal year: companies, revenue, average margins and grade counts."""
    rev, gm, em, flag = (F.col("total_revenue"), F.col("gross_margin"), F.col("ebitda_margin"),
                         F.col("data_quality_flag"))
    return silver.where(F.col("date").isNotNull()).groupBy("sector", "year").agg(
        F.countDistinct("ticker").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_number(rev) & (rev > 0), rev)).alias("total_revenue"),
        F.avg(F.when(is_number(gm), gm)).alias("avg_gross_margin"),
        F.avg(F.when(is_number(em), em)).alias("avg_ebitda_margin"),
        F.count(F.when(flag == "CLEAN", 1)).alias("n_clean"),
        F.count(F.when(flag == "PARTIAL", 1)).alias("n_partial"),
        F.count(F.when(flag == "INVALID", 1)).alias("n_invalid"),
    )


def revenue_state(rev) -> F.Column:
    return (F.when(rev.isNull(), F.lit("missing")).when(F.isnan(rev), F.lit("nan"))
            .when(rev == 0, F.lit("zero")).when(rev < 0, F.lit("negative")).otherwise(F.lit("ok")))


def partial_reasons(silver: DataFrame) -> DataFrame:
    """Which core metrics are missing, and the revenue state, for every non-clean row."""
    missing = F.array_sort(F.filter(F.array(*[F.when(is_missing(col_of(m)), F.lit(m)) for m in CORE_METRICS]),
                                    lambda x: x.isNotNull()))
    return silver.where(F.col("data_quality_flag").isin("PARTIAL", "INVALID")).select(
        "ticker", "date", "data_quality_flag", revenue_state(F.col("total_revenue")).alias("revenue_state"),
        missing.alias("missing"))


def growth(cur, prior) -> F.Column:
    return F.when(is_number(cur) & is_number(prior) & (prior > 0), cur / prior - 1)


def yoy_growth(silver: DataFrame, min_days: int = 330, max_days: int = 400) -> DataFrame:
    """Growth against the same company's latest row 330 to 400 days earlier."""
    df = silver.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).withColumn(
        "day", F.unix_date("date"))
    w = Window.partitionBy("ticker").orderBy("day").rangeBetween(-max_days, -min_days)
    prior = F.max(F.struct("date", "total_revenue", "ebitda", "net_income")).over(w)
    df = df.select("ticker", "date", "total_revenue", "ebitda", "net_income", prior.alias("p"))
    return df.select(
        "ticker", "date", F.col("p.date").alias("prior_date"),
        growth(F.col("total_revenue"), F.col("p.total_revenue")).alias("revenue_growth"),
        growth(F.col("ebitda"), F.col("p.ebitda")).alias("ebitda_growth"),
        growth(F.col("net_income"), F.col("p.net_income")).alias("net_income_growth"))


def balance_sheet_check(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows where assets differ from liabilities plus equity by more than ``tolerance``."""
    a = F.col("total_assets")
    l_ = F.col("total_liabilities_net_minority_interest")
    e = F.col("stockholders_equity")
    gap = a - l_ - e
    ok = is_number(a) & is_number(l_) & is_number(e) & (a > 0)
    return silver.where(ok & (F.abs(a - (l_ + e)) > tolerance * a)).select(
        "ticker", "date", "total_assets", gap.alias("gap"), (gap / a).alias("gap_ratio"))


def capex_sign_check(latest: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Does the reported free cash flow match cash flow minus or plus capital expenditure?"""
    names = ["operating_cash_flow", "capital_expenditure", "free_cash_flow"]
    wide = latest.where(F.col("metric_name").isin(*names)).groupBy("ticker", "date").pivot(
        "metric_name", names).agg(F.first("value"))
    ocf, capex, rep = F.col("operating_cash_flow"), F.col("capital_expenditure"), F.col("free_cash_flow")
    sub, add = ocf - capex, ocf + capex
    tol = tolerance * F.abs(rep)
    matches = (F.when(F.abs(rep - sub) <= tol, F.lit("subtract")).when(F.abs(rep - add) <= tol, F.lit("add"))
               .otherwise(F.lit("neither")))
    return wide.where(is_number(ocf) & is_number(capex) & is_number(rep)).select(
        "ticker", "date", rep.alias("reported_fcf"), sub.alias("subtract"), add.alias("add"), matches.alias("matches"))


def top_revenue_per_sector(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest companies by revenue per sector and fiscal year (a top-k report)."""
    rev = F.col("total_revenue")
    per_company = silver.where(F.col("sector").isNotNull() & F.col("ticker").isNotNull()
                               & F.col("date").isNotNull() & is_number(rev) & (rev > 0)).groupBy(
        "sector", "year", "ticker").agg(F.max("total_revenue").alias("total_revenue"))
    w = Window.partitionBy("sector", "year").orderBy(F.desc("total_revenue"), F.asc("ticker"))
    ranked = per_company.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("sector", "year", "rank", "ticker", "total_revenue")


def margin_input(silver: DataFrame) -> DataFrame:
    m = F.col("ebitda_margin")
    return silver.where(F.col("sector").isNotNull() & F.col("date").isNotNull() & is_number(m)).select(
        "ticker", "date", "sector", "year", "ebitda_margin")


def margin_rank_in_sector(silver: DataFrame) -> DataFrame:
    w = Window.partitionBy("sector", "year").orderBy("ebitda_margin")
    return margin_input(silver).withColumn("pct_rank", F.percent_rank().over(w))


def metric_outliers(silver: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Robust z-score of the EBITDA margin against sector peers of the same year."""
    g = Window.partitionBy("sector", "year")
    df = margin_input(silver).withColumn("med", F.median("ebitda_margin").over(g))
    df = df.withColumn("mad", F.median(F.abs(F.col("ebitda_margin") - F.col("med"))).over(g))
    z = F.when(F.col("mad") != 0, (F.col("ebitda_margin") - F.col("med")) / (1.4826 * F.col("mad")))
    return df.withColumn("robust_z", z).where(F.abs("robust_z") > threshold).select(
        "ticker", "date", "sector", "year", "ebitda_margin", "robust_z")


def approx_margin_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the EBITDA margin (rank error about 1/accuracy of n)."""
    q = F.percentile_approx("ebitda_margin", [0.25, 0.5, 0.75], accuracy)
    agg = margin_input(silver).groupBy("sector", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("sector", "year", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


def audit_sample(silver: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """``min(k, m)`` rows of every (sector, grade) stratum, reproducible for a seed.

    Each row's draw is a seeded hash of its key, so the sample does not depend
    on partitioning, and the per-stratum top-k runs as a partial window limit.
    """
    draw = F.xxhash64(F.col("ticker"), F.col("date"), F.lit(seed))
    w = Window.partitionBy("sector", "data_quality_flag").orderBy(draw, "ticker", "date")
    ranked = silver.select("sector", "data_quality_flag", "ticker", "date", "total_revenue",
                           F.row_number().over(w).alias("pick"))
    return ranked.where(F.col("pick") <= k).drop("pick")


# Reference SQL (DuckDB) for the reports, stated over a view named ``silver``
# holding the silver table; the tests register Spark's silver there and compare.
# NaN is tested as 'neither finite nor infinite' (DuckDB's isnan() is unreliable
# on columnar scans).

SECTOR_PERIOD_SUMMARY_FROM_SILVER_SQL = """
SELECT sector, year, count(DISTINCT ticker) AS companies, count(*) AS rows,
       sum(CASE WHEN (isfinite(total_revenue) OR isinf(total_revenue)) AND total_revenue > 0
                THEN total_revenue END) AS total_revenue,
       avg(CASE WHEN isfinite(gross_margin) OR isinf(gross_margin) THEN gross_margin END) AS avg_gross_margin,
       avg(CASE WHEN isfinite(ebitda_margin) OR isinf(ebitda_margin) THEN ebitda_margin END) AS avg_ebitda_margin,
       count(*) FILTER (WHERE data_quality_flag = 'CLEAN') AS n_clean,
       count(*) FILTER (WHERE data_quality_flag = 'PARTIAL') AS n_partial,
       count(*) FILTER (WHERE data_quality_flag = 'INVALID') AS n_invalid
FROM silver WHERE date IS NOT NULL GROUP BY sector, year
"""

PARTIAL_REASONS_FROM_SILVER_SQL = """
SELECT ticker, date, data_quality_flag,
       CASE WHEN total_revenue IS NULL THEN 'missing'
            WHEN NOT isfinite(total_revenue) AND NOT isinf(total_revenue) THEN 'nan'
            WHEN total_revenue = 0 THEN 'zero' WHEN total_revenue < 0 THEN 'negative' ELSE 'ok' END AS revenue_state,
       list_sort(list_distinct([
         CASE WHEN ebitda IS NULL OR NOT (isfinite(ebitda) OR isinf(ebitda)) THEN 'ebitda' END,
         CASE WHEN operating_income IS NULL OR NOT (isfinite(operating_income) OR isinf(operating_income))
              THEN 'operating_income' END,
         CASE WHEN gross_profit IS NULL OR NOT (isfinite(gross_profit) OR isinf(gross_profit)) THEN 'gross_profit' END,
         CASE WHEN total_debt IS NULL OR NOT (isfinite(total_debt) OR isinf(total_debt)) THEN 'total_debt' END,
         CASE WHEN cash_and_cash_equivalents IS NULL
                   OR NOT (isfinite(cash_and_cash_equivalents) OR isinf(cash_and_cash_equivalents))
              THEN 'cash_and_cash_equivalents' END,
         CASE WHEN operating_cash_flow IS NULL OR NOT (isfinite(operating_cash_flow) OR isinf(operating_cash_flow))
              THEN 'operating_cash_flow' END,
         CASE WHEN capital_expenditure IS NULL OR NOT (isfinite(capital_expenditure) OR isinf(capital_expenditure))
              THEN 'capital_expenditure' END])) AS missing
FROM silver WHERE data_quality_flag IN ('PARTIAL', 'INVALID')
"""

TOP_REVENUE_PER_SECTOR_FROM_SILVER_SQL = """
WITH c AS (
  SELECT sector, year, ticker, max(total_revenue) AS total_revenue FROM silver
  WHERE sector IS NOT NULL AND ticker IS NOT NULL AND date IS NOT NULL
    AND (isfinite(total_revenue) OR isinf(total_revenue)) AND total_revenue > 0
  GROUP BY sector, year, ticker
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sector, year ORDER BY total_revenue DESC, ticker ASC) AS rank FROM c
)
SELECT sector, year, CAST(rank AS INTEGER) AS rank, ticker, total_revenue FROM r WHERE rank <= 10
"""

MARGIN_RANK_IN_SECTOR_FROM_SILVER_SQL = """
SELECT ticker, date, sector, year, ebitda_margin,
       percent_rank() OVER (PARTITION BY sector, year ORDER BY ebitda_margin) AS pct_rank
FROM silver
WHERE sector IS NOT NULL AND date IS NOT NULL AND (isfinite(ebitda_margin) OR isinf(ebitda_margin))
"""

METRIC_OUTLIERS_FROM_SILVER_SQL = """
WITH m AS (
  SELECT ticker, date, sector, year, ebitda_margin FROM silver
  WHERE sector IS NOT NULL AND date IS NOT NULL AND (isfinite(ebitda_margin) OR isinf(ebitda_margin))
), med AS (SELECT sector, year, median(ebitda_margin) AS med FROM m GROUP BY sector, year),
d AS (SELECT m.*, med.med, abs(m.ebitda_margin - med.med) AS dev FROM m JOIN med USING (sector, year)),
mad AS (SELECT sector, year, median(dev) AS mad FROM d GROUP BY sector, year),
z AS (
  SELECT d.*, CASE WHEN mad.mad <> 0 THEN (d.ebitda_margin - d.med) / (1.4826 * mad.mad) END AS robust_z
  FROM d JOIN mad USING (sector, year)
)
SELECT ticker, date, sector, year, ebitda_margin, robust_z FROM z WHERE abs(robust_z) > 5
"""

YOY_GROWTH_FROM_SILVER_SQL = """
WITH s AS (SELECT ticker, date, total_revenue, ebitda, net_income FROM silver
           WHERE ticker IS NOT NULL AND date IS NOT NULL),
p AS (
  SELECT a.ticker, a.date, max(b.date) AS prior_date
  FROM s a LEFT JOIN s b ON a.ticker = b.ticker
   AND b.date >= CAST(a.date - INTERVAL 400 DAY AS DATE) AND b.date <= CAST(a.date - INTERVAL 330 DAY AS DATE)
  GROUP BY a.ticker, a.date
)
SELECT p.ticker, p.date, p.prior_date,
  CASE WHEN (isfinite(c.total_revenue) OR isinf(c.total_revenue)) AND (isfinite(r.total_revenue) OR isinf(r.total_revenue))
            AND r.total_revenue > 0 THEN c.total_revenue / r.total_revenue - 1 END AS revenue_growth,
  CASE WHEN (isfinite(c.ebitda) OR isinf(c.ebitda)) AND (isfinite(r.ebitda) OR isinf(r.ebitda))
            AND r.ebitda > 0 THEN c.ebitda / r.ebitda - 1 END AS ebitda_growth,
  CASE WHEN (isfinite(c.net_income) OR isinf(c.net_income)) AND (isfinite(r.net_income) OR isinf(r.net_income))
            AND r.net_income > 0 THEN c.net_income / r.net_income - 1 END AS net_income_growth
FROM p JOIN s c ON c.ticker = p.ticker AND c.date = p.date
LEFT JOIN s r ON r.ticker = p.ticker AND r.date = p.prior_date
"""

BALANCE_SHEET_CHECK_FROM_SILVER_SQL = """
SELECT ticker, date, total_assets,
       total_assets - total_liabilities_net_minority_interest - stockholders_equity AS gap,
       (total_assets - total_liabilities_net_minority_interest - stockholders_equity) / total_assets AS gap_ratio
FROM silver
WHERE (isfinite(total_assets) OR isinf(total_assets))
  AND (isfinite(total_liabilities_net_minority_interest) OR isinf(total_liabilities_net_minority_interest))
  AND (isfinite(stockholders_equity) OR isinf(stockholders_equity)) AND total_assets > 0
  AND abs(total_assets - (total_liabilities_net_minority_interest + stockholders_equity)) > 0.01 * total_assets
"""
