"""The gold layer: a company dimension and a fact table ready for analysts.

``companies`` holds every company that silver or the provider profiles know, also
those without facts.  ``financials`` holds one row per company and period: silver's
headline measures with revenue growth and valuation multiples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import write_table

COMPANY_COLUMNS = ("long_name", "country", "currency", "sector")
MEASURES = ("total_revenue", "revenue_growth", "ebitda", "ebitda_margin", "free_cash_flow", "net_debt", "market_cap",
            "ev_to_ebitda", "pe_ratio")


def company_dimension(silver: DataFrame, profiles: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per ticker of silver or the newest profiles; what a source lacks is NULL."""
    tickers = silver.select("ticker").unionByName(profiles.select("ticker")).where("ticker IS NOT NULL").distinct()
    return (tickers.join(profiles.select("ticker", "long_name", "country", "currency"), "ticker", "left")
            .join(lookup.select("ticker", "sector"), "ticker", "left"))


def financial_facts(silver: DataFrame, growth: DataFrame, multiples: DataFrame) -> DataFrame:
    """One row per silver row with a ticker and a date, whatever its grade."""
    keys = ["ticker", "date"]
    rows = silver.where("ticker IS NOT NULL AND date IS NOT NULL").select(
        *keys, "year", "total_revenue", "ebitda", "ebitda_margin", "free_cash_flow", "net_debt", "data_quality_flag")
    return (rows.join(growth.select(*keys, "revenue_growth"), keys, "left")
            .join(multiples.select(*keys, "market_cap", "ev_to_ebitda", "pe_ratio"), keys, "left")
            .select(*keys, "year", *MEASURES, "data_quality_flag"))


def publish_gold(companies: DataFrame, facts: DataFrame, uri: str) -> None:
    """Replaces both tables under ``uri``; raises ``ValueError`` if a fact doesn't have exactly one company."""
    spark = companies.sparkSession
    write_table(companies, f"{uri}/companies")
    write_table(facts, f"{uri}/financials")
    known = spark.read.parquet(f"{uri}/companies").groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    wrong = spark.read.parquet(f"{uri}/financials").join(known, "ticker", "left").where("n IS NULL OR n != 1").select("ticker").first()
    if wrong:
        raise ValueError(f"{wrong.ticker} has facts but not exactly one row in the company dimension")


def read_gold(spark: SparkSession, uri: str) -> DataFrame:
    """Every published fact with its company's columns."""
    facts = spark.read.parquet(f"{uri}/financials").join(spark.read.parquet(f"{uri}/companies"), "ticker")
    return facts.select("ticker", "date", "year", *COMPANY_COLUMNS, *MEASURES, "data_quality_flag")
