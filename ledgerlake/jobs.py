"""Runnable jobs: each takes a session and a data folder of landed tables.

Every function here reads the tables it needs from ``data_dir`` and returns a
DataFrame; no data rows are collected to the driver.  Most results are lazy.
Jobs that write (the silver job, bronze landing, silver publishing, rejects)
run their writes when called, under a new folder of the session's shared work
folder, and return what reading their output back gives; the two models are
fitted when called and score lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import facts as facts_ops
from .operators import wide as wide_ops
from .plans import silver as silver_plan
from .sources import bronze
from .sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- bronze documents -------------------------------------------------------

def bronze_parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted current bronze documents with statement sizes and whether prices exist."""
    from .operators.bronze_checks import parse_summary

    return parse_summary(_t(spark, data_dir).bronze_objects)


def bronze_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted current document against the key its timestamp and ticker imply."""
    from .operators.bronze_checks import partition_key_check

    return partition_key_check(_t(spark, data_dir).bronze_objects)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current object versions that cannot become facts, written to their own folder and read back."""
    from .plans.storage import write_table
    from .session import new_run_dir

    path = f"{new_run_dir(spark, 'bronze-rejects')}/rejects"
    write_table(bronze.rejected_documents(_t(spark, data_dir).bronze_objects), path)
    return spark.read.parquet(path)


def ingest_bronze_snapshots(spark: SparkSession, data_dir: str, data_source: str = "quotes_api") -> DataFrame:
    """Land the provider fetches into a new bronze store and read the landed documents back."""
    from .plans.ingest import read_landing, run_ingestion
    from .session import new_run_dir

    t = _t(spark, data_dir)
    run = new_run_dir(spark, "ingest")
    run_ingestion(t.watchlist, t.fetch_log, t.provider_statements, t.provider_prices, t.provider_profiles,
                  f"{run}/store", f"{run}/report", data_source)
    return read_landing(spark, f"{run}/store", f"{run}/report")


def bronze_replaced_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object version that a newer one replaced, with the fields and cells that changed."""
    from .operators.versions import replaced_versions

    return replaced_versions(_t(spark, data_dir).bronze_objects)


# --- facts --------------------------------------------------------------------

def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted document, statement and period key, with its metric count."""
    return facts_ops.statement_periods(_t(spark, data_dir).bronze_objects)


def statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long facts of accepted current documents, keys exactly as written."""
    return facts_ops.statement_facts(_t(spark, data_dir).bronze_objects)


def normalized_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long facts with the period as a date and quarter and the metric name normalized."""
    return facts_ops.normalized_facts(_t(spark, data_dir).bronze_objects)


def latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest value of every metric per company and period."""
    return facts_ops.latest_facts(_t(spark, data_dir).bronze_objects)


def facts_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest facts with the company's sector (NULL when the dimension lacks it)."""
    t = _t(spark, data_dir)
    return facts_ops.facts_with_sector(t.bronze_objects, t.sector_lookup)


def metric_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line-item name with its normalized form and collisions."""
    t = _t(spark, data_dir)
    return facts_ops.metric_name_map(t.bronze_objects, t.provider_statements)


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period key text with its date, calendar quarter and year."""
    t = _t(spark, data_dir)
    return facts_ops.period_calendar(t.bronze_objects, t.provider_statements)


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics whose value changed between consecutive snapshots."""
    return facts_ops.restatement_changes(_t(spark, data_dir).bronze_objects)


def fiscal_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's fiscal year-end convention, from the period dates it reports."""
    return facts_ops.fiscal_year_ends(facts_ops.normalized_facts(_t(spark, data_dir).bronze_objects))


def cross_statement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics one document reports in two statements with different values."""
    return facts_ops.cross_statement_conflicts(_t(spark, data_dir).bronze_objects)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's companies that report a metric with a number."""
    return facts_ops.metric_coverage(facts_ops.latest_facts(_t(spark, data_dir).bronze_objects))


def provider_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest provider value of every line item, straight from the fetches."""
    t = _t(spark, data_dir)
    return facts_ops.provider_latest_facts(t.provider_statements, t.fetch_log)


def bronze_provider_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose newest bronze and newest provider values disagree."""
    t = _t(spark, data_dir)
    return facts_ops.bronze_provider_drift(t.bronze_objects, t.provider_statements, t.fetch_log)


# --- wide and silver ----------------------------------------------------------

def wide_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company and period with one column per metric."""
    t = _t(spark, data_dir)
    normalized = facts_ops.normalized_facts(t.bronze_objects)
    return wide_ops.wide_statements(facts_ops.latest_facts_from(normalized), t.sector_lookup,
                                    wide_ops.metric_names(normalized))


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """EBITDA with fallback, margins, free cash flow and net debt per company-period."""
    wide = wide_statements(spark, data_dir)
    return wide_ops.derive_measures(wide).select(
        "ticker", "date", "ebitda", "gross_margin", "ebitda_margin", "free_cash_flow", "net_debt")


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CLEAN / PARTIAL / INVALID grade with its two inputs per company-period."""
    return wide_ops.quality_columns(wide_ops.derive_measures(wide_statements(spark, data_dir)))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graded silver table over the whole bronze store (every metric column)."""
    t = _t(spark, data_dir)
    return silver_plan.silver_statements(t.bronze_objects, t.sector_lookup)


def _silver_for(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    """Silver with only the metric columns a report reads.

    The derivation inputs are always included, so measures and grades are
    those of the full table and the rows are the same; naming the columns
    skips the discovery of every metric name and narrows the pivot.
    """
    t = _t(spark, data_dir)
    names = sorted(set(wide_ops.DERIVATION_INPUTS) | {"net_income", *metrics})
    return silver_plan.silver_statements(t.bronze_objects, t.sector_lookup, names)


def silver_cell_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object version, statement and line item behind every amount of silver, derived ones included."""
    from .operators.lineage import silver_cell_lineage

    return silver_cell_lineage(_t(spark, data_dir).bronze_objects)


def completed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items missing from silver that accounting identities imply; contradictions are written to their own folder."""
    from .operators import completion
    from .plans.storage import write_table
    from .session import new_run_dir

    rows = _silver_for(spark, data_dir, *completion.TERMS)
    write_table(completion.contradictions(rows), f"{new_run_dir(spark, 'completed-statements')}/contradictions")
    return completion.completed_statements(rows)


SILVER_COLUMNS = (
    "ticker", "date", "fiscal_quarter", "sector", "total_revenue", "gross_profit", "operating_income",
    "depreciation_and_amortization", "ebitda", "net_income", "total_debt", "cash_and_cash_equivalents",
    "operating_cash_flow", "capital_expenditure", "gross_margin", "ebitda_margin", "free_cash_flow", "net_debt",
    "data_quality_flag", "year",
)


def silver_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver job end to end: rejects quarantined, silver written partitioned by
    sector and year under a new run folder, and read back with its headline columns."""
    from .plans.storage import read_silver
    from .session import new_run_dir

    t = _t(spark, data_dir)
    run = new_run_dir(spark, "silver-job")
    silver_plan.run_silver_job(t.bronze_objects, t.sector_lookup, f"{run}/silver", f"{run}/rejects")
    return read_silver(spark, f"{run}/silver", SILVER_COLUMNS)


def silver_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver to a destination as a full refresh and read the destination back."""
    from .plans.storage import read_silver, write_silver
    from .session import new_run_dir

    dest = new_run_dir(spark, "silver-published")
    write_silver(silver(spark, data_dir), dest)
    return read_silver(spark, dest, ("ticker", "date", "data_quality_flag", "sector", "year"))


def silver_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01T00:00:00.000000") -> DataFrame:
    """Silver as it stood at a past moment, from the snapshots known by then."""
    t = _t(spark, data_dir)
    s = silver_plan.silver_as_of(t.bronze_objects, t.sector_lookup, as_of)
    return silver_plan.silver_columns(s, ("ticker", "date", "sector", "total_revenue", "ebitda", "ebitda_margin",
                                          "data_quality_flag", "year"))



def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that silver has had, each row with the span of time in which it held."""
    from .operators.history import silver_history

    t = _t(spark, data_dir)
    return silver_history(t.bronze_objects, t.sector_lookup)


# --- snapshots and ingestion --------------------------------------------------

def universe_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list of tickers to request, with the lists naming them."""
    from .operators.ingestion import universe_tickers as run

    return run(_t(spark, data_dir).watchlist)


def sector_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector dimension with the number of companies per sector."""
    from .operators.ingestion import sector_dimension as run

    return run(_t(spark, data_dir).sector_lookup)


def nest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch's statement cells nested into period -> metric -> value maps."""
    from .operators.snapshots import nest_statements as run

    return run(_t(spark, data_dir).provider_statements)


def pack_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch's distinct price bars as ordered records."""
    from .operators.snapshots import pack_price_history as run

    return run(_t(spark, data_dir).provider_prices)


def require_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: may a snapshot be built (a non-empty income statement)?"""
    from .operators.snapshots import require_income_statement as run

    t = _t(spark, data_dir)
    return run(t.fetch_log, t.provider_statements)


def _snapshots(spark: SparkSession, data_dir: str, data_source: str) -> DataFrame:
    from .operators.snapshots import assemble_snapshots

    t = _t(spark, data_dir)
    return assemble_snapshots(t.fetch_log, t.provider_statements, t.provider_prices, t.provider_profiles,
                              data_source)


def assemble_snapshot(spark: SparkSession, data_dir: str, data_source: str = "quotes_api") -> DataFrame:
    """One stamped snapshot per request that returned an income statement."""
    snaps = _snapshots(spark, data_dir, data_source)
    return snaps.select("fetch_id", "ticker", "ingestion_timestamp", "data_source", "income_statement",
                        "balance_sheet", "cash_flow", "info", F.size("price_history").cast("int").alias("n_bars"))


def encode_snapshot_json(spark: SparkSession, data_dir: str, data_source: str = "quotes_api") -> DataFrame:
    """Each snapshot as the JSON text stored in bronze."""
    from .operators.snapshots import encode_snapshot

    encoded = encode_snapshot(_snapshots(spark, data_dir, data_source))
    return encoded.select("fetch_id", "body", F.length("body").cast("int").alias("body_chars"))


def ingest_skipped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers that landed nothing, with the reason."""
    from .operators.ingestion import skipped_tickers

    t = _t(spark, data_dir)
    return skipped_tickers(t.watchlist, t.fetch_log, t.provider_statements)


def ingestion_freshness(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Per universe ticker: last successful fetch, last snapshot, staleness."""
    from .operators.ingestion import ingestion_freshness as run

    t = _t(spark, data_dir)
    return run(t.watchlist, t.fetch_log, t.provider_statements, t.bronze_objects, as_of)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers appear in the universe, fetch log, dimension and bronze."""
    from .operators.ingestion import universe_coverage as run

    t = _t(spark, data_dir)
    return run(t.watchlist, t.fetch_log, t.sector_lookup, t.bronze_objects)


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion run: attempts, outcomes, time span and rows returned."""
    from .operators.ingestion import fetch_run_summary as run

    t = _t(spark, data_dir)
    return run(t.fetch_log, t.provider_statements, t.provider_prices)


def provider_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: exact repeated rows in the statement and price extracts."""
    from .operators.ingestion import provider_duplicate_rows as run

    t = _t(spark, data_dir)
    return run(t.provider_statements, t.provider_prices)


# --- bronze store checks ------------------------------------------------------

def bronze_duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body texts listed at least twice across all object versions."""
    from .operators.bronze_checks import duplicate_bodies

    return duplicate_bodies(_t(spark, data_dir).bronze_objects)


def bronze_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price records stored in current bronze documents, one row per bar."""
    from .operators.bronze_checks import bronze_price_bars as run

    return run(_t(spark, data_dir).bronze_objects)


def bronze_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of current bodies, with null counts and shares."""
    from .operators.bronze_checks import field_inventory

    return field_inventory(_t(spark, data_dir).bronze_objects)


# --- prices -------------------------------------------------------------------

def latest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reconciled daily bar per ticker and trading date, the latest fetch winning."""
    from .operators import prices

    t = _t(spark, data_dir)
    return prices.latest_price_bars(t.provider_prices, t.fetch_log)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close simple and log returns per ticker."""
    from .operators import prices

    return prices.daily_returns(latest_price_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """20, 50 and 200-bar simple moving averages of the close."""
    from .operators import prices

    return prices.moving_averages(latest_price_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized volatility from the last twenty log returns."""
    from .operators import prices

    return prices.rolling_volatility(daily_returns(spark, data_dir))


def next_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's revenue forecast for the year after each of its periods, beside what it became."""
    from .operators.forecast import next_year_revenue

    return next_year_revenue(silver_statements(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's price history, cut where its volatility changed."""
    from .operators.regimes import volatility_regimes

    return volatility_regimes(daily_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst peak-to-trough decline of the close per ticker and year."""
    from .operators import prices

    return prices.max_drawdown(latest_price_bars(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive bars more than four calendar days apart."""
    from .operators import prices

    return prices.price_gaps(latest_price_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose volume exceeds four times the previous twenty-bar average."""
    from .operators import prices

    return prices.volume_spikes(latest_price_bars(spark, data_dir))


def dividend_yield_ttm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month dividends and yield at each ticker's last bar."""
    from .operators import prices

    return prices.dividend_yield_ttm(latest_price_bars(spark, data_dir))


def sector_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily sector returns and their compounded level."""
    from .operators import prices

    return prices.sector_daily_index(daily_returns(spark, data_dir), _t(spark, data_dir).sector_lookup)


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends and stock splits per ticker and year."""
    from .operators import prices

    return prices.corporate_actions(latest_price_bars(spark, data_dir))


def exchange_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traded value per listing venue."""
    from .operators import prices

    return prices.exchange_daily_turnover(latest_price_bars(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the provider re-adjusted a day's close across fetches."""
    from .operators import prices

    return prices.price_revisions(_t(spark, data_dir).provider_prices)


def approx_distinct_tickers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers with a bar on each trading date."""
    from .operators import approx

    return approx.approx_distinct_tickers_daily(_t(spark, data_dir).provider_prices)


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers holding at least one percent of all price rows (estimated)."""
    from .operators import approx

    return approx.approx_heavy_tickers(_t(spark, data_dir).provider_prices)


def _correlation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators import correlation

    series = correlation.sector_returns(daily_returns(spark, data_dir), _t(spark, data_dir).sector_lookup)
    return correlation.correlation_candidates(series)


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's three most correlated same-sector peers in 2026."""
    from .operators import correlation

    return correlation.return_correlation_peers(_correlation_candidates(spark, data_dir))


def peer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of strongly correlated same-sector tickers."""
    from .operators import correlation

    return correlation.peer_components(spark, _correlation_candidates(spark, data_dir))


# --- reports over silver ------------------------------------------------------

def sector_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver summarized per sector and fiscal year."""
    from .operators import analytics

    return analytics.sector_period_summary(_silver_for(spark, data_dir))


def partial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each non-clean silver row is not clean."""
    from .operators import analytics

    return analytics.partial_reasons(_silver_for(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth in revenue, EBITDA and net income."""
    from .operators import analytics

    return analytics.yoy_growth(silver_plan.silver_columns(
        _silver_for(spark, data_dir), ("ticker", "date", "total_revenue", "ebitda", "net_income")))


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-periods whose balance sheet does not balance within one percent."""
    from .operators import analytics

    cols = ("ticker", "date", "total_assets", "total_liabilities_net_minority_interest", "stockholders_equity")
    wide = _silver_for(spark, data_dir, *cols[2:])
    return analytics.balance_sheet_check(silver_plan.silver_columns(wide, cols))


def capex_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reported free cash flow subtracts or adds capital expenditure."""
    from .operators import analytics

    return analytics.capex_sign_check(facts_ops.latest_facts(_t(spark, data_dir).bronze_objects))


def top_revenue_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest companies by revenue per sector and year."""
    from .operators import analytics

    return analytics.top_revenue_per_sector(_silver_for(spark, data_dir))


def margin_rank_in_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of the EBITDA margin among sector peers of the year."""
    from .operators import analytics

    return analytics.margin_rank_in_sector(_silver_for(spark, data_dir))


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-periods with an extreme EBITDA margin by robust z-score."""
    from .operators import analytics

    return analytics.metric_outliers(_silver_for(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate EBITDA-margin quartiles per sector and year."""
    from .operators import analytics

    return analytics.approx_margin_quantiles(_silver_for(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """A reproducible stratified sample of silver rows for manual review."""
    from .operators import analytics

    return analytics.audit_sample(_silver_for(spark, data_dir), k, seed)


# --- valuation ----------------------------------------------------------------

# Metrics the valuation reports read beyond the derivation inputs.
VALUATION_METRICS = ("ordinary_shares_number", "stockholders_equity")

def price_at_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last positive close within ten days before each period end."""
    from .operators import valuation

    return valuation.price_at_period_end(_silver_for(spark, data_dir), latest_price_bars(spark, data_dir))


def valuation_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap, enterprise value and multiples at the period-end price."""
    from .operators import valuation

    wide = _silver_for(spark, data_dir, *VALUATION_METRICS)
    m = valuation.valuation_multiples(wide, latest_price_bars(spark, data_dir))
    return m.drop("sector", "year")


def sector_valuation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median EV/EBITDA and P/E per sector and year."""
    from .operators import valuation

    wide = _silver_for(spark, data_dir, *VALUATION_METRICS)
    m = valuation.valuation_multiples(wide, latest_price_bars(spark, data_dir))
    return valuation.sector_valuation_medians(m)


def point_in_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every bar, the newest annual revenue known that day and price to sales."""
    from .operators import valuation

    objects = _t(spark, data_dir).bronze_objects
    normalized = facts_ops.normalized_facts(objects)
    return valuation.point_in_time_revenue(normalized, facts_ops.latest_facts_from(normalized),
                                           latest_price_bars(spark, data_dir))


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether shares that were cheap by the sales known then did better in the next month."""
    from .operators import peers, valuation

    normalized = facts_ops.normalized_facts(_t(spark, data_dir).bronze_objects)
    known = valuation.point_in_time_revenue(normalized, facts_ops.latest_facts_from(normalized), latest_price_bars(spark, data_dir))
    return peers.value_backtest(known, normalized)


def peer_implied_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share price at the median multiples of its sector's other companies."""
    from .operators import peers, valuation

    wide = _silver_for(spark, data_dir, *VALUATION_METRICS)
    keep = ("sector", "year", "ebitda", "net_debt", "net_income")
    return peers.peer_implied_price(valuation.valuation_multiples(wide, latest_price_bars(spark, data_dir), keep))


# --- profiles -----------------------------------------------------------------

def company_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension from each ticker's newest non-empty profile."""
    from .operators import profiles

    t = _t(spark, data_dir)
    return profiles.company_profile_latest(t.provider_profiles, t.fetch_log)


def company_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each company's name, sector, industry and head count."""
    from .operators import profiles

    t = _t(spark, data_dir)
    return profiles.company_profile_history(t.provider_profiles, t.fetch_log)


def sector_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose provider sector disagrees with the dimension."""
    from .operators import profiles

    t = _t(spark, data_dir)
    return profiles.sector_mismatch(t.provider_profiles, t.fetch_log, t.sector_lookup)


def company_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers of each company's latest profile, one row per officer."""
    from .operators import profiles

    t = _t(spark, data_dir)
    return profiles.company_officers(t.provider_profiles, t.fetch_log)



# --- learning -------------------------------------------------------------------

def company_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K-means peer groups of company-periods by margin, leverage and cash conversion."""
    from .operators import learning

    return learning.company_clusters(_silver_for(spark, data_dir), k=k)


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors predicted for companies missing from the dimension."""
    from .operators import learning, profiles

    t = _t(spark, data_dir)
    latest = profiles.latest_profiles(t.provider_profiles, t.fetch_log)
    return learning.sector_classifier(_silver_for(spark, data_dir), latest, t.sector_lookup)


def sector_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the sector model predicts companies that it has not seen, per sector."""
    from .operators import learning, profiles

    t = _t(spark, data_dir)
    latest = profiles.latest_profiles(t.provider_profiles, t.fetch_log)
    return learning.evaluate_sector_model(_silver_for(spark, data_dir), latest, t.sector_lookup)


# --- gold ---------------------------------------------------------------------

def gold_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the company dimension and the financial facts, and reads them back joined."""
    from .operators import analytics, valuation
    from .plans import gold
    from .session import new_run_dir

    uri, profiles, lookup = new_run_dir(spark, "gold"), company_profile_latest(spark, data_dir), _t(spark, data_dir).sector_lookup
    silver = _silver_for(spark, data_dir, *VALUATION_METRICS)
    silver = silver_plan.silver_columns(silver, dict.fromkeys((*SILVER_COLUMNS, *VALUATION_METRICS))).persist()
    try:
        facts = gold.financial_facts(silver, analytics.yoy_growth(silver), valuation.valuation_multiples(silver, latest_price_bars(spark, data_dir)))
        gold.publish_gold(gold.company_dimension(silver, profiles, lookup), facts, uri)
    finally:
        silver.unpersist()
    return gold.read_gold(spark, uri)
