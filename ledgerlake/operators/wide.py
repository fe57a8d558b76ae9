"""The wide company-period table: pivot, derived measures and the quality grade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, is_missing, safe_divide

KEY_COLUMNS = ("ticker", "date", "fiscal_quarter", "sector")

# Core metrics whose absence makes a row PARTIAL (EBITDA counted after the fallback).
CORE_METRICS = (
    "ebitda",
    "operating_income",
    "gross_profit",
    "total_debt",
    "cash_and_cash_equivalents",
    "operating_cash_flow",
    "capital_expenditure",
)

# Inputs of the derived measures; an input absent from the data is a NULL column.
DERIVATION_INPUTS = CORE_METRICS + ("total_revenue", "depreciation_and_amortization")

DERIVED_COLUMNS = ("ebitda", "gross_margin", "ebitda_margin", "free_cash_flow", "net_debt")


def metric_names(facts: DataFrame, max_names: int | None = None) -> list[str]:
    """The distinct metric names of the input, sorted (a small metadata query).

    The session's ``spark.sql.pivotMaxValues`` governs how many columns a pivot
    may have, unless ``max_names`` is given; beyond it the job stops with an error
    instead of leaving out metrics (pass ``names`` to choose).
    """
    if max_names is None:
        max_names = int(facts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (facts.select("metric_name").where("metric_name IS NOT NULL").distinct()
            .limit(max_names + 1).collect())
    if len(rows) > max_names:
        raise ValueError(f"more than {max_names} distinct metric names; pass the metric names to pivot explicitly")
    return sorted(r[0] for r in rows)


def pivot_metrics(latest: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per (ticker, date), one double column per metric name.

    ``latest`` holds one value per (ticker, date, metric_name), so each cell
    sees at most one value.  Passing ``names`` skips the discovery query.
    """
    if names is None:
        names = metric_names(latest)
    names = list(names)
    if not names:
        base = latest.select("ticker", "date").distinct()
    else:
        base = latest.groupBy("ticker", "date").pivot("metric_name", names).agg(F.first("value"))
        base = base.select("ticker", "date", *[col_of(n).cast("double").alias(n) for n in names])
    return base.withColumn("fiscal_quarter", F.quarter("date").cast("int"))


def wide_statements(latest: DataFrame, lookup: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Pivoted latest facts with fiscal quarter and sector (join after the pivot: fewer rows)."""
    from .facts import attach_sector

    wide = pivot_metrics(latest, names)
    metrics = [c for c in wide.columns if c not in KEY_COLUMNS]
    return attach_sector(wide, lookup).select(*KEY_COLUMNS, *[col_of(m) for m in metrics])


def with_inputs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add every absent column as a NULL double."""
    missing = [c for c in columns if c not in df.columns]
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in missing]) if missing else df


def derive_measures(df: DataFrame, nan_as_null: bool = False, capex_sign: str = "positive",
                    prefer_reported: bool = False) -> DataFrame:
    """EBITDA with fallback, margins, free cash flow and net debt.

    By default a reported EBITDA wins even when NaN, capital expenditure is
    subtracted as signed, and the reported free cash flow and net debt are
    replaced.  ``nan_as_null`` treats NaN inputs as absent, ``capex_sign="negative"``
    adds a capex reported as an outflow, ``prefer_reported`` keeps reported numbers.
    """
    df = with_inputs(df, DERIVATION_INPUTS)

    def c(name: str) -> Column:
        x = col_of(name)
        return F.nanvl(x, F.lit(None).cast("double")) if nan_as_null else x

    ebitda = F.coalesce(c("ebitda"), c("operating_income") + c("depreciation_and_amortization"))
    capex = c("capital_expenditure")
    fcf = c("operating_cash_flow") + capex if capex_sign == "negative" else c("operating_cash_flow") - capex
    net_debt = c("total_debt") - c("cash_and_cash_equivalents")
    if prefer_reported:
        for name, expr in (("free_cash_flow", fcf), ("net_debt", net_debt)):
            if name in df.columns:
                reported = col_of(name)
                expr = F.when(reported.isNotNull() & ~F.isnan(reported), reported).otherwise(expr)
            if name == "free_cash_flow":
                fcf = expr
            else:
                net_debt = expr
    new = {
        "ebitda": ebitda,
        "gross_margin": safe_divide(c("gross_profit"), c("total_revenue")),
        "free_cash_flow": fcf,
        "net_debt": net_debt,
    }
    # Replace in place where a reported column of that name exists, append otherwise.
    out = [new.pop(n).alias(n) if n in new else col_of(n) for n in df.columns]
    out += [expr.alias(n) for n, expr in new.items()]
    df = df.select(*out)
    margin = safe_divide(col_of("ebitda"), c("total_revenue"))
    if "ebitda_margin" in df.columns:
        return df.select(*[margin.alias(n) if n == "ebitda_margin" else col_of(n) for n in df.columns])
    cols = df.columns
    at = cols.index("gross_margin") + 1
    return df.select(*[col_of(n) for n in cols[:at]], margin.alias("ebitda_margin"),
                     *[col_of(n) for n in cols[at:]])


def revenue_invalid(df: DataFrame) -> Column:
    rev = col_of("total_revenue") if "total_revenue" in df.columns else F.lit(None).cast("double")
    return is_missing(rev) | (rev <= 0)


def core_partial(df: DataFrame) -> Column:
    """Any core metric NULL or NaN; an absent core column counts as NULL."""
    present = [m for m in CORE_METRICS if m in df.columns]
    if len(present) < len(CORE_METRICS):
        return F.lit(True)
    cond = F.lit(False)
    for m in present:
        cond = cond | is_missing(col_of(m))
    return cond


def quality_flag(df: DataFrame) -> Column:
    return (F.when(revenue_invalid(df), F.lit("INVALID"))
            .when(core_partial(df), F.lit("PARTIAL"))
            .otherwise(F.lit("CLEAN")))


def flag_quality(df: DataFrame) -> DataFrame:
    """Append ``data_quality_flag``: INVALID revenue, else PARTIAL core metrics, else CLEAN."""
    return df.withColumn("data_quality_flag", quality_flag(df))


def quality_columns(df: DataFrame) -> DataFrame:
    """The grade with its two inputs, per (ticker, date)."""
    return df.select("ticker", "date", revenue_invalid(df).alias("revenue_invalid"),
                     core_partial(df).alias("core_partial"), quality_flag(df).alias("data_quality_flag"))
