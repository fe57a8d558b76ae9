"""Column expressions shared by every job.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's ANSI mode (the default in Spark 4) raises on bad casts and on division
# by zero; the try_* forms below give NULL instead, which is what the reports want.


# Names that a metric column may not take, because the wide table already uses
# them for keys or labels; such a metric gets the prefix ``metric_``.
RESERVED_COLUMNS = ("ticker", "date", "fiscal_quarter", "sector", "year", "data_quality_flag")

# Period keys are a day, optionally followed by a zero time of day.
PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def col_of(name: str) -> Column:
    """Column reference that tolerates dots and punctuation in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_number(c: Column) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: Column) -> Column:
    """True when the value is NULL or NaN (never NULL itself)."""
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient, NULL when the denominator is NULL or 0; NaN propagates."""
    return F.try_divide(numerator, denominator)


def positive_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient when both sides are numbers and the denominator is positive."""
    ok = is_number(numerator) & is_number(denominator) & (denominator > 0)
    return F.when(ok, F.try_divide(numerator, denominator))


def period_date(period: Column) -> Column:
    """Period key text as a date: 'YYYY-MM-DD', optionally with ' 00:00:00'."""
    return F.when(period.rlike(PERIOD_PATTERN),
                  F.try_to_date(F.substring(period, 1, 10), "yyyy-MM-dd"))


def normalize_metric_name(raw: Column) -> Column:
    """Lower-case, each space one underscore, nothing trimmed; reserved names prefixed."""
    base = F.translate(F.lower(raw), " ", "_")
    return F.when(base.isin(*RESERVED_COLUMNS), F.concat(F.lit("metric_"), base)).otherwise(base)


def utc_text(ts: Column) -> Column:
    """An instant as UTC ISO text with microseconds, whatever the session time zone.

    The text is built from the microseconds since 1970, since hours that a zone
    skips or repeats for daylight saving do not survive a conversion to local time.
    """
    day_micros = 86_400_000_000
    micros = F.unix_micros(ts)
    rest = F.pmod(micros, F.lit(day_micros))
    part = lambda unit, size: F.floor(rest / unit) % size
    date = F.date_add(F.lit("1970-01-01").cast("date"), ((micros - rest) / day_micros).cast("int")).cast("string")
    text = F.format_string("%sT%02d:%02d:%02d.%06d", date, part(3_600_000_000, 24), part(60_000_000, 60),
                           part(1_000_000, 60), rest % 1_000_000)
    return F.when(ts.isNotNull(), text)


def utc_text_to_timestamp(text: Column) -> Column:
    """Read UTC wall-clock text (no offset) as an instant; NULL when unreadable."""
    return F.from_utc_timestamp(F.try_to_timestamp(text), F.current_timezone())


def trade_date(bar_time: Column) -> Column:
    """Exchange-local trading date: the first ten characters of the bar time."""
    return F.try_to_date(F.substring(bar_time, 1, 10), "yyyy-MM-dd")


def clean_ticker(raw: Column) -> Column:
    """Hand-typed ticker: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))


def statement_rank(statement: Column) -> Column:
    """Tie order of statements: income first, then balance, then cash flow."""
    return (F.when(statement.isin("income", "financials"), F.lit(3))
            .when(statement.isin("balance", "balance_sheet"), F.lit(2))
            .when(statement.isin("cash_flow", "cashflow"), F.lit(1))
            .otherwise(F.lit(0)))


def value_preference(value: Column) -> Column:
    """Ordering key that puts numbers first and, among them, larger values first.

    Used inside ``max(struct(...))``: numbers rank above NULL and NaN.
    """
    return F.struct(is_number(value).alias("num"), F.when(is_number(value), value).alias("v"))


def values_equal(a: Column, b: Column) -> Column:
    """Equality where NaN equals NaN and NULL equals NULL (never NULL itself)."""
    return (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (
        is_number(a) & is_number(b) & (a == b))
