"""Every state that the silver table has had, with the span of time in which it held.

A version of a document counts from the moment when it was written and its snapshot was taken until the next version
of its key is written.  Each of its facts thus has a span, and silver at a moment holds the newest of the facts whose
spans contain it.

The moments at which a company period can change are numbered in order.  A fact's span is then a range of numbers,
which is cut into few aligned blocks of 1, 2, 4, ... numbers; the newest facts are found per block first.  A moment
looks up the blocks around it, one of each size.  So a company with very many versions costs its number of versions
times the logarithm of it, never every version against every moment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_metric_name, period_date, utc_text, utc_text_to_timestamp
from ..sources.bronze import parse_documents, statement_cells_of
from .facts import attach_sector, newest_first_key
from .versions import greatest_body
from .wide import DERIVATION_INPUTS, derive_measures, flag_quality

FIRST, LAST = -62_135_596_800_000_000, 253_402_300_799_999_999  # the years 1 to 9999, in microseconds since 1970
NEVER = (1 << 63) - 1
STATE = ("total_revenue", "ebitda", "ebitda_margin", "data_quality_flag")


def first_moment(text: Column) -> Column:
    """The first moment, in microseconds since 1970, whose UTC text is not less than ``text``; ``NEVER`` if there is none.

    Timestamps of documents compare as text, whatever they hold.  Usual ones are read directly, others searched for by halving.
    """
    def halve(low: Column, step: Column) -> Column:
        last = low + step - 1
        return F.when((last <= LAST) & (utc_text(F.timestamp_micros(last)) < text), low + step).otherwise(low)

    searched = F.aggregate(F.array(*(F.lit(1 << b).cast("long") for b in range(58, -1, -1))), F.lit(FIRST).cast("long"), halve)
    read = utc_text_to_timestamp(text)
    return (F.when(utc_text(read) == text, F.unix_micros(read))
            .otherwise(F.when(searched > LAST, F.lit(NEVER)).otherwise(searched)))


def _blocks(start: Column, stop: Column) -> Column:
    """The aligned blocks, as (size, place), that together are the numbers from ``start`` up to ``stop`` without it."""
    def of(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level).cast("long")
        low, high = F.ceil(start / size), F.floor(stop / size)
        ends = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
        return F.when(low < high, F.transform(ends, lambda place: F.struct(size.alias("size"), place.alias("place"))))

    found = F.flatten(F.filter(F.transform(_levels(stop), of), lambda b: b.isNotNull()))
    return F.array_distinct(F.filter(found, lambda b: b["place"].isNotNull()))


def _levels(count: Column) -> Column:
    return F.sequence(F.lit(0), F.ceil(F.log2(count + 1)).cast("int"))


def fact_spans(objects: DataFrame) -> DataFrame:
    """(period, start, stop, one column a metric): the newest facts of a company period that count in the same span.

    ``period`` holds ticker and date; either may be NULL.  Metrics that silver's measures and grades don't need only
    show that the period exists.
    """
    parsed = parse_documents(objects).withColumn("digest", F.sha2("body", 256)).drop("body")
    following = F.lead(F.unix_micros("last_modified")).over(Window.partitionBy("object_key").orderBy("last_modified"))
    taken = F.when(F.col("ingestion_timestamp").isNotNull(), first_moment(F.col("ingestion_timestamp"))).otherwise(NEVER)
    docs = greatest_body(parsed, objects).select(
        "ticker", "ingestion_timestamp", "accepted", "income_statement", "balance_sheet", "cash_flow",
        F.greatest(F.unix_micros("last_modified"), taken).alias("start"), F.coalesce(following, F.lit(NEVER)).alias("stop"))
    cells = statement_cells_of(docs.where("accepted AND start < stop"))
    value, name = F.col("value").cast("double"), normalize_metric_name(F.col("metric_name"))
    fact = F.struct(newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), value).alias("order"), value.alias("value"))
    period = F.struct("ticker", period_date(F.col("period_date")).alias("date")).alias("period")
    return cells.select(period, "start", "stop", *(F.when(name == m, fact).alias(m) for m in DERIVATION_INPUTS)).groupBy(
        "period", "start", "stop").agg(*(F.max(m).alias(m) for m in DERIVATION_INPUTS))


def states(spans: DataFrame) -> DataFrame:
    """(period, number, since, until, one column a metric): the newest facts between each two moments of change."""
    newest = [F.max(m).alias(m) for m in DERIVATION_INPUTS]
    order = Window.partitionBy("period").orderBy("since")
    moments = spans.select("period", F.explode(F.array("start", "stop")).alias("since")).distinct().select(
        "period", "since", F.lead("since").over(order).alias("until"), (F.row_number().over(order) - 1).cast("long").alias("number"))
    place = lambda column: moments.select("period", F.col("since").alias(column), F.col("number").alias(f"{column}_number"))
    numbered = spans.join(place("start"), ["period", "start"]).join(place("stop"), ["period", "stop"])
    blocks = numbered.select("period", F.explode(_blocks(F.col("start_number"), F.col("stop_number"))).alias("block"), *DERIVATION_INPUTS)
    best = blocks.groupBy("period", "block").agg(*newest, F.lit(True).alias("exists"))
    size = lambda level: F.pow(F.lit(2.0), level).cast("long")
    count = F.count(F.lit(1)).over(Window.partitionBy("period"))
    around = F.transform(_levels(F.col("count")), lambda level: F.struct(size(level).alias("size"), F.floor(F.col("number") / size(level)).alias("place")))
    asked = moments.withColumn("count", count).where("until IS NOT NULL").select("period", "number", "since", "until", F.explode(around).alias("block"))
    return asked.join(best, ["period", "block"]).groupBy("period", "number", "since", "until").agg(*newest)


def silver_history(objects: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row for each unbroken span in which a company period of silver keeps its values.

    The rows that hold at a moment (``valid_from`` up to ``valid_to`` without it; NULL if it still holds) are silver as it
    stood then.  A period that vanishes and returns leaves a gap.  The sector dimension is taken to hold at all times.
    """
    wide = states(fact_spans(objects)).select("period", "number", "since", "until", *(F.col(m)["value"].alias(m) for m in DERIVATION_INPUTS))
    graded = flag_quality(derive_measures(wide)).select("period", "number", "since", "until", *STATE)
    order = Window.partitionBy("period").orderBy("number")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(order)) for c in STATE), F.lag("until").over(order) == F.col("since"))
    marked = graded.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int"))
    runs = marked.withColumn("run", F.sum("new").over(order)).groupBy("period", "run").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), *(F.first(c).alias(c) for c in STATE))
    moment = lambda c: F.when(F.col(c) != NEVER, F.timestamp_micros(c))
    rows = runs.select("period.ticker", "period.date", moment("since").alias("valid_from"), moment("until").alias("valid_to"), *STATE)
    return attach_sector(rows, lookup).select("ticker", "date", "valid_from", "valid_to", "sector", *STATE, F.year("date").cast("int").alias("year"))
