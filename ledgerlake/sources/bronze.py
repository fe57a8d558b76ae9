"""The bronze document store: one JSON snapshot per ingestion year and ticker.

The store is listed as ``(object_key, body, last_modified)`` rows, one per
object version, either from a table of such rows or straight from files.  Only
the newest version of each key is current.

A body is parsed once with a fixed top-level schema.  It is *accepted* when it
is one JSON object whose statement amounts are numbers (integers allowed), NaN
or null; every other body is *rejected* with a reason, and a rejected body
never affects the facts of any other document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATEMENT_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))

# The three statements of a document, with the label each fact carries.
STATEMENTS = (("income", "income_statement"), ("balance", "balance_sheet"), ("cash_flow", "cash_flow"))

CORRUPT = "_corrupt_record"

# Top-level fields the silver job reads; anything else in a body is ignored.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("income_statement", STATEMENT_TYPE),
    T.StructField("balance_sheet", STATEMENT_TYPE),
    T.StructField("cash_flow", STATEMENT_TYPE),
])

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true"}

REJECT_REASONS = ("unparseable", "not_object", "bad_amount")


def empty_statement() -> Column:
    """A typed empty statement map."""
    return F.create_map().cast(STATEMENT_TYPE)


def current_versions(objects: DataFrame) -> DataFrame:
    """The newest version of every object key (ties between different bodies: the greater digest).

    Bodies are the bulk of the store, so they are never sorted and, in the
    common case, never shuffled: the newest (last_modified, body digest) per
    key is found by aggregating those small columns, and the listing is
    semi-joined to the winners, which adaptive execution broadcasts when they
    fit.  Only keys whose newest version is listed more than once (identical
    rows) go through a deduplicating shuffle.  A hot key with many versions is
    reduced map-side in the small aggregates.
    """
    hashed = objects.select("object_key", "last_modified", "body", F.unhex(F.sha2("body", 256)).alias("digest"))
    per_version = hashed.groupBy("object_key", "last_modified", "digest").agg(F.count(F.lit(1)).alias("copies"))
    newest = per_version.groupBy("object_key").agg(F.max(F.struct("last_modified", "digest", "copies")).alias("v"))
    winners = newest.select("object_key", "v.last_modified", "v.digest", "v.copies")
    chosen = hashed.join(winners, ["object_key", "last_modified", "digest"], "inner")
    once = chosen.where(F.col("copies") == 1)
    repeated = chosen.where(F.col("copies") > 1).dropDuplicates(["object_key"])
    return once.unionByName(repeated).select("object_key", "last_modified", "body")


def _enclosed(body: Column) -> Column:
    """The body as the value of a field, so that text after its end makes the whole unreadable."""
    return F.concat(F.lit('{"d":'), body, F.lit("}"))


def _in_list(body: Column) -> Column:
    """The body as the only element of a list.

    A body can close one kind of bracket early and go on behind it, but not both kinds.
    """
    return F.concat(F.lit('{"a":['), body, F.lit("]}"))


def one_value(body: Column) -> Column:
    """Whether a body that reads as an object when enclosed ends with that object (never NULL)."""
    listed = F.from_json(_in_list(body), f"a array<struct<_: int>>, {CORRUPT} string", PARSE_OPTIONS)
    return F.coalesce(listed[CORRUPT].isNull() & (F.size(listed["a"]) == 1), F.lit(False))


def json_object(body: Column, schema: str) -> Column:
    """The body as a value of type ``schema``; NULL unless the whole body is one JSON object that fits it."""
    doc = F.from_json(_enclosed(body), f"d {schema}, {CORRUPT} string", PARSE_OPTIONS)
    return F.when(doc[CORRUPT].isNull() & one_value(body), doc["d"])


def parsed_document(body: Column) -> Column:
    """A struct with the document ``d`` and, for a rejected body, the corrupt record."""
    schema = T.StructType([T.StructField("d", DOCUMENT_SCHEMA), T.StructField(CORRUPT, T.StringType())])
    return F.from_json(_enclosed(body), schema, PARSE_OPTIONS)


def reject_reason(body: Column, accepted: Column) -> Column:
    """Why a body cannot become facts; NULL for accepted bodies.

    The looser parses run only for rejected bodies, since ``CASE`` evaluates a
    branch only when the earlier conditions fail.
    """
    # Bare NaN tokens are valid for the document reader but not for the strict
    # JSON validator, so neutralize them before asking whether the text is JSON.
    strict_text = F.regexp_replace(body, r"(?<![\w\".])-?(NaN|Infinity)(?![\w\"])", "null")
    is_json = F.try_parse_json(_enclosed(strict_text)).isNotNull() & F.try_parse_json(_in_list(strict_text)).isNotNull()
    return (F.when(accepted, F.lit(None).cast("string"))
            .when(json_object(body, "map<string,string>").isNotNull(), F.lit("bad_amount"))
            .when(is_json, F.lit("not_object"))
            .otherwise(F.lit("unparseable")))


def parse_documents(current: DataFrame) -> DataFrame:
    """Parse current versions: key, modification time, the five fields, acceptance and reason."""
    doc = F.col("doc")
    parsed = current.select("object_key", "last_modified", "body", parsed_document(F.col("body")).alias("doc")).select(
        "*", (doc["d"].isNotNull() & doc[CORRUPT].isNull() & one_value(F.col("body"))).alias("accepted"))
    return parsed.select(
        "object_key",
        "last_modified",
        "body",
        F.col("doc.d.ticker").alias("ticker"),
        F.col("doc.d.ingestion_timestamp").alias("ingestion_timestamp"),
        *[F.coalesce(F.col(f"doc.d.{field}"), empty_statement()).alias(field) for _, field in STATEMENTS],
        "accepted",
        reject_reason(F.col("body"), F.col("accepted")).alias("reason"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of every key (ties between different bodies: the greater digest), without its body.

    Whatever else is needed of a body must be another column already; thus no shuffle carries a body.  The choice of the
    first row per key is made before the shuffle as well as after it.
    """
    newest = Window.partitionBy("object_key").orderBy(F.desc("last_modified"), F.desc("digest"))
    digested = versions.withColumn("digest", F.unhex(F.sha2("body", 256))).drop("body")
    return digested.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place", "digest")


def current_documents(objects: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """The newest version of every key, parsed in one pass over the store.

    ``more`` names further columns to take from ``body``.
    """
    return newest_versions(parse_documents(objects).withColumns(more or {}))


def accepted_documents(objects: DataFrame) -> DataFrame:
    """Accepted current documents with their five fields (statements never NULL)."""
    docs = current_documents(objects)
    return docs.where("accepted").drop("accepted", "reason", "body")


def rejected_documents(objects: DataFrame) -> DataFrame:
    """Current object versions whose body is rejected, with the reason."""
    docs = current_documents(objects)
    return docs.where(~F.col("accepted")).select("object_key", "last_modified", "reason")


def statement_periods_of(docs: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per document, statement and period, from a single pass over the documents.

    ``keep`` (optional) is a per-document condition; documents failing it yield
    no rows, without a separate filter that would re-evaluate the parse.
    """
    pairs = F.array(*[
        F.struct(F.lit(label).alias("statement"),
                 (F.col(field) if keep is None else F.when(keep, F.col(field)).otherwise(empty_statement()))
                 .alias("periods"))
        for label, field in STATEMENTS
    ])
    base = [c for c in docs.columns if c not in {f for _, f in STATEMENTS}]
    stmts = docs.select(*base, F.inline(pairs))
    return stmts.select(*base, "statement", F.explode("periods").alias("period_date", "metrics"))


def statement_cells_of(docs: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per document, statement, period and metric (raw names and keys)."""
    periods = statement_periods_of(docs, keep)
    base = [c for c in periods.columns if c != "metrics"]
    return periods.select(*base, F.explode("metrics").alias("metric_name", "value"))


def _plain(encoded: Column) -> Column:
    """Percent-decoded text in which a plus sign stands for itself."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _key_of_path(path: Column) -> Column:
    """The key of a file of the store, from its folder; escaped by the writer and once more in the path."""
    folder = F.regexp_extract(path, r"(year=[^/]+/ticker=[^/]+)/[^/]+$", 1)
    return F.coalesce(F.when(folder != "", F.concat(F.lit("financials/"), _plain(_plain(folder)), F.lit("/data.json"))), path)


def _store_files(spark: SparkSession, store_uri: str, skip_unreadable: bool) -> DataFrame:
    # text() applies its own keyword defaults, so whole-file reading must be passed there.
    # A file replaced by a concurrent landing between listing and reading is skipped, not fatal.
    return (spark.read.option("ignoreMissingFiles", "true").option("ignoreCorruptFiles", skip_unreadable)
            .text(store_uri, wholetext=True, recursiveFileLookup=True))


def _documents_of(files: DataFrame) -> DataFrame:
    # The text writer ends every document with one line separator; exactly that one is removed.
    return files.select(_key_of_path(F.col("_metadata.file_path")).alias("object_key"), F.regexp_replace("value", r"\n\z", "").alias("body"),
                        F.col("_metadata.file_modification_time").alias("last_modified"))


def read_bronze_store(spark: SparkSession, store_uri: str, skip_unreadable: bool = False) -> DataFrame:
    """List a bronze store of files as ``(object_key, body, last_modified)`` rows.

    The store is laid out as ``<store>/year=Y/ticker=T/<file>``.  Each file is
    read whole, so one file is one document whatever its layout; its key is
    ``financials/year=Y/ticker=T/data.json`` taken from its folder.  Spark
    itself skips empty files and names starting with ``_`` or ``.``.  With
    ``skip_unreadable`` a file whose content can't be fetched has no row and the
    rest is read; :func:`read_listed_store` also names such files.
    """
    return _documents_of(_store_files(spark, store_uri, skip_unreadable))


def read_listed_store(spark: SparkSession, store_uri: str) -> tuple[DataFrame, DataFrame]:
    """(listed keys, documents that could be read) of a bronze store of files, both from one listing.

    A key that is listed without a document belongs to a file that is missing or can't be read.
    """
    files = _store_files(spark, store_uri, skip_unreadable=True)
    paths = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string")  # Spark's own list of the files
    return paths.select(_key_of_path(F.col("path")).alias("object_key")).distinct(), _documents_of(files)
