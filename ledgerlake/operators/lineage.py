"""Where every cell of the silver table comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_metric_name, period_date
from ..sources.bronze import current_documents, statement_cells_of
from .facts import newest_first_key
from .wide import DERIVATION_INPUTS, derive_measures

#: What each derived measure is computed from; ``ebitda`` itself may be reported or filled.
OPERANDS = {
    "gross_margin": ("gross_profit", "total_revenue"),
    "free_cash_flow": ("operating_cash_flow", "capital_expenditure"),
    "net_debt": ("total_debt", "cash_and_cash_equivalents"),
}
EBITDA_OPERANDS = ("operating_income", "depreciation_and_amortization")

SOURCE = ("value", "statement", "raw_metric", "period_date", "object_key", "last_modified")


def winning_cells(objects: DataFrame) -> DataFrame:
    """The statement cell behind every latest fact, with its document and its names as written.

    Cells that the newest-value rule leaves tied are told apart by least key, line-item name and period text.
    """
    docs = current_documents(objects)
    cells = statement_cells_of(docs.drop("reason"), keep=F.col("accepted")).select(
        "ticker", period_date(F.col("period_date")).alias("date"), normalize_metric_name(F.col("metric_name")).alias("metric_name"),
        F.col("metric_name").alias("raw_metric"), "value", "statement", "period_date", "object_key", "last_modified",
        newest_first_key(F.col("ingestion_timestamp"), F.col("statement"), F.col("value")).alias("rank"))
    first = Window.partitionBy("ticker", "date", "metric_name").orderBy(F.desc("rank"), "object_key", "raw_metric", "period_date")
    return cells.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place", "rank")


def _names(*names: str) -> Column:
    return F.array(*map(F.lit, names))


def silver_cell_lineage(objects: DataFrame) -> DataFrame:
    """One row for every non-NULL amount of silver and each latest fact that it is made of.

    A reported amount has one source, itself.  A derived one has its operands, so it can be computed again from the
    values here.  All facts of a company and period are brought together once, as a map by metric name.
    """
    source = F.struct(*SOURCE)
    facts = winning_cells(objects).groupBy("ticker", "date").agg(F.map_from_entries(F.collect_list(F.struct(F.col("metric_name"), source))).alias("facts"))
    inputs = facts.select("*", *(F.try_element_at("facts", F.lit(m))["value"].alias(m) for m in DERIVATION_INPUTS))
    reported = F.col("ebitda").isNotNull().alias("ebitda_reported")
    derived = derive_measures(inputs.select("*", reported))
    ebitda = F.when(F.col("ebitda_reported"), _names("ebitda")).otherwise(_names(*EBITDA_OPERANDS))

    def made(column: str, operands: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.when(F.col(column).isNotNull(), operands).otherwise(F.array().cast("array<string>")).alias("operands"))

    computed = [made("ebitda", ebitda), made("ebitda_margin", F.concat(ebitda, _names("total_revenue"))), *(made(c, _names(*o)) for c, o in OPERANDS.items())]
    replaced = ["ebitda", "ebitda_margin", *OPERANDS]
    plain = F.filter(F.map_keys("facts"), lambda m: ~m.isin(replaced) & F.element_at("facts", m)["value"].isNotNull())
    cells = F.concat(F.transform(plain, lambda m: F.struct(m.alias("column_name"), F.array(m).alias("operands"))), F.array(*computed))
    rows = derived.select("ticker", "date", "facts", F.inline(cells)).select("ticker", "date", "facts", "column_name", F.explode("operands").alias("source_metric"))
    return rows.select("ticker", "date", "column_name", "source_metric", F.element_at("facts", F.col("source_metric")).alias("s")).select(
        "ticker", "date", "column_name", "source_metric", "s.*")
