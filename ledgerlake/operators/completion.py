"""Line items that follow from others by accounting identities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, is_number
from .wide import CORE_METRICS, flag_quality, with_inputs

#: Each first term is the sum of the other two.
IDENTITIES = (
    ("total_revenue", "cost_of_revenue", "gross_profit"),
    ("gross_profit", "operating_expense", "operating_income"),
    ("ebitda", "operating_income", "depreciation_and_amortization"),
    ("pretax_income", "net_income", "tax_provision"),
    ("total_assets", "total_liabilities_net_minority_interest", "stockholders_equity"),
    ("total_debt", "long_term_debt", "current_debt"),
)
TERMS = tuple(dict.fromkeys(t for identity in IDENTITIES for t in identity))
FILL = "array<struct<metric: string, value: double, identity: int, round: int>>"


def fill_terms(terms: dict[str, np.ndarray]) -> list[tuple[np.ndarray, str, np.ndarray, int, int]]:
    """Fills NaN entries of the columns in place, round by round, until a round fills nothing.

    Returns (rows, metric, values, number of the identity, round) for all that was filled.  A round uses only what was
    there before it, and the first identity that gives a finite value counts.
    """
    filled, turn = [], 0
    while True:
        turn += 1
        before, done = {t: v.copy() for t, v in terms.items()}, len(filled)
        for number, (total, one, other) in enumerate(IDENTITIES, 1):
            with np.errstate(invalid="ignore", over="ignore"):
                results = {total: before[one] + before[other], one: before[total] - before[other], other: before[total] - before[one]}
            for term, value in results.items():
                rows = np.flatnonzero(np.isnan(terms[term]) & np.isfinite(value))
                if len(rows):
                    terms[term][rows] = value[rows]
                    filled.append((rows, term, value[rows], number, turn))
        if len(filled) == done:
            return filled


def completed_statements(silver: DataFrame) -> DataFrame:
    """One row for each missing line item of silver that others imply, with the grade of its whole completed row.

    NULL and NaN are missing; values that are present never change.
    """
    rows = with_inputs(silver, (*TERMS, *CORE_METRICS))
    keep = ["ticker", "date", *dict.fromkeys((*TERMS, *CORE_METRICS))]

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = {t: batch.column(t).to_numpy(zero_copy_only=False).astype(np.float64, copy=True) for t in TERMS}
            fills: list[list[dict]] = [[] for _ in range(len(batch))]
            for at, metric, values, identity, turn in fill_terms(terms):
                for i, value in zip(at.tolist(), values.tolist(), strict=True):
                    fills[i].append({"metric": metric, "value": value, "identity": identity, "round": turn})
            columns = [pa.array(terms[c]) if c in terms else batch.column(c) for c in keep]
            kind = pa.list_(pa.struct([("metric", pa.string()), ("value", pa.float64()), ("identity", pa.int32()), ("round", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(fills, kind)], [*keep, "fills"])

    schema = rows.select(*keep, F.array().cast(FILL).alias("fills")).schema
    graded = flag_quality(rows.select(*keep).mapInArrow(complete, schema))
    return graded.select("ticker", "date", F.inline("fills"), F.col("data_quality_flag").alias("completed_flag"))


def contradictions(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """(ticker, date, identity, stated, implied) where reported terms miss an identity by over ``tolerance`` of its first."""
    rows = with_inputs(silver, TERMS)
    cases = [F.struct(F.lit(n).alias("identity"), col_of(total).alias("stated"), (col_of(one) + col_of(other)).alias("implied"))
             for n, (total, one, other) in enumerate(IDENTITIES, 1)]
    stated, implied = F.col("stated"), F.col("implied")
    return rows.select("ticker", "date", F.inline(F.array(*cases))).where(
        is_number(stated) & is_number(implied) & (F.abs(stated - implied) > tolerance * F.abs(stated)))
