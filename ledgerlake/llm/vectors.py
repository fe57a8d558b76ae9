"""Embedding vectors as whole numbers, which makes sums over any number of rows exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries beyond this count as not finite: sums of their squares would leave 64 bits.
LARGEST = 1 << 27


def whole_entries(vector: Column, factor: int) -> Column:
    """``floor(factor * entry)`` for each entry; null for a null vector and one with a null or non-finite entry."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c * factor) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * factor)))


def common_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have (then the greater), or 0 if there is none."""
    found = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.length if found else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of long as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed_rows(parts: DataFrame, dtype: str) -> np.ndarray:
    """The matrix whose row ``row`` is the sum of all ``values`` with that number, from ``parts(row int, values array)``.

    Tasks send one partial matrix each; these are added up by row on the executors, and only the sum is collected.
    """

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in tables:
            row, total = batch.column("row")[0], total + matrix(batch.column("values")).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([row.as_py()], pa.int32()), pa.array([total])], ["row", "values"])

    total = parts.groupBy("row").applyInArrow(add, f"row int, values array<{dtype}>").orderBy("row").collect()
    return np.array([r["values"] for r in total])


def partial_rows(total: np.ndarray) -> pa.RecordBatch:
    """One task's part for ``summed_rows``."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["row", "values"])
