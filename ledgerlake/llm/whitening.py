"""Whitening of embeddings by a covariance with weighted multiplicity.

Embeddings are rounded down to a grid, and equal ones form one group.  A group
enters the fit with its weight: one, or its number of rows.  Mean and covariance
thus come from each distinct vector once, in matrix products of centred values.
Each distinct vector is projected once, and the rows are joined to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .vectors import common_length, matrix, partial_rows, summed_rows, whole_entries

#: Two hashes with different seeds name a distinct vector in 128 bits.
KEY = {"key": F.xxhash64, "check": lambda x: F.xxhash64(F.lit("check"), x)}


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 16, factor: int = 64, by_count: bool = False) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and principal component.

    An entry ``c`` becomes ``x = floor(factor * c)``.  ``n`` is the total weight of the fit, ``deviation`` the exact sum
    over dimensions of ``(n * x - S)^2`` with the weighted sums ``S``, ``explained`` the component's share of the total
    variance and ``identity_error`` the largest entry of the result's covariance minus the identity, measured on the
    result.  Components are numbered from 1 by falling variance.  A constant added to all ``x`` changes nothing.

    Null vectors, those with null or non-finite entries and those of another length than most have no rows.  Repeated
    rows and ids, null ids included, are kept.  Directions without variance have no component, so a table of equal
    vectors, like an empty one, gives no rows.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "whitening")
    x = rows.select(F.col(vec_id).alias("vec_id"), whole_entries(F.col(vector), factor).alias("x")).where("x IS NOT NULL")
    x.groupBy("x").count().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    length = common_length(distinct, "x")
    distinct = distinct.where(F.size("x") == length).select("x", (F.col("count") if by_count else F.lit(1).cast("long")).alias("weight"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            total += np.concatenate([[weight.sum()], weight @ matrix(batch.column("x"))])
        yield partial_rows(total[None])

    def products(source: DataFrame, column: str, centre: np.ndarray, scale: int) -> np.ndarray:
        """The weighted mean of the outer products of ``scale * values - centre``, over ``scale``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centre), len(centre)))
            for batch in batches:
                centred = (scale * matrix(batch.column(column)) - centre) / scale
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
            yield partial_rows(total)

        return summed_rows(source.mapInArrow(run, "row int, values array<double>"), "double") / n

    fit = summed_rows(distinct.mapInArrow(totals, "row int, values array<long>"), "long") if length else np.zeros((0, 1), np.int64)
    n, sums = (int(fit[0, 0]), fit[0, 1:]) if len(fit) else (0, np.zeros(0, np.int64))
    variances, directions = np.linalg.eigh(products(distinct, "x", sums, n)) if n else (np.zeros(0), np.zeros((0, 0)))
    real = np.flatnonzero(variances > variances.max(initial=0) * length * np.finfo(float).eps)[::-1][:components]
    share = variances[real] / variances.sum() if len(real) else variances[real]
    projection = directions[:, real] / np.sqrt(variances[real])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * matrix(batch.column("x")) - sums
            exact = np.abs(centred).max(initial=0) < 2**31 / length**0.5  # else the squares need more than 64 bits
            deviation = (centred**2).sum(1) if exact else (centred.astype(object) ** 2).sum(1)
            whitened = centred / n @ projection
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("check"), batch.column("weight"), pa.array(deviation.tolist(), pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["key", "check", "weight", "deviation", "whitened"])

    keyed = distinct.select(*(f(F.col("x")).alias(name) for name, f in KEY.items()), "x", "weight")
    if not len(real):
        keyed = keyed.limit(0)
    keyed.mapInArrow(project, "key long, check long, weight long, deviation decimal(38,0), whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = float(np.abs(products(whitened, "whitened", np.zeros(len(real)), 1) - np.eye(len(real))).max()) if len(real) else 0.0

    labelled = x.select("vec_id", *(f(F.col("x")).alias(name) for name, f in KEY.items())).join(whitened, list(KEY))
    explained = F.array(*(F.lit(float(s)) for s in share)).cast("array<double>")
    return labelled.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
