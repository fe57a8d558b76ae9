"""Compression of embeddings to one byte for each part: product quantization.

Vectors are cut into equal parts.  Each part has a codebook, refined over some
rounds, and is replaced by the number of its nearest codebook entry.

The nearest entry is found by slices.  Along each dimension the entries' coordinates
are sorted, and beside each stands a mask of all entries up to there.  A radius
around a part selects a range in every dimension; two masks give the entries in
that range, and the AND over all dimensions those in the box.  If the best of them
is no farther than the radius, no entry outside can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import common_length, matrix, whole_entries

_NO_DISTANCE = np.iinfo(np.int64).max


class Slices:
    """The entries of one codebook, at most 64, sorted along every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        bits = np.uint64(1) << np.arange(len(entries), dtype=np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        self.masks = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits[order], 0)])
        # Half the usual distance between neighbouring entries.
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        nearest = np.where(apart > 0, apart, _NO_DISTANCE).min(1)
        self.radius = max(1, int(np.median(nearest) ** 0.5) // 2) if len(entries) > 1 and nearest.max() < _NO_DISTANCE else 1

    def _best_of(self, points: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the entries in each point's mask and its squared distance; the lower number wins a tie."""
        best, distance = np.zeros(len(points), np.uint8), np.full(len(points), _NO_DISTANCE)
        live = np.flatnonzero(masks)
        rest = masks[live]
        while len(live):
            entry = np.bitwise_count(~rest & (rest - np.uint64(1)))
            found = ((points[live] - self.entries[entry]) ** 2).sum(1)
            nearer = found < distance[live]
            distance[live[nearer]], best[live[nearer]] = found[nearer], entry[nearer]
            rest &= rest - np.uint64(1)
            live, rest = live[rest > 0], rest[rest > 0]
        return best, distance

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and its squared distance."""
        best, distance = np.zeros(len(points), np.uint8), np.zeros(len(points), np.int64)
        todo, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(todo):
            masks = np.full(len(todo), ~np.uint64(0))
            for d in range(points.shape[1]):
                at = points[todo, d]
                masks &= self.masks[np.searchsorted(self.sorted[:, d], at + radius, "right"), d] ^ self.masks[np.searchsorted(self.sorted[:, d], at - radius), d]
            entry, found = self._best_of(points[todo], masks)
            sure = found <= radius * radius
            best[todo[sure]], distance[todo[sure]] = entry[sure], found[sure]
            # A ball that reaches the best entry so far holds the nearest one; without any, look farther.
            radius = np.where(masks > 0, np.sqrt(np.minimum(found, 1 << 62)).astype(np.int64) + 1, 2 * radius)[~sure]
            todo = todo[~sure]
        return best, distance


def quantize(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each part of each row, and the row's squared distances summed over its parts."""
    parts, _, length = codebooks.shape
    codes, error = np.zeros((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
    for p in range(parts):
        codes[:, p], distance = Slices(codebooks[p]).nearest(x[:, p * length:(p + 1) * length])
        error += distance
    return codes, error


def fit_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks for ``vectors(vec_id, x)``: (part, entry, position).

    They start from the vectors of least id.  Each round moves every entry to the mean of its parts, rounded down; an
    unused one stays.  What is collected is bounded by the codebooks' size.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    codebooks = np.array([r.x for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and sum of the parts at each entry, as one row a number."""
        total = np.zeros((parts, len(first), length // parts + 1), np.int64)
        for batch in batches:
            x = matrix(batch.column("x"))
            codes, _ = quantize(x, codebooks)
            for p in range(parts):
                own = np.concatenate([np.ones((len(x), 1), np.int64), x[:, p * length // parts:(p + 1) * length // parts]], 1)
                np.add.at(total[p], codes[:, p], own)
        flat = total.reshape(-1)
        slots = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(flat[slots])], ["slot", "total"])

    for _ in range(rounds):
        sums = vectors.select("x").mapInArrow(totals, "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        flat = np.zeros(parts * len(first) * (length // parts + 1), np.int64)
        flat[[r.slot for r in sums]] = [r.total for r in sums]
        count, total = np.split(flat.reshape(parts, len(first), -1), [1], axis=2)
        codebooks = np.where(count > 0, total // np.maximum(count, 1), codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all coordinates by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
                     rounds: int = 2, factor: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with code (one byte a part) and error (squared distance to the coded vector), and the codebooks.

    Entries are first rounded down to whole numbers, ``floor(factor * entry)``.  Null vectors, those with null or
    non-finite entries and those of another length than most are left out.  Fewer rows than ``entries`` make smaller
    codebooks.  Repeated rows and ids all count; null ids come last among the first entries.  Columns of ``rows`` named
    code or error are replaced.
    """
    if entries > 64:
        raise ValueError("a mask has 64 bits: at most 64 entries")
    keep = [c for c in rows.columns if c not in ("code", "error")]
    whole = rows.select(F.struct(*keep).alias("row"), F.col(vec_id).alias("vec_id"), whole_entries(F.col(vector), factor).alias("x")).where("x IS NOT NULL")
    length = common_length(whole, "x")
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    whole = whole.where(F.size("x") == length)
    codebooks = fit_codebooks(whole.select("vec_id", "x"), length, parts, entries, rounds) if length else np.zeros((parts, 0, 0), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = quantize(matrix(batch.column("x")), codebooks)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["row", "code", "error"])

    coded = whole.select("row", "x")
    schema = coded.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return coded.mapInArrow(encode, schema).select("row.*", "code", "error"), codebooks
