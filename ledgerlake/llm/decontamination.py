"""Benchmark items inside documents, found by fingerprints of item-sized windows.

A window has as many words as some benchmark item; a text shorter than the item is a
window as a whole if it is long enough to reach the threshold.  Windows and items get a SimHash
fingerprint of their word shingles, and similar ones differ in few of its 64 bits.
The fingerprints are cut into blocks.  Two that differ in at most ``radius`` bits
agree in some block up to ``radius // 8`` bits, so an index of the items' blocks with
those few bits flipped finds all of them with equality joins.  Each candidate is
then verified by the exact similarity of its shingles, repeated ones counted as
often as they occur.

Windows in which too few shingles occur in items of their size can't reach the
threshold and get no fingerprint; nor does a window that can be moved by a word without losing
such a shingle.  Equal windows of many documents are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .key_filter import build_filter, passes
from .words import hash_words, inner_runs, mix, releasing, run_hashes, signed, slices, split_words, text_column

SHINGLE = 5
BLOCKS = 8


def _marked(table: np.ndarray) -> np.ndarray:
    """Rows of shingle hashes, ascending, the second and later occurrences of one made different from the first."""
    table = np.sort(table, axis=1)
    count = np.zeros(table.shape, np.uint64)
    for k in range(1, table.shape[1]):
        again = table[:, k] == table[:, k - 1]
        if again.any():
            count[again, k] = count[again, k - 1] + np.uint64(1)
    return mix(table + count)


def fingerprints(table: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of each row: a bit is set if it is set in more than half of the row's values."""
    out = np.zeros(len(table), np.uint64)
    for bit in range(64):
        votes = ((table >> np.uint64(bit)) & np.uint64(1)).sum(1, dtype=np.int64)
        out |= (2 * votes > table.shape[1]).astype(np.uint64) << np.uint64(bit)
    return out


def _lower(column: str) -> Column:
    return F.lower(F.coalesce(F.col(column), F.lit(""))).alias("text")


def _describe_items(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, n_words, fingerprint, shingles) of each item with words; an item shorter than a shingle is one."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(text_column(batch, "text"))
            hashes, rows = hash_words(words), []
            for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
                if a < b:
                    own = _marked(run_hashes(hashes[a:b], min(SHINGLE, int(b - a)))[None])
                    rows.append((batch.column("item_id")[i].as_py(), int(b - a), int(fingerprints(own).view(np.int64)[0]), own[0].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
                                             ["item_id", "n_words", "fingerprint", "shingles"])

    return items.select(F.col(item_id).cast("long").alias("item_id"), _lower(text)).mapInArrow(run, "item_id long, n_words int, fingerprint long, shingles array<long>")


def _item_shingles(items: DataFrame, text: str) -> DataFrame:
    """For the filter: the items' shingle hashes, once as they are and once with the item's length."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(text_column(batch, "text"))
            hashes = hash_words(words)
            runs = [np.zeros(0, np.uint64)]
            for a, b in zip(starts, starts[1:], strict=False):
                if a < b:
                    own = run_hashes(hashes[a:b], min(SHINGLE, int(b - a)))
                    runs += [own, mix(own + np.uint64(b - a))]
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(runs))], ["key"])

    return items.select(_lower(text)).mapInArrow(run, "key long")


def _windows_of(found: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Starts of runs of ``size`` shingles in one text that hold enough ``found`` ones and can't be moved for the better."""
    n = len(found) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    total = np.concatenate([[0], np.cumsum(found)])
    start, end = found[:n], found[size - 1:]
    before = np.concatenate([[False], found[:n - 1]])
    good = (100 * (total[size:] - total[:n]) >= percent * size) & (start | (np.arange(n) == n - 1)) & (end | ~before)
    return np.flatnonzero(good)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
               percent: int = 80, radius: int = 15) -> DataFrame:
    """(doc_id, version, item_id, start_word, n_words, similarity): the best window of each document for each item in it.

    Words are compared in lower case.  ``version`` is the xxhash64 of the text, to tell apart rows with one id.  Null
    or empty texts and items match nothing; of equally good windows the first counts.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "leaks")
    _describe_items(items, item_id, item_text).write.parquet(f"{folder}/items")
    known_items = spark.read.parquet(f"{folder}/items")
    known = build_filter(_item_shingles(items, item_text))
    lengths = [r.n_words for r in known_items.select("n_words").distinct().toLocalIterator()]  # the items' lengths, not the items

    @releasing
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(text_column(batch, "text"))
            hashes, parts = hash_words(words), []
            for width in {min(SHINGLE, n) for n in lengths}:
                runs = run_hashes(hashes, width)
                found = passes(known.value, runs) & inner_runs(starts, width)
                before = np.concatenate([[0], np.cumsum(found), np.full(min(width - 1, len(words)), found.sum())])[:len(words) + 1]
                sizes = [n for n in lengths if min(SHINGLE, n) == width]
                least = min(max(1, percent * (n - width + 1) // 100) for n in sizes)
                for i in np.flatnonzero(np.diff(before[starts]) >= least):
                    a, b = int(starts[i]), int(starts[i + 1]) - width + 1
                    hits = np.flatnonzero(found[a:b])
                    for n in sizes:
                        own = hits[passes(known.value, mix(runs[a + hits] + np.uint64(n)))]
                        if 100 * len(own) < percent * (n - width + 1):
                            continue
                        fits = np.zeros(b - a, bool)
                        fits[own] = True
                        size = min(n - width + 1, b - a)
                        at = _windows_of(fits, size, percent)
                        if len(at):
                            parts.append((i, n, size + width - 1, at, _marked(runs[a + at[:, None] + np.arange(size)])))
            ids, versions = batch.column("doc_id"), batch.column("version")
            for i, n, length, at, table in parts:
                with np.errstate(over="ignore"):
                    key = mix(table * np.uint64(3)).sum(1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i].as_py()] * len(at), pa.int64()), pa.array([versions[i].as_py()] * len(at), pa.int64()), pa.array(at.astype(np.int32)), pa.array([length] * len(at), pa.int32()), pa.array([n] * len(at), pa.int32()),
                    signed(key), signed(fingerprints(table)), pa.array(list(table.view(np.int64)), pa.list_(pa.int64())),
                ], ["doc_id", "version", "start_word", "n_words", "item_words", "window", "fingerprint", "shingles"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"), _lower(text))
    rows.mapInArrow(windows, "doc_id long, version long, start_word int, n_words int, item_words int, window long, fingerprint long, shingles array<long>").write.parquet(f"{folder}/windows")
    found = spark.read.parquet(f"{folder}/windows")

    width = 64 // BLOCKS
    flips = [sum(1 << b for b in bits) for k in range(radius // BLOCKS + 1) for bits in combinations(range(width), k)]
    block = lambda b: F.shiftrightunsigned("fingerprint", b * width).bitwiseAND((1 << width) - 1)
    blocks = F.explode(F.array(*[F.struct(F.lit(b).alias("block"), block(b).alias("value")) for b in range(BLOCKS)])).alias("part")
    index = known_items.select("item_id", F.col("n_words").alias("item_words"), F.col("fingerprint").alias("print"), F.col("shingles").alias("wanted"), blocks)
    index = index.select("*", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "item_id", "item_words", "print", "wanted", "part.block", F.col("part.value").bitwiseXOR(F.col("flip")).alias("value"))
    distinct = found.groupBy("window", "item_words").agg(F.first("fingerprint").alias("fingerprint"), F.first("shingles").alias("shingles"))
    near = distinct.select("window", "item_words", "fingerprint", "shingles", blocks).select("*", "part.*").drop("part").join(index, ["item_words", "block", "value"])
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print"))) <= radius)
    same = F.size(F.array_intersect("shingles", "wanted"))
    verified = near.select("window", "item_words", "item_id", (same / (F.size("shingles") + F.size("wanted") - same)).alias("similarity"))
    verified = verified.where(F.col("similarity") * 100 >= percent).distinct()
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "n_words")).alias("best")
    return (found.select("doc_id", "version", "start_word", "n_words", "item_words", "window").join(verified, ["window", "item_words"]).groupBy("doc_id", "version", "item_id").agg(best)
            .select("doc_id", "version", "item_id", (-F.col("best.back")).alias("start_word"), "best.n_words", "best.similarity"))


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """``docs`` without the rows whose text holds an item."""
    leaks = find_leaks(docs, items, text=text, **options).select("version").distinct()
    rows = docs.select(F.struct("*").alias("__row"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"))
    return rows.join(leaks, "version", "left_anti").select("__row.*")
