"""Removal of passages that repeat across documents, by seed and extend.

A passage counts as repeated if at least ``length`` consecutive words of it also
occur in a document with a smaller id.

1. Seeds.  Of the short word runs within each window of ``length`` words, the one
   with the least hash is the window's anchor (winnowing).  Equal windows have
   equal anchors, so documents are first joined on anchors.
2. Extension.  Around anchors found in several documents, each match is extended
   to both sides to whole windows, which are brought together by their words.
3. Overlapping repeated windows grow into maximal spans, whose words go.

A document's rows meet by window, never by pair of documents, so a passage found in
a third of all documents costs no more than one row for each place where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .key_filter import KeyFilter, build_filter, passes, shared_keys
from .words import hash_words, inner_runs, releasing, run_hashes, signed, slices, split_words, text_column

LENGTH = 13


def _anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """The least hash among the short runs of each window of ``length`` words."""
    short = max(1, length * 2 // 5)
    runs, n = run_hashes(hashes, short), len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = runs[:n].copy()
    for k in range(1, length - short + 1):
        np.minimum(least, runs[k:k + n], out=least)
    return least


def window_hashes(words: pa.Array, hashes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """64 and 16 bits that tell apart the windows of ``length`` words that start ``at`` some places.

    ``hashes`` are the words' hashes.  The 16 bits come from hashes with another seed, so that windows
    with equal 64 bits by chance mostly differ in them.  Only words of these windows are hashed again.
    """
    steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + length, minlength=len(words) + 1)
    used = np.cumsum(steps)[:-1] > 0
    place = np.cumsum(used)[at] - 1
    again = run_hashes(hash_words(words.filter(pa.array(used)), 1), length)
    return run_hashes(hashes, length, 1)[at], (again[place] >> np.uint64(48)).astype(np.int32)


def _owners(batch: pa.RecordBatch, starts: np.ndarray, inner: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(batch)), np.diff(starts))[:len(inner)][inner]


def _versions(batch: pa.RecordBatch, several: KeyFilter) -> np.ndarray:
    """What tells apart the texts of one id: 0 unless the id may have several rows, which keeps the windows' rows short."""
    ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy(zero_copy_only=False)
    return np.where(passes(several, ids), batch.column("version").to_numpy(zero_copy_only=False), 0)


def _after_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of windows whose first document is another one; the batches are ordered by key, check and doc_id."""
    window, first = None, 0  # the last window so far and its first document; it may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        key, check, ids = (batch.column(c).to_numpy() for c in ("key", "check", "doc_id"))
        new = np.ones(len(batch), bool)
        new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        firsts = ids[new]
        if window == (key[0], check[0]):
            firsts[0] = first
        window, first = (key[-1], check[-1]), firsts[-1]
        later = ids > firsts[np.cumsum(new) - 1]
        yield batch.filter(pa.array(later)).select(["doc_id", "version", "start"])


def find_repeats(docs: DataFrame, several: Broadcast, length: int = LENGTH) -> DataFrame:
    """(doc_id, version, starts): the first words of a document's windows that also occur in an earlier document.

    ``docs`` has doc_id (not null), version (a hash of the text) and text; ``several`` filters the ids with several rows.
    """

    @releasing
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(text_column(batch, "text"))
            inner, ids = inner_runs(starts, length), batch.column("doc_id").to_numpy()
            anchors, owner = _anchors(hash_words(words), length)[inner], ids[_owners(batch, starts, inner)]
            new = np.ones(len(anchors), bool)  # neighbouring windows mostly share their anchor
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            anchors, owner = anchors[new], owner[new]
            order = np.argsort(anchors)
            anchors, owner = anchors[order], owner[order]
            first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else np.zeros(0, int)
            low, high = (f.reduceat(owner, first) if len(first) else owner for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([signed(anchors[first]), pa.array(low), pa.array(high)], ["key", "low", "high"])

    known = build_filter(shared_keys(docs.select("doc_id", "text").mapInArrow(seeds, "key long, low long, high long")))

    @releasing
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(text_column(batch, "text"))
            inner, hashes = inner_runs(starts, length), hash_words(words)
            owner, at = _owners(batch, starts, inner), np.flatnonzero(inner)
            wanted = passes(known.value, _anchors(hashes, length)[inner])
            owner, at = owner[wanted], at[wanted]
            key, check = window_hashes(words, hashes, at, length)
            yield pa.RecordBatch.from_arrays([
                signed(key), pa.array(check), pa.array(batch.column("doc_id").to_numpy()[owner]),
                pa.array(_versions(batch, several.value)[owner]), pa.array((at - starts[owner]).astype(np.int32)),
            ], ["key", "check", "doc_id", "version", "start"])

    # A window's rows come together once, in the order of their documents, so that the texts are gone through once for them.
    windows = docs.mapInArrow(extend, "key long, check int, doc_id long, version long, start int")
    ordered = windows.repartition("key", "check").sortWithinPartitions("key", "check", "doc_id")
    return (ordered.mapInArrow(_after_first, "doc_id long, version long, start int")
            .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts")))


def _cut(texts: pa.Array, found: pa.Array | None, length: int) -> list[pa.Array]:
    """Number of words, number removed and the text left, given the starts of repeated windows in each text."""
    words, starts = split_words(texts)
    kept = np.ones(len(words), bool)
    if found is not None and len(words):
        owner = pc.list_parent_indices(found).to_numpy(zero_copy_only=False)
        begin = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + starts[owner]
        steps = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + length, minlength=len(words) + 1)
        kept = np.cumsum(steps)[:-1] == 0
    left, n = np.concatenate([[0], np.cumsum(kept)])[starts], np.diff(starts)
    text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
    return [pa.array(n), pa.array(n - np.diff(left)), text.cast(pa.string())]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text (the remaining words joined by one space).

    Every row stays; a null text has no words.  Rows that repeat one id are not earlier than each other, and a
    row without an id neither loses words nor takes them from others.

    Only documents with a repeat are shuffled with their texts.
    """
    added, spark = ("n_words", "n_removed", "kept_text"), docs.sparkSession
    keep = [c for c in docs.columns if c not in added]
    ids = docs.select(F.col(doc_id).cast("long").alias("key")).where("key IS NOT NULL")
    several = build_filter(ids.groupBy("key").count().where("count > 1"))
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("version"), body.alias("text"))
    path = f"{new_run_dir(spark, 'repeats')}/starts"
    find_repeats(keyed.where("doc_id IS NOT NULL"), several, length).write.parquet(path)
    repeats = spark.read.parquet(path)
    touched = build_filter(repeats.select(F.col("doc_id").alias("key")))
    rows = docs.select(F.struct(*keep).alias("__row"), F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("version"))
    result = rows.select("__row", *(F.lit(v).alias(c) for c, v in zip(added, (0, 0, ""), strict=True))).withColumns({c: F.col(c).cast("long") for c in added[:2]}).schema
    texts = lambda batch: pc.fill_null(batch.column("__row").field(text).cast(pa.large_string()), "")

    def has_repeat(batch: pa.RecordBatch) -> pa.Array:
        own = batch.column("doc_id")
        return pc.and_(own.is_valid(), pa.array(passes(touched.value, pc.fill_null(own, 0).to_numpy(zero_copy_only=False))))

    @releasing
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pc.invert(has_repeat(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("__row"), *_cut(texts(batch), None, length)], ["__row", *added])

    @releasing
    def repeating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.set_column(2, "version", pa.array(_versions(batch, several.value), pa.int64()))
            yield batch.filter(has_repeat(batch))

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("__row"), *_cut(texts(batch), batch.column("starts"), length)], ["__row", *added])

    joined = rows.mapInArrow(repeating, rows.schema).join(repeats, ["doc_id", "version"], "left").select("__row", "starts").mapInArrow(cut, result)
    return rows.mapInArrow(whole, result).unionByName(joined).select("__row.*", *added)
