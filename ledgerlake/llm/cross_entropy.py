"""Scoring documents by the cross-entropy difference of two language models.

A target model is counted on texts of the wanted kind and a background model on all
texts.  Both are bigram models over one vocabulary, smoothed in the same way, so
that their losses differ only in what they were counted on.  A document's score is
the mean over its words of target loss minus background loss, in bits: the lower,
the more it resembles the target.

Documents are dealt to slices of bounded size.  A slice counts its own words and word
pairs and asks for their counts in the whole corpus, each once, however many of its
documents have it.  The counts are added up in buckets of hashes, and each slice gets
its totals back in the order in which it asked.  So no very common pair can fill a task,
and the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import as_array, hash_words, mix, slices, split_words, text_column

#: Weight of the word's own share when a pair's share is estimated.
PRIOR = 2.0
#: Words of a slice, and counts in a bucket, on average.
SLICE_WORDS = 1_000_000
BUCKET_COUNTS = 1_000_000


class _Slice:
    """The words and word pairs of some texts.  A text begins after the empty word, and a pair's share is among all
    occurrences of its first word, of which the last in a text has no pair.

    ``keys`` holds the hashes of the distinct pairs and words, ascending.  For each word in the texts, ``pair``,
    ``before`` and ``word`` are the places in ``keys`` of its pair, the word before it and itself.
    """

    def __init__(self, texts: pa.Array):
        words, self.starts = split_words(texts)
        coded = as_array(pa.concat_arrays([pa.array([""], words.type), words]).dictionary_encode())
        index = coded.indices.to_numpy().astype(np.int64)[1:]
        before = np.concatenate([[0], index[:-1]])[:len(index)]
        self.full = np.diff(self.starts) > 0
        before[self.starts[:-1][self.full]] = 0
        n, hashes = len(coded.dictionary), hash_words(coded.dictionary)
        pairs, pair = np.unique(before * n + index, return_inverse=True)
        keys = np.concatenate([mix(hashes ^ np.uint64(1)), mix(mix(hashes[pairs // n]) + hashes[pairs % n])])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.pair, self.before, self.word, self.start = keys[order], place[n + pair], place[before], place[index], place[0]

    def count(self, texts: np.ndarray) -> np.ndarray:
        """How often the chosen texts have each key."""
        chosen = np.repeat(texts, np.diff(self.starts))
        counts = sum(np.bincount(p[chosen], minlength=len(self.keys)) for p in (self.pair, self.word))
        counts[self.start] += (texts & self.full).sum()
        return counts


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal weight together, which the shuffle's compression makes small."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def _texts(table: pa.Table) -> pa.Array:
    return as_array(table.column("text").cast(pa.large_string()))


def _total(table: pa.Table) -> pa.Table:
    """The counts of one bucket, added up over all slices and given back to each."""
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = []
    for name in ("n_all", "n_target"):
        counts = np.concatenate([_unpack(c) for c in table.column(name).to_pylist()])
        totals.append(pa.array([_pack(t) for t in np.split(np.bincount(places, counts)[places], cuts)], pa.binary()))
    return pa.table([table.column("slice"), table.column("bucket"), *totals], ["slice", "bucket", "n_all", "n_target"])


def score_documents(docs: DataFrame, wanted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, score) for every row of ``docs``.

    The target model is counted on the documents whose ids are in ``wanted``, which has the same id column.  Words are
    compared in lower case.  A null text or one without words has score null, and a row without an id is no target.
    Repeated rows are counted and scored as often as they occur.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    ids = wanted.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(split_words(text_column(batch, "text"))[1]))], ["doc_id", "n"])

    size = rows.mapInArrow(sizes, "doc_id long, n long").join(ids.withColumn("target", F.lit(True)), "doc_id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(F.col("target"), F.col("n"))), F.lit(0)).alias("t")).first()
    n_all, n_target = size.n, size.t
    n_slices, n_buckets = 1 + n_all // SLICE_WORDS, 1 + n_all // BUCKET_COUNTS

    def ask(own: pa.Table, chosen: pa.Table) -> pa.Table:
        part = _Slice(_texts(own))
        target = pc.is_in(own.column("doc_id"), value_set=as_array(chosen.column("doc_id"))).to_numpy()
        bucket = (part.keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(n_buckets)))
        keys = [_pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(part.keys, first[1:])]
        counts = [[_pack(c) for c in np.split(part.count(t), first[1:])] for t in (np.ones(len(target), bool), target)]
        label = own.column("slice")[0].as_py() if len(own) else None
        return pa.table([pa.array([label] * len(first), pa.int64()), pa.array(bucket[first].astype(np.int64)), *(pa.array(c, pa.binary()) for c in (keys, *counts))],
                        ["slice", "bucket", "keys", "n_all", "n_target"]).slice(0, len(first) if len(own) else 0)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        part, answers = _Slice(_texts(own)), answers.sort_by("bucket")
        totals = [np.concatenate([np.zeros(0), *map(_unpack, answers.column(c).to_pylist())]) for c in ("n_all", "n_target")]
        (pair, before, word), (wanted_pair, wanted_before, wanted_word) = ([t[p] for p in (part.pair, part.before, part.word)] for t in totals)
        share = word / max(n_all, 1)
        # Half of a word's share in the target is that in all texts, so every word of the vocabulary has one.
        wanted_share = (wanted_word / n_target + share) / 2 if n_target else share
        gain = np.log2((pair + PRIOR * share) / (before + PRIOR)) - np.log2((wanted_pair + PRIOR * wanted_share) / (wanted_before + PRIOR))
        n = np.diff(part.starts)
        sums = np.bincount(np.repeat(np.arange(len(n)), n), gain, minlength=len(n))
        return pa.table([own.column("doc_id"), pa.array(n), pa.array(sums / np.maximum(n, 1), mask=n == 0)], ["doc_id", "n_words", "score"])

    own_slice = lambda key: F.pmod(key, F.lit(n_slices)).alias("slice")
    dealt = rows.select("*", own_slice(F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text")))).groupBy("slice")
    asked = dealt.cogroup(ids.select("*", own_slice(F.xxhash64("doc_id"))).groupBy("slice")).applyInArrow(
        ask, "slice long, bucket long, keys binary, n_all binary, n_target binary")
    answers = asked.groupBy("bucket").applyInArrow(_total, "slice long, bucket long, n_all binary, n_target binary")
    return dealt.cogroup(answers.groupBy("slice")).applyInArrow(score, "doc_id long, n_words long, score double")
