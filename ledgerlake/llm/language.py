"""Language identification by prediction by partial matching (PPM).

For each language, counts of bytes after contexts of zero to four bytes form a
context tree.  A byte unseen after a context costs an escape and is then sought
after the next shorter one, at last among all 256 bytes.  After training the
statistics are frozen.  A text is scored by the exact code lengths of all its
bytes, and the language that codes it in the fewest bits is predicted.

A tree keeps the nodes that hold at least one in ``NODES`` of the language's bytes,
so that no level has more than ``NODES`` nodes, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_column, text_slices

ORDER = 4
NODES = 1 << 17
BEFORE = np.uint64(int.from_bytes(b" " * 8))  # what stands before a text
BYTE = np.uint64(8)


def _last(count: int) -> np.uint64:
    """The mask of the last ``count`` bytes of a number."""
    return np.uint64((1 << 8 * count) - 1)


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, as one number (the byte itself is the last), and where the texts start."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, starts = texts.buffers()[2], offsets - offsets[0]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    strings = raw.astype(np.uint64)
    for k in range(1, ORDER + 1):
        strings[k:] |= raw[:-k].astype(np.uint64) << np.uint64(8 * k)
    for k in range(ORDER):  # near a text's start, nothing of the text before it
        at = starts[:-1][np.diff(starts) > k] + k
        strings[at] = strings[at] & _last(k + 1) | BEFORE & _last(ORDER + 1) & ~_last(k + 1)
    return strings, starts


def count_nodes(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(language, length, string, n): how often each string of one to ``ORDER + 1`` bytes ends at a byte of a language's texts.

    All rows with a language count; strings too rare for a node are left out after counting.
    """
    rows = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 23):
            languages = batch.column("language").to_pylist()
            for name in sorted(set(languages)):
                own = text_column(batch.filter(pa.array([x == name for x in languages], pa.bool_())), "text")
                strings, n = np.unique(_strings(own)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(strings.view(np.int64)), pa.array(n)], ["language", "string", "n"])

    longest = rows.mapInArrow(count, "language string, string long, n long").groupBy("language", "string").agg(F.sum("n").alias("n"))
    ends = F.array(*(F.struct(F.lit(k).alias("length"), F.col("string").bitwiseAND(int(_last(k))).alias("string")) for k in range(1, ORDER + 2)))
    nodes = longest.select("language", "n", F.explode(ends).alias("end")).groupBy("language", "end").agg(F.sum("n").alias("n"))
    size = rows.groupBy("language").agg(F.sum(F.octet_length("text")).alias("size"))
    return nodes.join(size, "language").where(F.col("n") * NODES >= F.col("size")).select("language", "end.length", "end.string", "n")


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the ascending keys (not empty), and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """The frozen counts of one language: for each length, the strings with their counts and the contexts before their last byte."""

    def __init__(self, strings: list[np.ndarray], counts: list[np.ndarray]):
        self.levels = []
        for own, n in zip(strings, counts, strict=True):
            order = np.argsort(own)
            own, n = own[order], n[order]
            contexts, first = np.unique(own >> BYTE, return_index=True)
            if len(own):
                self.levels.append((own, n, contexts, np.add.reduceat(n, first), np.diff(np.append(first, len(own)))))

    def code_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each string after the bytes before it, under escape method C: a context with ``total``
        counts of ``distinct`` bytes gives a seen byte ``n / (total + distinct)`` and the escape ``distinct / (total + distinct)``."""
        chance = np.full(len(strings), 1 / 256)
        for k, (own, n, contexts, total, distinct) in enumerate(self.levels):
            ends = strings & _last(k + 1)
            context, known = _find(contexts, ends >> BYTE)
            at, seen = _find(own, ends)
            share = np.where(seen, n[at], distinct[context] * chance) / (total[context] + distinct[context])
            chance = np.where(known, share, chance)
        return -np.log2(chance)


class LanguageModel:
    """A context tree for each learned language."""

    def __init__(self, names: list[str], trees: list[ContextTree]):
        self.names, self.trees = names, trees

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
        """Counts every labelled row.  At most ``NODES`` counts for each language and length reach the driver."""
        found = count_nodes(docs, text, language).toArrow().to_pandas()
        names, trees = sorted(found["language"].unique()), []
        for name in names:
            own = [found[(found["language"] == name) & (found["length"] == k)] for k in range(1, ORDER + 2)]
            trees.append(ContextTree([x["string"].to_numpy(np.int64).view(np.uint64) for x in own], [x["n"].to_numpy(np.int64) for x in own]))
        return cls(names, trees)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, by number, and its share of the posterior under equal priors."""
        strings, starts = _strings(texts)
        distinct = np.unique(strings)
        place = np.searchsorted(distinct, strings)
        bits = np.stack([tree.code_lengths(distinct) for tree in self.trees], 1)
        total, full = np.zeros((len(self.names), len(texts))), np.flatnonzero(np.diff(starts))
        if len(full):
            total[:, full] = np.add.reduceat(bits[place], starts[full], axis=0).T
        best = total.argmin(0)
        return best, 1 / np.exp2(np.maximum(total.min(0) - total, -1000)).sum(0)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) from the whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text under a model without languages.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.names, model.trees))  # bounded by the number of nodes a tree may have
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*keep, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"), F.col(text).alias("__text"))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = LanguageModel(*shared.value)
        for batch in text_slices(batches, "__text", 1 << 21):
            names, scores = ["und"] * len(batch), np.zeros(len(batch))
            if frozen.names and len(batch):
                best, sure = frozen.score(text_column(batch, "__text"))
                known = np.array(batch.column("__letters").to_pylist(), bool)
                names = [frozen.names[b] if k else "und" for b, k in zip(best, known, strict=True)]
                scores = np.where(known, sure, 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)
