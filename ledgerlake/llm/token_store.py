"""A compressed store of token ids.

Every document's ids, closed by an end id, follow one another in ascending order
of the documents' ids.  The store is a Parquet table of stripes.  A stripe holds
the ids of some consecutive documents as independent, checksummed blocks of the
range coder, with its distinct token ids by frequency and the documents' ids and
lengths beside them, so that it can be read without any other.  ``first_id`` is the number of ids in all stripes before,
``shard_ids`` in those before of the same shard, which is what one task wrote.

The texts are encoded by the ``tokenizers`` library, each distinct word once: none of
its splitting rules looks across white space.  A stripe is bounded by the bytes of its
texts, so that long documents don't need more memory than short ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .range_coder import decode_ids, encode_ids
from .subwords import KnownWords, RunTable
from .words import releasing, text_column, text_slices

if TYPE_CHECKING:
    from tokenizers import Encoding, Tokenizer

#: Text in a stripe.  Its blocks are coded side by side, which pays off with hundreds of them.
STRIPE_BYTES = 1 << 23
#: Text encoded at once, which bounds what a process holds beside the ids of the stripe.
PART_BYTES = 1 << 21
#: Stripes that a task decodes.
TASK_STRIPES = 2
STRIPE = ("shard int, stripe int, shard_ids long, n_ids long, doc_ids array<long>, n_tokens array<int>, frequent_ids array<int>, "
          "block_bytes array<int>, block_crc32 array<long>, payload binary")


def _encoded(coder: Tokenizer, texts: list[str], together: int = 40) -> Iterator[Encoding]:
    """Each text encoded.  What the library returns for a text takes many times its room, so only some are held at once."""
    for at in range(0, len(texts), together):
        yield from coder.encode_batch(texts[at:at + together], add_special_tokens=False)


def _encode_words(coder: Tokenizer, words: list[str], together: int = 500) -> RunTable:
    """The ids of each word.

    Ordinary words are encoded many at a time, parted by spaces, and told apart by the tokens' places.  Words that
    a special token or a control character could tie to their neighbours are encoded alone.
    """
    ordinary = np.fromiter((w.isprintable() and "<" not in w for w in words), bool, len(words))
    plain, alone = np.flatnonzero(ordinary), np.flatnonzero(~ordinary)
    groups = [[words[i] for i in plain[k:k + together]] for k in range(0, len(plain), together)]
    values, sizes = [], np.zeros(len(words), np.int64)
    for k, coded in enumerate(_encoded(coder, [" ".join(g) for g in groups])):
        begins = np.fromiter((begin for begin, _ in coded.offsets), np.int64, len(coded.ids))
        ends = np.cumsum(np.fromiter((len(w) + 1 for w in groups[k]), np.int64, len(groups[k])))
        sizes[plain[k * together:(k + 1) * together]] = np.diff(np.searchsorted(begins, ends), prepend=0)
        values.append(np.array(coded.ids, np.int32))
    for i, coded in zip(alone, _encoded(coder, [words[i] for i in alone], 1000), strict=True):
        sizes[i] = len(coded.ids)
        values.append(np.array(coded.ids, np.int32))
    order = np.concatenate([plain, alone])
    laid = RunTable(np.concatenate([np.zeros(0, np.int32), *values]), np.concatenate([[0], np.cumsum(sizes[order])]))
    return laid.expand(np.argsort(order), np.arange(len(words) + 1))


def _with_end(ids: RunTable, end_id: int) -> RunTable:
    """Each run followed by the end id."""
    n = len(ids.starts) - 1
    return RunTable(np.insert(ids.values, ids.starts[1:], end_id), ids.starts + np.arange(n + 1))


def _stripe_ids(known: KnownWords, stripe: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a stripe, one after another, and how many each text has."""
    parts = [_with_end(known.ids(text_column(part, "text")), end_id) for part in text_slices(iter([stripe]), "text", PART_BYTES)]
    return np.concatenate([p.values for p in parts]), np.concatenate([np.diff(p.starts) for p in parts])


def write_token_store(docs: DataFrame, definition: str, end_id: int, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text (null: empty) and writes the store to ``path``.

    Rows with the same document id are all kept, in the order of their texts; a null id comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ("doc_id", F.xxhash64("text"), "text")
    rows = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        coder, shard = Tokenizer.from_str(shared.value), TaskContext.get().partitionId()
        known, shard_ids = KnownWords(lambda words: _encode_words(coder, words)), 0
        for stripe, batch in enumerate(text_slices(batches, "text", STRIPE_BYTES)):
            ids, n_tokens = _stripe_ids(known, batch, end_id)
            frequent, blocks, sums = encode_ids(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "stripe": stripe, "shard_ids": shard_ids, "n_ids": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                "n_tokens": n_tokens, "frequent_ids": frequent, "block_bytes": [len(b) for b in blocks], "block_crc32": sums, "payload": b"".join(blocks),
            }], pa.schema([("shard", pa.int32()), ("stripe", pa.int32()), ("shard_ids", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                           ("frequent_ids", pa.list_(pa.int32())), ("block_bytes", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64())), ("payload", pa.binary())]))
            shard_ids += len(ids)

    rows.mapInArrow(run, STRIPE).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's stripes with ``first_id``, the same number of them in each partition but the last."""
    stripes = spark.read.schema(STRIPE).parquet(path)
    shards = stripes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"), F.count("stripe").alias("n_stripes")).orderBy("shard").collect()  # two numbers a shard
    ids, numbers = (np.cumsum([0, *(r[name] for r in shards)]).tolist() for name in ("n_ids", "n_stripes"))
    before = spark.createDataFrame([(r.shard, *n) for r, *n in zip(shards, ids, numbers, strict=False)], "shard int, ids_before long, stripes_before long")
    placed = stripes.join(F.broadcast(before), "shard").withColumn("first_id", F.col("ids_before") + F.col("shard_ids"))
    # Every stripe takes about the same time.  Dealt out by a hash of its number, some tasks would get several times as many as others.
    task = F.floor((F.col("stripes_before") + F.col("stripe")) / TASK_STRIPES).cast("int")
    return placed.repartitionById(max(1, -(-numbers[-1] // TASK_STRIPES)), task).drop("ids_before", "stripes_before")


def stored_documents(stripes: DataFrame, with_ids: bool = True) -> DataFrame:
    """Each document of the stripes, decoded: doc_id, start (ids before it in the store), n_tokens, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers) and, if asked for, token_ids.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cuts = np.concatenate([[0], np.cumsum(row["block_bytes"], dtype=np.int64)])
                blocks = [row["payload"][a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                ids = decode_ids(row["frequent_ids"], blocks, row["block_crc32"], row["n_ids"])
                starts = np.concatenate([[0], np.cumsum(row["n_tokens"], dtype=np.int64)])
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, starts[1:], strict=False)]
                columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts[:-1] + row["first_id"], pa.int64()),
                           "n_tokens": pa.array(np.diff(starts), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return stripes.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids)
