"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has 64 bits, each set if more than half of the document's shingle hashes
have it.  Two documents link if their fingerprints differ in few bits.

1. Equal fingerprints are one entry, so copies are compared once.
2. A fingerprint is cut into more parts than linked ones can differ in, so that these
   agree in some of the parts; only entries that do are compared.
3. Entries are compared 64 at a time.  Their bits are stored vertically, one plane for
   each bit position.  Plane after plane, the differences from a fingerprint are added
   to carry-save counters, which hold the counts of all 64 side by side.  A block is
   abandoned once all its counts exceed the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .components import connected_components
from .words import inner_runs, lower_letters, split_words, text_column, text_slices

#: Parts that linked fingerprints agree in at least, of ``radius + AGREE``.
AGREE = 2
#: Entries of one key compared in one task; more are divided, and the divisions compared pairwise.
TASK_ENTRIES = 1 << 14
#: Blocks compared at once.
TOGETHER = 1 << 19
_ALL = ~np.uint64(0)


def simhash(texts: pa.Array, n: int = 3, seed: int = 42) -> np.ndarray:
    """The fingerprint of each text: over its runs of ``n`` words, repeats included, hashed by XXH64.

    A-Z are lower-cased.  A text of fewer words has one shingle, its whole sequence; one without words has zero.
    """
    words, starts = split_words(lower_letters(texts))
    sizes, inner = np.diff(starts), inner_runs(starts, n)
    count = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[:len(inner)][inner], minlength=len(sizes))
    first = words.slice(0, len(inner))
    joined = pc.binary_join_element_wise(first, *(words.slice(k, len(inner)) for k in range(1, n)), pa.scalar(" ", words.type)) if n > 1 else first
    hashes = [xxhash.xxh64_intdigest(s, seed) for s in joined.filter(pa.array(inner)).to_pylist()]
    prints = np.zeros(len(sizes), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = np.flatnonzero(count)
        ones = np.add.reduceat(bits, np.cumsum(count[some]) - count[some], axis=0, dtype=np.int32)
        prints[some] = np.packbits(2 * ones > count[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        prints[i] = xxhash.xxh64_intdigest(" ".join(words[starts[i]:starts[i + 1]].to_pylist()), seed)
    return prints


def _close_lanes(planes: np.ndarray, prints: np.ndarray, block: np.ndarray, lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``lanes`` of each block lie within the radius of the print beside it: numbers of blocks, and lanes."""
    item, over = np.arange(len(block)), ~lanes
    size = radius.bit_length()
    # Counters start so high that a count beyond the radius carries out of them.
    counters = [np.full(len(block), _ALL if ((1 << size) - 1 - radius) >> k & 1 else np.uint64(0)) for k in range(size)]
    for b in range(64):
        carry = planes[b][block] ^ (np.uint64(0) - (prints >> np.uint64(b) & np.uint64(1)))
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 7:
            live = np.flatnonzero(over != _ALL)
            item, block, prints, over, counters = item[live], block[live], prints[live], over[live], [c[live] for c in counters]
    return item, ~over


def close_links(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between prints of one run at distances up to ``radius``, enough to connect all that such pairs connect.

    Print ``i`` is compared with those after it and before ``ends[i]``, the end of its run.
    """
    n = len(prints)
    bits = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(np.uint64)
    after = np.arange(1, n + 1)
    blocks = np.where(ends > after, (ends - 1) // 64 - after // 64 + 1, 0)
    links = [np.zeros((2, 0), np.int64)]
    reach = np.cumsum(blocks)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(reach, (reach[a - 1] if a else 0) + TOGETHER, "right")))
        own = np.repeat(np.arange(a, b), blocks[a:b])
        block = after[own] // 64 + np.arange(len(own)) - np.repeat(np.cumsum(blocks[a:b]) - blocks[a:b], blocks[a:b])
        low, high = np.maximum(after[own] - 64 * block, 0), np.minimum(ends[own] - 64 * block, 64)
        lanes = (_ALL << low.astype(np.uint64)) & (_ALL >> (64 - high).astype(np.uint64))
        item, hits = _close_lanes(planes, prints[own], block, lanes, radius)
        own, block = own[item], block[item]
        a = b
        if not len(item):
            continue
        place = lambda mask, where: 64 * where + np.bitwise_count(~mask & (mask - np.uint64(1)))
        links.append(np.stack([own, place(hits, block)]))
        # What one print links within a block is connected: a chain says so, once for equal sets of lanes.
        chains = np.unique(np.stack([block.astype(np.uint64), hits]), axis=1)
        where, rest = chains[0].astype(np.int64), chains[1]
        while len(rest):
            here, rest = place(rest, where), rest & (rest - np.uint64(1))
            here, where, rest = here[rest > 0], where[rest > 0], rest[rest > 0]
            links.append(np.stack([here, place(rest, where)]))
    return tuple(np.concatenate(links, 1))


def part_keys(radius: int) -> list[tuple[int, int]]:
    """A mask of bits for each choice of parts, and its number; prints within the radius agree under some mask."""
    cuts = [64 * k // (radius + AGREE) for k in range(radius + AGREE + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [(sum(chosen), k) for k, chosen in enumerate(combinations(masks, AGREE))]


def _links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task over rows sorted by run (key, i, j); a run may go on in the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("key", "i", "j", "print")])], 1)
            new = np.flatnonzero(np.concatenate([[True], (rows[:3, 1:] != rows[:3, :-1]).any(0)])) if rows.shape[1] else np.zeros(0, np.int64)
            whole = rows.shape[1] if batch is None else int(new[-1]) if len(new) else 0
            held, rows = rows[:, whole:], rows[:, :whole]
            if not whole:
                continue
            starts = new[new < whole]
            sizes = np.diff(np.append(starts, whole))
            prints = np.ascontiguousarray(rows[3])
            a, b = close_links(prints.view(np.uint64), np.repeat(starts + sizes, sizes), radius)
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    return run


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: the least id among all that links connect it with.

    ``fingerprint`` is a long whose bits are those of the fingerprint.  A null text counts as an empty one: its
    fingerprint is zero, which links like any other.  Repeated rows are copies of each other.  A null id never counts as
    the least; a group without any other has null.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = simhash(text_column(batch, "text"), n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows.mapInArrow(described, "doc_id long, print long").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    documents.groupBy("print").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(mask if mask < 1 << 63 else mask - (1 << 64))) for mask, k in part_keys(radius)))
    parts = prints.select("print", F.explode(keys).alias("key"))
    sizes = parts.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / TASK_ENTRIES).cast("int").alias("divisions"))
    # The entries of a large key are dealt to divisions, and every two of these meet in one task.
    own = F.pmod(F.xxhash64("print"), F.col("divisions")).cast("int")
    others = F.when(F.col("divisions") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("divisions") - 1), lambda k: k != own))
    meets = parts.join(sizes, "key").select("print", "key", own.alias("own"), F.explode(others).alias("other")).select(
        "key", F.least("own", "other").cast("long").alias("i"), F.greatest("own", "other").cast("long").alias("j"), "print")
    links = meets.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_links(radius), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "print").join(prints, "print")
    groups = linked.join(linked.groupBy("component").agg(F.min("least").alias("first")), "component").select("print", "first")
    return documents.join(prints.join(groups, "print", "left"), "print").select(
        "doc_id", F.col("print").alias("fingerprint"), F.coalesce("first", "least").alias("component_id"))
