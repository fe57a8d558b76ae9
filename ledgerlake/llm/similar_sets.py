"""Groups of documents with nearly the same word shingles: a Jaccard join with signature trees.

A document's set holds its distinct shingles of a few words.  Two documents link if
their sets' Jaccard similarity reaches a threshold, and groups are the connected
components of all links.

1. Documents with equal sets form one class, so copies are compared once.
2. Blocking.  A set is divided into parts by its shingles' hashes, into more parts
   than two similar sets can differ in shingles.  So they agree in some parts
   entirely, and classes that share too few parts need no comparison.  The parts that
   most sets have in common, such as those of a frequent passage, don't form blocks.
3. Each connected block of classes is compared by signature trees.  A leaf holds the
   bitmap of a set's shingles, and a node the OR of its children's bitmaps with the
   range of their sizes.  Two trees are traversed together; a pair of nodes is left
   out when even the greatest overlap its bitmaps allow is too small.  The remaining
   leaves are compared exactly.

No step lists the pairs within a group: blocks are found through stars, and a task
returns only the links that join what was apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .components import connected_components
from .key_filter import OWNER_BITS, build_filter, pack_keys, passes, shared_packed_keys
from .words import hash_words, inner_runs, mix, releasing, run_hashes, signed, split_words, text_column, text_slices

#: Classes of a block compared in one task; larger blocks are divided and their parts compared pairwise.
TASK_CLASSES = 8000
#: Most bits of a signature; larger sets only prune less.
MOST_BITS = 1 << 14
FANOUT = 8


def text_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct shingles of each text and their starts; a text of fewer words is one shingle."""
    words, starts = split_words(texts)
    hashes, sizes = hash_words(words), np.diff(starts)
    runs, inner = run_hashes(hashes, n), inner_runs(starts, n)
    values = np.zeros(len(words) if len(words) else 0, np.uint64)
    values[:len(runs)] = runs
    used = np.zeros(len(values), bool)
    used[:len(inner)] = inner
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        a, b = starts[i], starts[i + 1]
        values[a], used[a] = run_hashes(hashes[a:b], int(b - a), int(b - a))[0], True
    values, cuts = values[used], np.concatenate([[0], np.cumsum(used)])[starts]
    for a, b in zip(cuts, cuts[1:], strict=False):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[cuts[:-1][np.diff(cuts) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of values, modulo 2^64."""
    return np.diff(np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[starts])


@lru_cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size bands for a threshold: each band's least size, the shingles that two similar sets of it can differ in at
    most, and its number of parts (0: too small for parts).

    There are enough parts for more than ``differ`` to have a shingle, but for very rare sets.
    """
    low = np.unique(np.ceil(2 ** (np.arange(80) / 2)).astype(np.int64))
    differ = 2 * (100 - percent) * (low[1:] - 1) // (100 + percent)
    parts = np.zeros(len(differ), np.int64)
    for i in np.flatnonzero(low[:-1] >= 23):
        sizes = differ[i] + 1 + np.arange(200) * (1 + differ[i] // 100)
        empty = sizes * np.exp(-low[i] / sizes)
        enough = np.flatnonzero(sizes - empty - 4 * np.sqrt(empty) > differ[i])
        parts[i] = sizes[enough[0]] if len(enough) else 0
    return low, differ, parts


def block_keys(values: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that two similar sets have one in common, and the set that each belongs to, ascending."""
    keys, sides, _ = sided_keys(values, starts, percent)
    return keys, sides >> 1


def sided_keys(values: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys such that two similar sets have some in common, the side that each belongs to, ascending, and what sides need.

    A set has two sides: ``2 * set`` with the keys of its size band and, if it may be similar to larger sets, the next
    number with those of the next band.  Two similar sets share at least as many keys of a band as either side needs.
    In the bands of small sets the keys are the shingles of least hash, so many that similar sets can't differ in all.
    """
    low, differ, parts = _bands(percent)
    sizes = np.diff(starts)
    home = np.searchsorted(low, np.maximum(sizes, 1), side="right") - 1
    keys, sides, needs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.ones(2 * len(sizes), np.int64)

    def gather(chosen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first ``counts`` values of each chosen set, and their sets' places in ``chosen``."""
        owner = np.repeat(np.arange(len(chosen)), counts)
        return values[np.arange(len(owner)) + np.repeat(starts[chosen] - np.cumsum(counts) + counts, counts)], owner

    for ahead in (0, 1):
        band = home + ahead
        chosen = np.flatnonzero((sizes > 0) & ((ahead == 0) | (100 * sizes >= percent * low[band])))
        small, chosen = chosen[parts[band[chosen]] == 0], chosen[parts[band[chosen]] > 0]
        own, owner = gather(small, sizes[small] - -(-percent * sizes[small] // 100) + 1)
        keys.append(mix(own ^ band[small][owner].astype(np.uint64)))
        sides.append(2 * small[owner] + ahead)
        if not len(chosen):
            continue
        own, owner = gather(chosen, sizes[chosen])
        count, label = parts[band[chosen]], band[chosen] << 40
        part = ((own >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        whose = owner[first]
        keys.append(mix(_sums(mix(own), np.concatenate([first, [len(own)]])) ^ mix((part[first] | label[whose]).astype(np.uint64))))
        sides.append(2 * chosen[whose] + ahead)
        # Similar sets agree in a part with shingles unless too few parts have any; then the empty ones count too.
        full = np.bincount(whose, minlength=len(chosen))
        needs[2 * chosen + ahead] = np.where(full > differ[band[chosen]], full, count) - differ[band[chosen]]
        for i in np.flatnonzero(full <= differ[band[chosen]]):
            empty = np.setdiff1d(np.arange(count[i]), part[first][whose == i])
            keys.append(mix(mix((empty | label[i]).astype(np.uint64))))
            sides.append(np.full(len(empty), 2 * chosen[i] + ahead))
    keys, sides = np.concatenate(keys), np.concatenate(sides)
    order = np.argsort(sides, kind="stable")
    return keys[order], sides[order], needs


class SignatureTree:
    """Bitmaps and size ranges of some sets, leaves first, each level an OR over ``FANOUT`` nodes of the one below."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.levels = []
        sizes = np.array([len(s) for s in sets])
        places = np.concatenate(sets).astype(np.uint64) & np.uint64(bits - 1)
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        np.bitwise_or.at(maps, (np.repeat(np.arange(len(sets)), sizes), (places >> np.uint64(3)).astype(np.int64)), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        # Shingles beyond one a bit: so many more than the common bits can two sets share.
        extra = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        low = high = sizes
        while True:
            self.levels.append((maps, low, high, extra))
            if len(maps) == 1:
                return
            cuts = np.arange(0, len(maps), FANOUT)
            maps, low, high, extra = np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(extra, cuts)


def candidate_pairs(one: SignatureTree, two: SignatureTree, percent: int, chunk: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves that may reach the similarity, by traversing both trees together from their roots."""
    todo = [(len(one.levels) - 1, len(two.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        i, j, a, b = todo.pop()
        step = max(1, chunk // (FANOUT * FANOUT * one.levels[0][0].shape[1]))
        if len(a) > step:
            todo += [(i, j, a[k:k + step], b[k:k + step]) for k in range(0, len(a), step)]
            continue
        (maps_a, low_a, high_a, extra_a), (maps_b, low_b, high_b, extra_b) = one.levels[i], two.levels[j]
        most = np.bitwise_count(maps_a[a] & maps_b[b]).sum(1, dtype=np.int64) + np.minimum(extra_a[a], extra_b[b])
        most = np.minimum(most, np.minimum(high_a[a], high_b[b]))
        union = np.maximum(low_a[a], most) + np.maximum(low_b[b], most) - most
        good = 100 * most >= percent * union
        a, b = a[good], b[good]
        if not len(a):
            continue
        if i == j == 0:
            yield a, b
            continue
        down_a, down_b = i > 0, j > 0
        kids_a = a[:, None] * FANOUT + np.arange(FANOUT) if down_a else a[:, None]
        kids_b = b[:, None] * FANOUT + np.arange(FANOUT) if down_b else b[:, None]
        i, j = i - down_a, j - down_b
        a, b = (x.reshape(-1) for x in np.broadcast_arrays(kids_a[:, :, None], kids_b[:, None, :]))
        real = (a < len(one.levels[i][0])) & (b < len(two.levels[j][0]))
        todo.append((i, j, a[real], b[real]))


def similar_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by the threshold: numbers in ``left`` and ``right`` (None: within ``left``)."""
    other = left if right is None else right
    bits = min(MOST_BITS, 1 << max(8, int(4 * max(map(len, left + other)) - 1).bit_length()))
    one = SignatureTree(left, bits)
    two = one if right is None else SignatureTree(right, bits)
    shift = 0 if right is None else len(left)
    group = list(range(len(left) + (len(other) if shift else 0)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    for pairs in candidate_pairs(one, two, percent):
        for a, b in zip(*(p.tolist() for p in pairs), strict=True):
            if not shift and a >= b or (p := top(a)) == (q := top(b + shift)):
                continue
            x, y = left[a], other[b]
            at = np.searchsorted(x, y)
            same = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            if 100 * same >= percent * (len(x) + len(y) - same):
                group[p] = q
                links.append((a, b))
    return links


def block_stars(parts: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the classes of each key, from ``parts(class, key)``: each class with the key's least one.

    Similar classes have many keys in common and meet the same few least classes there.  All edges of a class lie in
    one partition, so that they become one before any other step; dealt by key, each partition would keep its own.
    """
    hubs = parts.groupBy("key").agg(F.min("class").alias("hub"))
    stars = parts.join(hubs, "key").where(F.col("class") != F.col("hub"))
    return stars.select(F.col("class").alias("a"), F.col("hub").alias("b")).repartition("a")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, version, group) for every row: its set's size and the least id of its group.

    ``version`` is the xxhash64 of the text and tells apart rows with one id; ``group`` is the group's own label.

    Texts are compared by words with A-Z lower-cased.  A null text or one without words has no shingles and is
    alone; so is a row whose group has no id at all (null).  Repeated rows are copies of each other.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"), lower.alias("text"))
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar-sets")

    def described(batch: pa.RecordBatch, seen: set[int]) -> tuple[np.ndarray, ...]:
        """Starts and classes of the sets, and the block keys of the first set of each class in the task with their sides."""
        values, starts = text_sets(text_column(batch, "text"), n)
        classes = mix(_sums(mix(values ^ np.uint64(n)), starts))
        new = np.zeros(len(batch), bool)
        for i, c in enumerate(classes.tolist()):
            if c not in seen:
                seen.add(c)
                new[i] = True
        keys, sides, needs = sided_keys(values, starts, percent)
        return starts, classes, keys[new[sides >> 1]], sides[new[sides >> 1]], needs

    @releasing
    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, "text"):
            _, classes, keys, sides, _ = described(batch, seen)
            yield pa.RecordBatch.from_arrays([signed(pack_keys(keys, classes[sides >> 1]))], ["packed"])

    known = build_filter(shared_packed_keys(rows.select("text").mapInArrow(all_keys, "packed long")))

    @releasing
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        place = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, "text"):
            starts, classes, keys, sides, needs = described(batch, seen)
            wanted = passes(known.value, keys >> OWNER_BITS)
            keys, sides = keys[wanted], sides[wanted]
            common = np.bincount(sides, minlength=len(needs))
            enough = common >= needs  # with fewer keys that other sets have, no set is similar
            keys, common = keys[enough[sides]], np.where(enough, common, 0)
            cuts = np.concatenate([[0], np.cumsum(common)]).astype(np.int32)
            halves = pa.StructArray.from_arrays([pa.array((needs - 1).astype(np.int32)), pa.ListArray.from_arrays(pa.array(cuts), signed(keys))], ["spare", "keys"])
            found = common[::2] + common[1::2] > 0
            pairs = pa.ListArray.from_arrays(pa.array(np.arange(0, len(needs) + 1, 2, dtype=np.int32)), halves)
            pick = pa.array(np.arange(len(batch)), mask=~found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(np.diff(starts)), signed(classes), pa.array(np.arange(place, place + len(batch))),
                                              pairs.take(pick), batch.column("text").take(pick)],
                                             ["doc_id", "version", "n_shingles", "class", "place", "sides", "text"])
            place += len(batch)

    rows.mapInArrow(with_sets, "doc_id long, version long, n_shingles long, class long, place long, sides array<struct<spare int, keys array<long>>>, text string").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    sets = documents.where(F.col("sides").isNotNull())
    # Similar sets share more keys than either can spare, so they still share one without the most frequent keys of each.
    sides = sets.select("class", F.posexplode("sides").alias("side", "of"))
    every = sides.select("class", "side", "of.spare", F.explode("of.keys").alias("key"))
    often = every.join(every.groupBy("key").agg(F.count(F.lit(1)).alias("often")), "key")
    rank = F.dense_rank().over(Window.partitionBy("class", "side").orderBy(F.desc("often"), "key"))
    often.withColumn("rank", rank).where("rank > spare AND often > 1").select("class", "key").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    blocks = connected_components(block_stars(parts)).withColumnRenamed("node", "class")
    tasks = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TASK_CLASSES).cast("int").alias("divisions"))
    members = blocks.join(tasks, "component").withColumn("division", F.pmod(F.hash("class"), "divisions"))
    # A division meets itself and every other one: its classes go to each such task, as its left or right side.
    meets = F.transform(F.sequence(F.lit(0), F.col("divisions") - 1), lambda k: F.struct(
        F.least(k, "division").alias("i"), F.greatest(k, "division").alias("j"), (F.col("division") > k).alias("right")))
    # The first row of each class stands for it.  As a written table of known size, this can go to the sets if it is small.
    firsts = sets.groupBy("class").agg(F.min("place").alias("place"))
    members.join(firsts, "class").select("place", "class", "component", F.explode(meets).alias("task")).write.parquet(f"{folder}/tasks")
    compared = sets.select("place", "text").join(spark.read.parquet(f"{folder}/tasks"), "place").select("class", "component", "task.*", "text")

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = []
        for batch in text_slices(iter(table.to_batches()), "text"):  # a text takes much less room on its way than its shingles
            values, starts = text_sets(text_column(batch, "text"), n)
            sets += [values[a:b].copy() for a, b in zip(starts, starts[1:], strict=False)]
        classes, right = table.column("class").to_numpy(), table.column("right").to_numpy()
        order = np.lexsort((classes, [len(s) for s in sets]))
        sides = [order[right[order] == side] for side in (False, True)]
        if table.column("i")[0].as_py() == table.column("j")[0].as_py():
            sides[1] = sides[0]
            found = similar_links([sets[i] for i in sides[0]], None, percent)
        else:
            found = similar_links([sets[i] for i in sides[0]], [sets[i] for i in sides[1]], percent) if len(sides[0]) and len(sides[1]) else []
        return pa.table({"a": pa.array([classes[sides[0][a]] for a, _ in found], pa.int64()), "b": pa.array([classes[sides[1][b]] for _, b in found], pa.int64())})

    groups = connected_components(compared.groupBy("component", "i", "j").applyInArrow(links, "a long, b long")).withColumnRenamed("node", "class")
    labelled = documents.select("doc_id", "version", "n_shingles", "class").join(groups, "class", "left").select(
        "doc_id", "version", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).alias("group"))
    least = labelled.groupBy("group").agg(F.min("doc_id").alias("least"))
    return labelled.join(least.where(F.col("group").isNotNull()), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "version", "group")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that of the least id (then of the least text hash).

    Texts without words have no group and all stay.  Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates(docs, doc_id, text, n, percent).where("group IS NOT NULL")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(-1)).alias("id"), "version")
    rows = groups.groupBy("group", key.alias("row")).count()
    first = groups.groupBy("group").agg(F.min(key).alias("first"))
    # Rows that go, and those of which one of several equal ones stays.
    judged = rows.join(first, "group").where("row != first OR count > 1").select("row.*", (F.col("row") == F.col("first")).alias("stays"))
    path = f"{new_run_dir(docs.sparkSession, 'near-duplicates')}/judged"
    judged.write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    touched = build_filter(judged.select(F.col("version").alias("key")))

    def picked(wanted: bool) -> DataFrame:
        """The rows whose text hash is in the filter, or the others; only the former are shuffled with their texts."""

        @releasing
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(touched.value, batch.column("version").to_numpy(zero_copy_only=False)) == wanted))

        keyed = docs.select(F.struct("*").alias("__row"), F.col(doc_id).isNull().alias("no_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("id"),
                            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"))
        return keyed.mapInArrow(run, keyed.schema)

    keys = ["no_id", "id", "version"]
    known = picked(True).join(judged, keys, "left")
    alone, one = known.where("stays IS NULL"), known.where("stays").dropDuplicates(keys)
    return picked(False).select("__row").unionByName(alone.select("__row")).unionByName(one.select("__row")).select("__row.*")
