"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .words import releasing

#: Edges that a task contracts at once.
CHUNK = 1_000_000


@releasing
def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces edges by stars that connect the same nodes: each node with the least one it is connected with."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= CHUNK:
            yield _stars(held)
            held, n = [], 0
    if n:
        yield _stars(held)


def _stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    a, b = table.column("a").to_numpy(), table.column("b").to_numpy()
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    top = list(range(len(nodes)))
    for x, y in zip(at[:len(a)].tolist(), at[len(a):].tolist(), strict=True):
        while top[x] != x:
            top[x] = x = top[top[x]]
        while top[y] != y:
            top[y] = y = top[top[y]]
        top[max(x, y)] = min(x, y)
    for x, y in enumerate(top):  # ascending, so the node above is final already
        top[x] = top[y]
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[top])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node that each node of ``edges(a, b)``, two longs, is connected with.

    Tasks first contract the edges they hold to stars, which leaves short paths only.  Then each round gives a node the
    least label among its own and its neighbours', and that label's own label.  Labels are summed up before each
    shuffle, so a node with very many neighbours is no bottleneck, and each round goes to the shared checkpoint
    folder, so that a lost executor costs one round at most.
    """
    work_dir(edges.sparkSession)
    stars = edges.select("a", "b").mapInArrow(_contract, "a long, b long").repartition("a").mapInArrow(_contract, "a long, b long")
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        step = step.join(up, "label").select("node", "old", F.least("label", "above").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            return labels
