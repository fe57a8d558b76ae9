import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.vector_codes import Slices, compress_vectors
from ledgerlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n=300, length=32, seed=3):
    """Invented vectors with copies, ties on the grid, missing entries and missing vectors."""
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(n, length)) @ rng.normal(size=(length, length)) / 20).astype(np.float32)
    rows = [(i, v.tolist(), None if i % 11 == 0 else i % 4) for i, v in enumerate(values)]
    rows += [(n + i, rows[5][1], 1) for i in range(90)]
    rows += [(1000, None, 1), (1001, [None] * length, 1), (1002, [float("nan")] * length, 2), (1003, [float("inf")] + [0.0] * (length - 1), 2), (1004, [], 3)]
    return rows


def usable(rows, factor):
    return {i: np.floor(np.array(v, np.float64) * factor).astype(np.int64) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_equal_plain_algebra(spark, by_count):
    rows = vectors()
    x = usable(rows, 64)
    fit = np.array(list(x.values()) if by_count else [list(v) for v in {tuple(v) for v in x.values()}])
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), by_count=by_count).collect()
    assert len(got) == 16 * len(x) and {r.vec_id for r in got} == set(x)
    found = np.zeros((max(x) + 1, 16))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    ids = sorted(x)
    expected = (np.array([x[i] for i in ids]) - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    found = found[ids]
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-8)


def test_large_deviations_are_exact(spark):
    rows = [(1, [2e6, 0.0], 0), (2, [0.0, 1.0], 0), (3, [5.0, 5.0], 0)]
    x = usable(rows, 64)
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    sums = sum(x.values())
    assert got == {i: sum(int(c) ** 2 for c in 3 * v - sums) for i, v in x.items()}


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], 0), (2, [0.5, 0.25], 0), (None, None, None)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(None, [float(i), 0.0, 2.0 * i], 0) for i in range(5)], SCHEMA).withColumn("component", F.lit("clash"))
    assert [(r.vec_id, r.component) for r in whiten(line).collect()] == [(None, 1)] * 5


def plain_codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    x = usable(rows, 256)
    ids = sorted(x)
    cut = np.array([x[i] for i in ids]).reshape(len(ids), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    nearest = lambda p: ((cut[:, p, None] - books[p][None]) ** 2).sum(2)
    for _ in range(rounds):
        for p in range(parts):
            at = nearest(p).argmin(1)
            for e in set(at.tolist()):
                books[p, e] = cut[at == e, p].sum(0) // (at == e).sum()
    codes = np.stack([nearest(p).argmin(1) for p in range(parts)], 1)
    error = sum(nearest(p).min(1) for p in range(parts))
    return {i: (bytes(c.tolist()).hex(), int(e)) for i, c, e in zip(ids, codes, error, strict=True)}, books


@pytest.mark.parametrize(("parts", "entries"), [(16, 64), (4, 7), (1, 1)])
def test_codes_equal_brute_force(spark, parts, entries):
    rows = vectors()
    expected, books = plain_codes(rows, parts, entries, 2)
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("clash")).repartition(5)
    coded, codebooks = compress_vectors(frame, parts=parts, entries=entries)
    assert {r.vec_id: (r.code.hex(), r.error) for r in coded.collect()} == expected
    assert codebooks.tolist() == books.tolist() and coded.columns == ["vec_id", "embedding", "label", "code", "error"]


def test_few_far_and_no_vectors(spark):
    rows = [(2, [3.0, 400000.0], 1), (1, [-3.0, 0.0], None), (None, [9.0, 9.0], None)]
    coded, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert {(r.vec_id, r.code.hex(), r.error) for r in coded.collect()} == {(1, "0000", 0), (2, "0101", 0), (None, "0202", 0)}
    assert codebooks.shape == (2, 3, 1)
    assert compress_vectors(spark.createDataFrame(rows, SCHEMA).limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=3)


def test_slices_break_ties_towards_the_first_entry():
    slices = Slices(np.array([[4, 0], [0, 0], [0, 0], [-4, 0]]))
    best, distance = slices.nearest(np.array([[2, 0], [-2, 0], [0, 1], [1000, 1000]]))
    assert best.tolist() == [0, 1, 1, 0] and distance.tolist() == [4, 4, 1, 996**2 + 1000**2]


def test_jobs_over_the_table_of_embeddings(spark, tmp_path):
    rows = vectors(length=64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, books = plain_codes(rows, 16, 64, 2)
    label = {i: own for i, _, own in rows}
    total = {own: sum(e for i, (_, e) in expected.items() if label[i] == own) for own in label.values()}
    digest = hashlib.sha256(",".join(str(c) for part in books for entry in part for c in entry).encode()).hexdigest()
    got = {tuple(r) for r in jobs.vector_codes(spark, str(tmp_path)).collect()}
    assert got == {(i, c, e, total[label[i]], digest) for i, (c, e) in expected.items()}
    whitened = jobs.whitened_vectors(spark, str(tmp_path))
    assert whitened.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(whitened.dtypes)["deviation"] == "bigint" and whitened.count() == 16 * len(expected)
