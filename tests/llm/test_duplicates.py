import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import similar_sets
from ledgerlake.llm.components import _contract, connected_components
from ledgerlake.llm.key_filter import build_filter
from ledgerlake.llm.repeated_passages import _after_first, find_repeats, remove_repeats, window_hashes
from ledgerlake.llm.similar_sets import block_keys, block_stars, drop_near_duplicates, near_duplicates, sided_keys

from .texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text, seed, rate):
    rng = random.Random(seed)
    return " ".join("edit%d" % rng.randrange(10**6) if rng.random() < rate else w for w in text.split())


def corpus():
    """Originals with exact, close and looser copies, a passage in many documents, short and odd texts."""
    passage = prose(77, 40)
    texts = [*ODD, *ODD[4:9]]
    for k in range(30):
        base = prose(k, [12, 25, 40, 90, 300, 700][k % 6])
        texts += [base, base.upper() if k % 3 else base, *(edited(base, 10 * k + i, r) for i, r in enumerate((0.004, 0.01, 0.02, 0.03)))]
        texts += [prose(k + 100, 60) + passage + prose(k + 200, 30)]
    random.Random(5).shuffle(texts)
    return texts


def shingle_set(text, n):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize(("n", "percent", "task"), [(3, 90, 2000), (5, 80, 2000), (5, 80, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, n, percent, task):
    monkeypatch.setattr(similar_sets, "TASK_CLASSES", task)
    texts = corpus()
    sets = [shingle_set(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts, component_id="clash").repartition(4), n=n, percent=percent).collect()}
    assert len(got) == len(texts)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert len(set(group)) < len(texts) - 40


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(3)
    for size in [1, 2, 5, 9, 10, 22, 23, 31, 32, 60, 91, 500, 3000]:
        for percent in (80, 90):
            for _ in range(30):
                a = rng.integers(0, 2**63, size).astype(np.uint64)
                gone = int((100 - percent) * size // 100)
                b = a[gone:] if rng.random() < 0.5 else np.concatenate([a[gone // 2 + gone % 2:], rng.integers(0, 2**63, max(0, gone // 2 - gone // 10)).astype(np.uint64)])
                if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                    continue
                keys, owners = block_keys(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)]), percent)
                assert len(np.intersect1d(keys[owners == 0], keys[owners == 1])), (size, percent)
                keys, sides, needs = sided_keys(np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)]), percent)
                common = {(i, j): len(np.intersect1d(keys[sides == i], keys[sides == j])) for i in (0, 1) for j in (2, 3)}
                assert any(n >= max(needs[i], needs[j]) for (i, j), n in common.items()), (size, percent)


def test_a_common_passage_forms_no_block(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(similar_sets, "new_run_dir", lambda *_: str(tmp_path))
    passage = prose(77, 60)
    texts = [prose(k, 200, 4000) + passage + prose(k + 500, 200, 4000) for k in range(80)]
    got = near_duplicates(documents(spark, [*texts, edited(texts[7], 1, 0.005)])).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(80)}, 80: 7}
    assert spark.read.parquet(f"{tmp_path}/tasks").count() < 10


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = prose(1, 50)
    rows = [(3, text), (3, text), (None, text), (7, "other words"), (None, "lonely"), (5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(frame).collect()), key=str)
    assert got == sorted([(3, 3), (3, 3), (None, 3), (7, 7), (None, None), (5, 5)], key=str)
    assert near_duplicates(frame.limit(0)).count() == 0
    kept = sorted(((r.doc_id, r.text) for r in drop_near_duplicates(frame).collect()), key=str)
    assert kept == sorted([(3, text), (7, "other words"), (None, "lonely"), (5, None)], key=str)
    assert drop_near_duplicates(frame.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    frame = documents(spark, corpus(), id="clash", version="clash", stays="clash").repartition(3)
    groups = near_duplicates(frame).collect()
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in groups if r.doc_id == r.component_id)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 100), (7, 7)] + [(500, k) for k in range(501, 560)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 200: 100, **{k: 500 for k in range(500, 560)}}


def test_a_group_with_many_common_keys_has_few_edges(spark):
    """100 classes have 39 of 40 keys in common, which lie in 40 partitions."""
    rows = [(c, k) for c in range(100) for k in range(40) if c % 40 != k]
    parts = spark.createDataFrame(rows, "class long, key long").repartition(40, "key")
    stars = block_stars(parts)
    assert stars.mapInArrow(_contract, "a long, b long").count() < 200
    assert {(r.node, r.component) for r in connected_components(stars).collect()} == {(c, 0) for c in range(100)}


def brute_removal(texts, length=13):
    words, first = [WORD.findall(t or "") for t in texts], {}
    for d, w in enumerate(words):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i:i + length]), d)
    out = []
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < d for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_repeats_equal_brute_force(spark):
    texts = corpus()
    cut = remove_repeats(documents(spark, texts, kept_text="clash", starts="clash").repartition(5))
    got = {r.doc_id: r for r in cut.collect()}
    expected = brute_removal(texts)
    assert [(got[i].n_words, got[i].n_removed, got[i].kept_text) for i in range(len(texts))] == expected
    assert sum(e[1] for e in expected) > 5000
    assert all(got[i].text == t and got[i].starts == "clash" for i, t in enumerate(texts))


def test_windows_with_equal_keys_are_told_apart():
    one, other = (pa.array([f"{name}{k}" for k in range(13)], pa.large_string()) for name in "ab")
    same = np.arange(13, dtype=np.uint64)  # as if the hashes of both windows' words were equal
    (key, check), (other_key, other_check) = (window_hashes(w, same, np.array([0]), 13) for w in (one, other))
    assert key == other_key and check != other_check


def test_repeats_of_one_id_stay(spark):
    a, b = prose(1, 30), prose(2, 30)
    frame = spark.createDataFrame([(1, a), (1, a), (1, b + a), (None, a), (2, b + a), (2, "x " + a), (3, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(frame).collect()), key=str)
    assert got == sorted([(1, 30, 0), (1, 30, 0), (1, 60, 0), (None, 30, 0), (2, 60, 60), (2, 31, 30), (3, 0, 0)], key=str)
    assert remove_repeats(frame.limit(0)).count() == 0


def test_texts_are_gone_through_once_for_anchors_and_once_for_windows(spark):
    texts, seen = corpus(), spark.sparkContext.accumulator(0)
    docs = documents(spark, texts).selectExpr("doc_id", "0L AS version", "coalesce(text, '') AS text")

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    several = build_filter(spark.createDataFrame([], "key long"))
    assert find_repeats(docs.mapInArrow(counted, docs.schema), several).count() > 100
    assert seen.value == 2 * len(texts)


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_a_window_may_go_on_in_the_next_batch(size):
    rows = [(1, 0, 5), (1, 0, 5), (1, 0, 6), (1, 1, 7), (1, 1, 8), (2, 1, 3), (2, 1, 4), (2, 1, 9), (3, 1, 4)]
    table = pa.table({"key": [r[0] for r in rows], "check": [r[1] for r in rows], "doc_id": [r[2] for r in rows], "version": [0] * len(rows), "start": range(len(rows))})
    found = _after_first(iter([table.to_batches()[0].slice(0, 0), *table.to_batches(max_chunksize=size)]))
    assert [r["start"] for b in found for r in b.to_pylist()] == [2, 4, 6, 7]
