import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerlake.llm import fingerprints, jobs
from ledgerlake.llm.fingerprints import close_links, fingerprint_groups, part_keys
from ledgerlake.llm.words import lower_letters

from .test_duplicates import WORD, corpus
from .texts import documents, prose


def plain_print(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("task", [1 << 14, 3])
def test_groups_equal_brute_force(spark, monkeypatch, tmp_path, task):
    monkeypatch.setattr(fingerprints, "TASK_ENTRIES", task)
    texts = corpus()
    prints = [plain_print(t) for t in texts]
    documents(spark, texts, component_id="clash", fingerprint="clash").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    group = plain_groups(prints, 3)
    assert [got[i] for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]
    assert len(set(group)) < len(set(prints)) < len(texts)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_links_connect_what_all_pairs_connect(monkeypatch, radius):
    monkeypatch.setattr(fingerprints, "TOGETHER", 50)
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 64, 12, np.uint64)
    prints = rng.permutation(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 12, np.uint64)) for _ in range(25)] + [centres]))
    cuts = [0, 1, 2, 70, 200, len(prints)]
    ends = np.repeat(cuts[1:], np.diff(cuts))
    a, b = close_links(prints, ends, radius)
    group = list(range(len(prints)))
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        assert ends[i] == ends[j]
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert group == [c + g for c, d in zip(cuts, cuts[1:]) for g in plain_groups(prints[c:d].tolist(), radius)]


def test_close_prints_agree_under_some_mask():
    rng = np.random.default_rng(1)
    masks = [m for m, _ in part_keys(3)]
    assert len(masks) == 10
    for _ in range(300):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(not change & m for m in masks)


def test_only_latin_capitals_are_lower_cased():
    texts = pa.array(["skipped", "ÉTÉ Straße ÆØ \u0130 AZ@[", "", "Б \U0001f600Z"], pa.large_string())
    assert lower_letters(texts.slice(1)).to_pylist() == ["ÉtÉ straße ÆØ \u0130 az@[", "", "Б \U0001f600z"]
    assert lower_letters(texts.slice(4)).to_pylist() == []


def test_many_copies_missing_ids_and_no_rows(spark):
    text = prose(1, 50)
    rows = [(3, text)] * 40 + [(None, text), (7, None), (8, " "), (None, "lonely"), (9, "two words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in fingerprint_groups(frame).collect()), key=str)
    assert got == sorted([(3, 3)] * 40 + [(None, 3), (7, 7), (8, 7), (None, None), (9, 9)], key=str)
    assert fingerprint_groups(frame.limit(0)).count() == 0
