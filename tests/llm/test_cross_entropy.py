import math
from collections import Counter

import pytest

from ledgerlake.llm import cross_entropy
from ledgerlake.llm.cross_entropy import score_documents

from .texts import documents


@pytest.mark.parametrize("sizes", [(1_500_000, 2_000_000), (5, 7)])
def test_scores_equal_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(cross_entropy, "SLICE_WORDS", sizes[0])
    monkeypatch.setattr(cross_entropy, "BUCKET_COUNTS", sizes[1])
    texts = ["a b a b c", "a b c", "x y x y", "x y Z", None, " ", "a x"]
    target = {0, 1}
    pairs = [Counter(zip(["", *w], w)) for w in ((t or "").lower().split() for t in texts)]
    models = [sum(pairs, Counter()), sum((p for i, p in enumerate(pairs) if i in target), Counter())]

    def share(model, word):
        return sum(n for (_, w), n in model.items() if w == word) / sum(model.values())

    def loss(k, before, word):
        own = (share(models[k], word) + share(models[0], word)) / 2
        chosen = [p for i, p in enumerate(pairs) if k == 0 or i in target]
        times = sum(n for p in chosen for (_, w), n in p.items() if w == before) if before else sum(map(bool, chosen))
        return -math.log2((models[k][before, word] + 2 * own) / (times + 2))

    got = {r.doc_id: r for r in score_documents(documents(spark, texts), spark.range(2).toDF("doc_id")).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(pairs):
        n = sum(own.values())
        assert got[i].n_words == n
        expected = sum(k * (loss(1, *p) - loss(0, *p)) for p, k in own.items()) / n if n else None
        assert got[i].score is None if expected is None else abs(got[i].score - expected) < 1e-9
    assert got[1].score < got[3].score


def test_no_rows_repeated_rows_and_no_target(spark):
    docs = documents(spark, ["a b", "c"])
    assert score_documents(docs.limit(0), docs).count() == 0
    twice = score_documents(docs.unionAll(docs), docs.limit(0)).collect()
    assert sorted(r.doc_id for r in twice) == [0, 0, 1, 1] and len({r.score for r in twice}) <= 2
