import random
import re
from collections import Counter

from ledgerlake.llm.decontamination import drop_leaking, find_leaks

from .texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def best_windows(texts, items):
    """By comparing every window with every item; a text shorter than the item is one window."""
    out = {}
    for d, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        for k, item in enumerate(items):
            wanted = WORD.findall((item or "").lower())
            for i in range(max(1, len(words) - len(wanted) + 1) if wanted else 0):
                a, b = bag(words[i:i + len(wanted)]), bag(wanted)
                score = sum((a & b).values()) / sum((a | b).values())
                if score >= 0.8 and score > out.get((d, k), (0,))[0]:
                    out[d, k] = (score, i, min(len(words), len(wanted)))
    return out


def test_finds_all_that_comparing_every_window_finds(spark):
    rng = random.Random(4)
    items = [None, "", "only three words", *(prose(900 + k, 12 + 5 * k) for k in range(9)), "again and " * 12]
    texts = [*ODD, *(prose(k, 80) for k in range(12))]
    for k, item in enumerate(items[2:]):
        words = item.split()
        edit = rng.randrange(len(words))
        texts += [prose(k + 50, 30) + item + prose(k + 60, 30), item.upper(), "\n".join(words[:edit] + ["changed"] + words[edit + 1:]), " ".join(words[:edit] + words[edit + 1:]), " ".join(words[2:]), item[len(item) // 2:] + " end"]
    expected = best_windows(texts, items)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.start_word, r.n_words) for r in find_leaks(documents(spark, texts, item_id="clash"), benchmark).collect()}
    assert {k: (round(s, 9), *at) for k, (s, *at) in got.items()} == {k: (round(s, 9), *at) for k, (s, *at) in expected.items()}
    assert len(expected) >= 20
    clean = [r.doc_id for r in drop_leaking(documents(spark, texts), benchmark).collect()]
    assert sorted(clean) == sorted(set(range(len(texts))) - {d for d, _ in expected})


def test_empty_tables(spark):
    docs, none = documents(spark, ["some text here that is long enough"]), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert drop_leaking(docs, none).count() == 1
    assert find_leaks(docs.limit(0), spark.createDataFrame([(1, "some text here")], "item_id long, text string")).count() == 0
