import os
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import token_store
from ledgerlake.llm.range_coder import MAX_ID, decode_ids, encode_ids
from ledgerlake.llm.subwords import KnownWords, Merger, RunTable, encode_subwords
from ledgerlake.llm.token_store import read_token_store, stored_documents, write_token_store

from .texts import ODD, documents, prose


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_subwords_equal_the_tokenizers_library(spark, definition):
    texts = [*ODD, *(prose(i, 50 * i) for i in range(12))]
    rows = {r.doc_id: r for r in encode_subwords(documents(spark, texts, token_ids="clash"), definition).collect()}
    library = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids, text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False), text
        assert rows[i].text == text


def test_merges_apply_leftmost_first_and_in_rank_order():
    merger = Merger([(1, 1, 10), (10, 1, 11), (2, 3, 12)])
    assert merger.apply([[1, 1, 1], [1, 1, 1, 1], [], [2], [1, 2, 3, 1, 1]]) == [[11], [10, 10], [], [2], [1, 12, 10]]
    with pytest.raises(ValueError):
        Merger([(10, 1, 11), (1, 1, 10)])


def test_coded_ids_are_smaller_than_deflated_ones():
    rng = np.random.default_rng(3)
    names = rng.permutation(MAX_ID + 1)[:2000]  # frequent ids may lie anywhere
    shares = 1 / np.arange(1, 2001)
    shares /= shares.sum()
    ids = names[rng.choice(2000, 200_000, p=shares)]
    frequent, blocks, _ = encode_ids(ids)
    assert 2 * len(frequent) + sum(map(len, blocks)) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 5000, list(range(9000)), [MAX_ID, 0] * 3000, np.random.default_rng(1).integers(0, MAX_ID + 1, 9001).tolist(), [5, 6, 7] * 4000,
])
def test_coded_blocks_give_the_ids_back(ids):
    frequent, blocks, sums = encode_ids(np.array(ids, np.int64))
    assert decode_ids(frequent, blocks, sums, len(ids)).tolist() == ids
    if len(blocks) > 1:  # any block can be read alone
        assert decode_ids(frequent, blocks[1:2], sums[1:2], min(4096, len(ids) - 4096)).tolist() == ids[4096:8192]


def test_coding_takes_little_room_beside_the_ids():
    ids = np.random.default_rng(5).integers(0, 3000, 600_000).astype(np.int32)
    coded = encode_ids(ids)

    def most(run) -> float:
        tracemalloc.start()
        run()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak / len(ids)

    assert most(lambda: encode_ids(ids)) < 32
    assert most(lambda: decode_ids(*coded, len(ids))) < 20


def test_a_damaged_block_is_noticed():
    frequent, blocks, sums = encode_ids(np.arange(500))
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(frequent, [blocks[0][:40] + bytes([blocks[0][40] ^ 1]) + blocks[0][41:]], sums, 500)
    with pytest.raises(ValueError, match="between"):
        encode_ids(np.array([MAX_ID + 1]))


def test_store_holds_every_document_in_order(spark, definition, tmp_path):
    texts = [*ODD, *(prose(i, 300) for i in range(20)), "same", "same"]
    write_token_store(documents(spark, texts).repartition(5), definition, 2, str(tmp_path / "store"))
    rows = sorted(stored_documents(read_token_store(spark, str(tmp_path / "store"))).collect(), key=lambda r: r.doc_id)
    library, start = Tokenizer.from_str(definition), 0
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.token_ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_store_of_no_documents(spark, definition, tmp_path):
    write_token_store(documents(spark, ["x"]).limit(0), definition, 2, str(tmp_path / "store"))
    assert stored_documents(read_token_store(spark, str(tmp_path / "store"))).count() == 0
    assert encode_subwords(documents(spark, ["x"]).limit(0), definition).count() == 0


def test_stripes_are_dealt_out_evenly(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "STRIPE_BYTES", 1000)
    write_token_store(documents(spark, [prose(i, 30) for i in range(150)]).repartition(3), definition, 2, str(tmp_path / "store"))
    held = read_token_store(spark, str(tmp_path / "store")).select("first_id").rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()
    assert len(held) > 10 and sorted(held)[1:] == [token_store.TASK_STRIPES] * (len(held) - 1)


def test_known_words_are_encoded_once_and_forgotten_in_time():
    asked = []

    def encode(words):
        asked.append(words)
        return RunTable.of([[len(w), ord(w[0])] for w in words])

    known = KnownWords(encode, most=4)
    texts = [["aa b", "", "b aa b"], [None, "b cc"], ["dd ee aa"], ["one two three four five"], []]
    for some in texts:
        ids = known.ids(pa.array([t or "" for t in some], pa.large_string()))
        found = [ids.values[a:b].tolist() for a, b in zip(ids.starts, ids.starts[1:])]
        assert found == [[v for w in (t or "").split() for v in (len(w), ord(w[0]))] for t in some]
    assert asked == [["aa", "b"], ["cc"], ["dd", "ee", "aa"], ["one", "two", "three", "four", "five"]]


def test_a_very_long_text_beside_short_ones(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "STRIPE_BYTES", 1000)
    texts = [prose(i, 30) for i in range(40)] + [prose(99, 300_000, 3000), None]
    frame = documents(spark, texts).repartition(3)
    write_token_store(frame, definition, 2, str(tmp_path / "store"))
    rows = {r.doc_id: r for r in stored_documents(read_token_store(spark, str(tmp_path / "store"))).collect()}
    coded = {r.doc_id: r for r in encode_subwords(frame, definition, decode=False).collect()}
    library, start = Tokenizer.from_str(definition), 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coded[i].token_ids == ids and rows[i].token_ids == [*ids, 2] and rows[i].start == start
        start += len(ids) + 1
    assert "decoded" not in coded[0]
