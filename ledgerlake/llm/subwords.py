"""Byte-pair encoding and decoding with a pair occurrence index.

The words that a process hasn't met yet are encoded together.  An index maps each adjacent
pair of symbols to all places where it occurs; the learned merges are applied in
ascending rank, each at all its places at once, and a merge updates the lists of
the pairs beside it.  Since a merge can only create pairs of higher rank, the
result is that of merging each word alone.

The vocabulary comes from a tokenizer file of the ``tokenizers`` library, whose own
normalizer and splitter prepare the distinct words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import dictionary, releasing, split_words, text_column, text_slices


#: Words, and as many pieces of words, whose ids a process keeps; these take about 0.4 kB each.
MOST_WORDS = 275_000
_MARKS = ".,;:!?"
_LETTERS = re.compile(f"([A-Za-z]+)([{_MARKS}]*)").fullmatch


class RunTable:
    """Runs of values by number: run ``i`` is ``values[starts[i]:starts[i + 1]]``."""

    def __init__(self, values: np.ndarray, starts: np.ndarray):
        self.values, self.starts = values, starts

    @classmethod
    def of(cls, runs: list[list[int]]) -> RunTable:
        starts = np.zeros(len(runs) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs)), out=starts[1:])
        return cls(np.fromiter((v for run in runs for v in run), np.int32, int(starts[-1])), starts)

    def expand(self, index: np.ndarray, starts: np.ndarray) -> RunTable:
        """Replaces each number in the runs ``index[starts[i]:starts[i + 1]]`` by its own run here."""
        begin, sizes = self.starts[index], self.starts[index + 1] - self.starts[index]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])
        return RunTable(self.values[places], ends[starts])


class KnownWords:
    """The ids of words met before, so that each is encoded once while a process goes through its texts.

    It forgets all words when there are more than ``most``, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], RunTable], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self.number: dict[str, int] = {}
        self.runs = RunTable(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def ids(self, texts: pa.Array) -> RunTable:
        """The ids of each text: those of its words, one after another."""
        flat, starts = split_words(texts)
        words, index = dictionary(flat)
        new = [w for w in words if w not in self.number]
        if len(self.number) + len(new) > self.most:
            self.__init__(self.encode, self.most)
            new = words
        if new:
            coded = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.runs = RunTable(np.concatenate([self.runs.values, coded.values]), np.concatenate([self.runs.starts, self.runs.starts[-1] + coded.starts[1:]]))
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        return self.runs.expand(numbers[index] if len(words) else np.zeros(0, np.int64), starts)


class Merger:
    """The merges of a byte-pair vocabulary."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """``merges``: left, right and merged symbol in ascending rank."""
        born = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if len(born) < len(merges) or any(born.get(s, -1) >= rank for rank, (a, b, _) in enumerate(merges) for s in (a, b)):
            raise ValueError("a merge comes before the merges that make its parts")
        self.merges = merges
        self.rank = {a << 32 | b: r for r, (a, b, _) in enumerate(merges)}

    def apply(self, words: list[list[int]]) -> list[list[int]]:
        """Each word's symbols after all merges."""
        symbols = [s for word in words for s in word]
        n, rank = len(symbols), self.rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        at = 0
        for word in words:
            if word:
                before[at] = -1
                at += len(word)
                after[at - 1] = -1
        index: dict[int, list[int]] = {}
        for i, j in enumerate(after):
            if j >= 0 and (r := rank.get(symbols[i] << 32 | symbols[j])) is not None:
                index.setdefault(r, []).append(i)
        active = sorted(index)
        while active:
            r = heapq.heappop(active)
            left, right, merged = self.merges[r]
            places = index.pop(r)
            for i in sorted(places) if left == right else places:
                j = after[i]
                if symbols[i] != left or j < 0 or symbols[j] != right:
                    continue  # an earlier merge took part of it
                symbols[i], symbols[j] = merged, -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                for p, q in ((before[i], i), (i, k)):
                    if p >= 0 and q >= 0 and (new := rank.get(symbols[p] << 32 | symbols[q])) is not None:
                        if new not in index:
                            index[new] = []
                            heapq.heappush(active, new)
                        index[new].append(p)
        out, at = [], 0
        for word in words:
            out.append([s for s in symbols[at:at + len(word)] if s >= 0])
            at += len(word)
        return out


@lru_cache(1)
def load_subwords(definition: str) -> Subwords:
    """A tokenizer file's coder, kept for the next task of the process."""
    return Subwords(definition)


class Subwords:
    """Encoder and decoder of one tokenizer file: byte-level or plain BPE, with an optional word-end mark."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("decoder") or spec.get("post_processor") or model.get("continuing_subword_prefix"):
            raise ValueError("only BPE files without decoder, post-processor and inner prefix are supported")
        # The library only prepares words here, so it gets no vocabulary, which would take more room than all else.
        library = Tokenizer.from_str(json.dumps({**spec, "model": {**model, "vocab": {}, "merges": [], "unk_token": None}, "added_tokens": []}))
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.vocabulary, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merger = Merger([(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())
        # Most tokenizers lower-case letters and part them from punctuation; then common words need no splitter.
        self.parts_letters = self._pieces("AbcxyZ") == ["abcxyz"] and all(self._pieces("Ab" + p) == ["ab", p] for p in (*_MARKS, _MARKS))
        self.coded: dict[str, list[int]] = {}
        self.known = KnownWords(lambda words: RunTable.of(self.encode_words(words)))

    def _pieces(self, word: str) -> list[str | int]:
        """The word as the splitter cuts it; a special token in it is given by id."""
        out: list[str | int] = []
        for part in self.special_pattern.split(word) if self.special_pattern and "<" in word else (word,):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return out

    def _all_pieces(self, words: list[str]) -> list[list[str | int]]:
        """Each word's pieces.  Ordinary words are prepared in one go, as the splitter never joins what a space parts."""
        cut: list[list[str | int]] = [[] for _ in words]
        plain, other = [], []
        for i, w in enumerate(words):
            if self.parts_letters and (found := _LETTERS(w)):
                cut[i] = [found[1].lower(), found[2]] if found[2] else [w.lower()]
            else:
                (plain if w.isprintable() and "<" not in w else other).append(i)
        together = self.normalizer.normalize_str(" ".join([words[i] for i in plain]))
        if together.count(" ") != len(plain) - 1:
            other, plain, together = other + plain, [], ""
        ends = np.cumsum([len(w) + 1 for w in together.split(" ")])
        pieces = self.splitter.pre_tokenize_str(together) if plain else []
        at = np.searchsorted(ends, np.fromiter((start for _, (start, _) in pieces), np.int64, len(pieces)), side="right")
        for k, (piece, _) in zip(at.tolist(), pieces, strict=True):
            cut[plain[k]].append(piece)
        for i in other:
            cut[i] = self._pieces(words[i])
        return cut

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  Pieces are kept too, since new words often have known ones."""
        cut = self._all_pieces(words)
        if len(self.coded) > self.known.most:
            self.coded = {}
        coded, vocabulary, end = self.coded, self.vocabulary, self.end
        new = list({p: None for pieces in cut for p in pieces if isinstance(p, str) and p not in coded})
        symbols = [[vocabulary[c] for c in p[:-1]] + [vocabulary[p[-1] + end]] for p in new]
        coded.update(zip(new, self.merger.apply(symbols), strict=True))
        return [coded[pieces[0]] if len(pieces) == 1 and isinstance(pieces[0], str) else [i for p in pieces for i in (coded[p] if isinstance(p, str) else (p,))] for pieces in cut]

    def encode(self, texts: pa.Array) -> RunTable:
        """Token ids of each text."""
        return self.known.ids(texts)

    def decode(self, ids: RunTable) -> pa.Array:
        """The tokens of each text, joined by one space."""
        tokens = pa.LargeListArray.from_arrays(pa.array(ids.starts), self.names.take(pa.array(ids.values)))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))


def encode_subwords(docs: DataFrame, definition: str, text: str = "text", decode: bool = True, known_words: int = MOST_WORDS) -> DataFrame:
    """``docs`` with token_ids (array of int) and, if asked for, decoded (the text read back from them).

    ``definition`` is the JSON text of a tokenizer file.  A null text counts as an empty one, which has no ids.  Each
    Python process keeps the ids of up to ``known_words`` words; fewer take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    added = ["token_ids", "decoded"][:1 + decode]
    keep = [c for c in docs.columns if c not in added]
    schema = docs.select(*keep, F.array().cast("array<int>").alias("token_ids"), *[F.lit("").alias("decoded")][:decode]).schema

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_subwords(shared.value)
        coder.known.most = known_words
        for batch in text_slices(batches, "__text", 1 << 21):
            ids = coder.encode(text_column(batch, "__text"))
            lists = pa.ListArray.from_arrays(pa.array(ids.starts.astype(np.int32)), pa.array(ids.values))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists, *([coder.decode(ids).cast(pa.string())] if decode else [])], [*keep, *added])

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)
