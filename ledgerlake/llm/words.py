"""Words, word hashes and shingle hashes of a whole Arrow batch of texts at once.

A word is a maximal run of characters other than the six ASCII white-space
characters.  Everything here works on flat arrays for all texts of a batch:
``starts`` has one entry per text plus a final one, and text ``i`` owns the words
``starts[i]:starts[i + 1]``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named column as 64-bit-offset text; a null text becomes an empty one."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def lower_letters(texts: pa.Array) -> pa.Array:
    """Texts (64-bit offsets, no nulls) with A-Z lower-cased and every other character as it is, whatever the locale."""
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return texts
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    lower = _LOWER[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(lower)])


def release_memory() -> None:
    """Gives freed memory back to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for a task, which gives its memory back at its end.

    Spark keeps the Python processes of ended tasks for later ones.  What they hold on to is missing for whatever
    else runs on the machine meanwhile.
    """

    @wraps(run)
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return released


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, which bounds the memory that arrays over all their words take."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose texts have about ``size`` bytes in all; a longer text is a part of its own.

    What a task holds for the words of a part is thus bounded by the longest text, not by the number of rows.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, flattened, and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts)
    flat, parent = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    flat, parent = flat.filter(full), parent.filter(full).to_numpy(zero_copy_only=False)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(parent, minlength=len(texts)), out=starts[1:])
    return flat, starts


def dictionary(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct words and, for each word, its number among them."""
    coded = as_array(words.dictionary_encode())
    # By way of numpy, a list of strings takes a tenth of the time that Arrow's own to_pylist() does.
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(zero_copy_only=False)


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    distinct, index = dictionary(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct, repeat(seed)), np.uint64, len(distinct))
    return hashes[index] if len(distinct) else np.zeros(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """The hash of each ``length`` consecutive words, at the position of the first.

    The runs cross text borders; callers keep the positions from ``inner_runs``.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.full(n, np.uint64(salt)), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(length):
            factor = factor * _STEP
            total += hashes[k:k + n] * factor
        return mix(total)


def inner_runs(starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words at each position lies within one text."""
    n = int(starts[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    return np.arange(n) + length <= ends


def shingles(hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending within the text, and their starts.

    A text with fewer words than ``length`` has one shingle, its whole sequence; one without words has none.
    """
    n_words = np.diff(starts)
    inner = inner_runs(starts, length)
    owner = np.repeat(np.arange(len(n_words)), n_words)[:len(inner)][inner]
    values = run_hashes(hashes, length)[inner]
    short = np.flatnonzero((n_words > 0) & (n_words < length))
    if len(short):
        whole = np.array([run_hashes(hashes[starts[i]:starts[i + 1]], int(n_words[i]), int(n_words[i]))[0] for i in short], np.uint64)
        owner, values = np.concatenate([owner, short]), np.concatenate([values, whole])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    out = np.zeros(len(starts), np.int64)
    np.cumsum(np.bincount(owner[new], minlength=len(n_words)), out=out[1:])
    return values[new], out


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed long, bit by bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
