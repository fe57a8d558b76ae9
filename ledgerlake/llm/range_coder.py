"""Compression of token ids by context mixing and range coding.

Ids are numbered by how often they occur, the most frequent first, and a list of
the ids in that order is kept beside the coded numbers.  The numbers are cut into
blocks that start from a fresh model, so each block can be read without the others.
Within a block, three predictors learn as they go: the id that last
followed the two previous ids, the id that last followed the previous one, and how
often numbers of each magnitude class occur.  Their predictions are mixed by how well
each has done so far in the block, and the mixture drives a range coder.

All blocks of a call advance together, one id of every block at each step, so that
the work is done on arrays with one entry a block.  Encoder and decoder share the
model, which uses whole numbers only; hence they agree on every machine.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
#: First number of each magnitude class.  The widths are powers of two, at most 2^14, which leaves each number a share.
CLASS_START = np.array([0, *(1 << k for k in range(16)), 3 << 14], np.int64)
CLASS_BITS = np.array([0, *range(15), 14, 14], np.int64)
MAX_ID = 65535
_N = len(CLASS_START)
_CLASS_OF = (np.searchsorted(CLASS_START, np.arange(MAX_ID + 1), side="right") - 1).astype(np.int64)
#: Cumulative shares, in 1/2^14, that a class's occurrence pulls towards; each class keeps at least 1/256.
_PULL = np.array([[(1 << 14) - 96 * (_N - j) if j > c else 96 * j for j in range(1, _N)] for c in range(_N)], np.int16)
_SLOTS = 2048
_TOTAL_BITS = 30
_TOTAL = 1 << _TOTAL_BITS
_SURE, _NEVER = 61440, 16
_TOP = 32  # the range stays between 2^32 and 2^48; digits of 16 bits leave above


class _Mixture:
    """Predictions and confidences of every block, updated with each id."""

    def __init__(self, blocks: int):
        self.lane = np.arange(blocks)
        self.base = self.lane * _SLOTS
        self.after_two, self.after_one = (np.zeros(blocks * _SLOTS, np.int32) for _ in range(2))
        self.trust_two, self.trust_one = (np.full(4 * blocks, 4096, np.int32) for _ in range(2))
        self.shares = np.tile((np.arange(1, _N) * ((1 << 14) // _N)).astype(np.int16), (blocks, 1))
        self.one = np.zeros(blocks, np.int64)
        self.two = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids of order 2 and 1, and where their parts of the total end; the rest is order 0's."""
        n = len(self.lane)
        self.at_one = self.base + ((self.one * 40503 >> 4) & (_SLOTS - 1))
        self.at_two = self.base + (((self.one * 40503) ^ (self.two * 30011)) >> 3 & (_SLOTS - 1))
        self.slot_two, self.slot_one = self.after_two[self.at_two], self.after_one[self.at_one]
        self.seen_two, self.seen_one = (self.slot_two >> 16) * n + self.lane, (self.slot_one >> 16) * n + self.lane
        self.weight_two, self.weight_one = self.trust_two[self.seen_two], self.trust_one[self.seen_one]
        end_two = self.weight_two.astype(np.int64) << (_TOTAL_BITS - 16)
        end_one = end_two + ((_TOTAL - end_two) >> 16) * self.weight_one
        return self.slot_two & 0xFFFF, self.slot_one & 0xFFFF, end_two, end_one

    def learn(self, ids: np.ndarray, classes: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray) -> None:
        self.trust_two[self.seen_two] = self.weight_two + ((np.where(hit_two, _SURE, _NEVER) - self.weight_two) >> 4)
        self.trust_one[self.seen_one] = self.weight_one + ((np.where(hit_one, _SURE, _NEVER) - self.weight_one) >> 4)
        fresh = (ids | 1 << 16).astype(np.int32)
        for table, at, slot, hit in ((self.after_two, self.at_two, self.slot_two, hit_two), (self.after_one, self.at_one, self.slot_one, hit_one)):
            table[at] = np.where(hit, np.where(slot < 3 << 16, slot + (1 << 16), slot), fresh)
        self.shares += (_PULL[classes] - self.shares) >> 5
        self.two, self.one = self.one, ids


def _class_edges(shares: np.ndarray, lane: np.ndarray, classes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each class within order 0's part, and the width of one id of it."""
    low = np.where(classes > 0, shares[lane, np.maximum(classes - 1, 0)], 0).astype(np.int64) * room >> 14
    high = np.where(classes < _N - 1, shares[lane, np.minimum(classes, _N - 2)], 1 << 14).astype(np.int64) * room >> 14
    return low, (high - low) >> CLASS_BITS[classes]


def _encode(table: np.ndarray) -> list[bytes]:
    """``table`` has a row a step and a column a block."""
    steps, n = table.shape
    model, lane = _Mixture(n), np.arange(n)
    low, span = np.zeros(n, np.int64), np.full(n, 1 << 48, np.int64)
    digits, used = np.zeros((2 * steps + 3, n), np.int32), np.zeros(n, np.int64)
    for row in table:
        ids = row.astype(np.int64)
        two, one, end_two, end_one = model.predict()
        classes = _CLASS_OF[ids]
        hit_two, hit_one = ids == two, ids == one
        start, width = _class_edges(model.shares, lane, classes, _TOTAL - end_one)
        start += end_one + (ids - CLASS_START[classes]) * width
        start, width = np.where(hit_one, end_two, start), np.where(hit_one, end_one - end_two, width)
        start, width = np.where(hit_two, 0, start), np.where(hit_two, end_two, width)
        unit = span >> _TOTAL_BITS
        low += start * unit
        span = width * unit
        for _ in range(2):
            out = np.flatnonzero(span < 1 << _TOP)
            if not len(out):
                break
            digits[used[out], out] = low[out] >> 32
            used[out] += 1
            low[out] = (low[out] & 0xFFFFFFFF) << 16
            span[out] <<= 16
        model.learn(ids, classes, hit_two, hit_one)
    for shift in (32, 16, 0):
        digits[used, lane] = low >> shift if shift == 32 else (low >> shift) & 0xFFFF
        used += 1
    for k in range(int(used.max(initial=1)) - 1, 0, -1):  # a digit above 16 bits carries into the one before
        digits[k - 1] += digits[k] >> 16
        digits[k] &= 0xFFFF
    digits = digits.astype("<u2").T
    return [digits[i, :used[i]].tobytes() for i in range(n)]


def _decode(blocks: list[bytes], steps: int) -> np.ndarray:
    n = len(blocks)
    longest = max(map(len, blocks), default=0) // 2 + 2
    digits = np.zeros((n, longest), np.uint16)
    for i, b in enumerate(blocks):
        digits[i, :len(b) // 2] = np.frombuffer(b, "<u2")
    digits = digits.T.copy()
    model, lane = _Mixture(n), np.arange(n)
    top = digits[:3].astype(np.int64)
    code, used, span = (top[0] << 32) | (top[1] << 16) | top[2], np.full(n, 3), np.full(n, 1 << 48, np.int64)
    table = np.empty((steps, n), np.uint16)
    for t in range(steps):
        two, one, end_two, end_one = model.predict()
        unit = span >> _TOTAL_BITS
        value = np.minimum(code // unit, _TOTAL - 1)
        hit_two, hit_one = value < end_two, value < end_one
        room = _TOTAL - end_one
        rest = np.maximum(value - end_one, 0)
        classes = (model.shares <= (((rest + 1 << 14) - 1) // room)[:, None]).sum(1)
        start, width = _class_edges(model.shares, lane, classes, room)
        within = np.minimum((rest - start) // width, (1 << CLASS_BITS[classes]) - 1)
        ids = np.where(hit_two, two, np.where(hit_one, one, CLASS_START[classes] + within))
        start = np.where(hit_two, 0, np.where(hit_one, end_two, end_one + start + within * width))
        width = np.where(hit_two, end_two, np.where(hit_one, end_one - end_two, width))
        code -= start * unit
        span = width * unit
        for _ in range(2):
            more = np.flatnonzero(span < 1 << _TOP)
            if not len(more):
                break
            code[more] = (code[more] << 16) | digits[np.minimum(used[more], longest - 1), more]
            used[more] += 1
            span[more] <<= 16
        # The encoder knows an id that both predict as order 2's, and so does the model here.
        model.learn(ids, _CLASS_OF[ids], ids == two, ids == one)
        table[t] = ids
    return table


def _checksums(ids: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[k:k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)]


def encode_ids(ids: np.ndarray, together: int = 2048) -> tuple[np.ndarray, list[bytes], list[int]]:
    """The distinct ids by frequency, the coded blocks and a checksum of the ids in each.

    ``together`` blocks are in memory at once, with two bytes for each id.
    """
    ids = np.asarray(ids)
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    ids = ids.astype(np.uint16)
    counts = np.bincount(ids, minlength=MAX_ID + 1)
    frequent = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    number = np.zeros(MAX_ID + 1, np.uint16)
    number[frequent] = np.arange(len(frequent))
    blocks: list[bytes] = []
    for at in range(0, len(ids), BLOCK * together):
        part = number[ids[at:at + BLOCK * together]]
        steps = min(BLOCK, len(part))
        table = np.zeros(-(-len(part) // BLOCK) * steps, np.uint16)
        table[:len(part)] = part
        blocks += _encode(np.ascontiguousarray(table.reshape(-1, steps).T))
    return frequent, blocks, _checksums(ids)


def decode_ids(frequent: np.ndarray, blocks: list[bytes], sums: list[int], n_ids: int, together: int = 2048) -> np.ndarray:
    """The ids of consecutive blocks; a block that doesn't match its checksum raises ``ValueError``."""
    parts = []
    for at in range(0, len(blocks), together):
        steps = min(BLOCK, n_ids - at * BLOCK)
        parts.append(_decode(blocks[at:at + together], steps).T.reshape(-1))
    numbers = np.concatenate([np.zeros(0, np.uint16), *parts])[:n_ids]
    # A damaged block may hold numbers without an id; its checksum shows it.
    ids = np.asarray(frequent, "<u4").take(numbers, mode="clip") if n_ids else numbers.astype("<u4")
    for k, (found, expected) in enumerate(zip(_checksums(ids), sums, strict=True)):
        if found != expected:
            raise ValueError(f"block {k} is damaged")
    return ids
