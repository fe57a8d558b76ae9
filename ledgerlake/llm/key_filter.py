"""A fixed-size filter of 64-bit keys, built by Spark and used inside tasks.

Operators that look for what texts have in common make one key for each of very
many small parts of the texts, while only the keys found in several texts matter.
The filter lets a second pass over the texts emit just those.  It has one bit for
each value of a key's last bits, so it may let a few others through, which later
exact steps drop; it never holds back a wanted key.  Its size is fixed whatever
the number of keys, which bounds what is broadcast.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
_PART = 15  # Spark's bitmap functions work on pieces of 2^15 bits


class KeyFilter:
    """A bitmap, packed for the way to the executors; mostly empty ones take little room there."""

    def __init__(self, table: np.ndarray):
        self.packed, self.table = zlib.compress(table.tobytes(), 1), None

    def __getstate__(self) -> bytes:
        return self.packed

    def __setstate__(self, packed: bytes) -> None:
        self.packed, self.table = packed, None

    def bitmap(self) -> np.ndarray:
        """Unpacked at the first use in each process."""
        if self.table is None:
            self.table = np.frombuffer(zlib.decompress(self.packed), np.uint8)
        return self.table


def build_filter(keys: DataFrame, key: str = "key", bits: int = BITS) -> Broadcast:
    """The filter of all values in column ``key``; at most ``2^bits / 8`` bytes pass through the driver."""
    low = F.col(key).bitwiseAND((1 << bits) - 1)
    pieces = keys.groupBy(F.shiftright(low, _PART).alias("piece")).agg(F.bitmap_construct_agg(low.bitwiseAND((1 << _PART) - 1)).alias("bitmap"))
    table = np.zeros((1 << bits - _PART, 1 << _PART - 3), np.uint8)
    for row in pieces.collect():
        table[row.piece] = np.frombuffer(row.bitmap, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(KeyFilter(table))


def passes(known: KeyFilter, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (64-bit, any sign) may be in the filter."""
    table = known.bitmap()
    low = keys.view(np.uint64) & np.uint64(8 * len(table) - 1)
    return (table[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def shared_keys(rows: DataFrame) -> DataFrame:
    """The keys that occur with two different owners, from ``(key, low, high)``: an owner, or the least and greatest of some."""
    found = rows.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return found.where(F.col("low") < F.col("high")).select("key")


#: Bits of a packed key that tell its owners apart; the others are the key's upper bits.
OWNER_BITS = np.uint64(28)


def pack_keys(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys with their owners' hashes in one 64-bit value each, and at most two owners of a key.

    Keys that agree in their upper bits count as one, which may let a few more through the filter.
    """
    packed = np.sort(keys >> OWNER_BITS << OWNER_BITS | owners >> np.uint64(64) - OWNER_BITS)
    own = packed >> OWNER_BITS
    border = np.ones(len(packed) + 1, bool)
    border[1:-1] = own[1:] != own[:-1]
    return np.unique(packed[border[1:] | border[:-1]])


def shared_packed_keys(rows: DataFrame) -> DataFrame:
    """The upper bits of keys that occur with two different owners, from ``packed`` values; only these are shuffled."""
    key = F.shiftrightunsigned("packed", int(OWNER_BITS))
    found = rows.repartition(key).groupBy(key.alias("key")).agg(F.min("packed").alias("low"), F.max("packed").alias("high"))
    return found.where(F.col("low") != F.col("high")).select("key")
