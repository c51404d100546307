"""Blocked Bloom filters, built by Spark and held in every task.

A filter answers "may this key be known?" without a shuffle. Each key sets four bits of
one 64-bit word. A filter grows with its keys up to a fixed size; beyond that only its
false positives grow, which callers remove by an exact join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

KEYS_PER_WORD = 4
MOST_WORDS = 1 << 21  # 16 MB for all shards together
_SHIFTS = (40, 46, 52, 58)


@dataclass
class ShardedFilter:
    """One filter per shard, laid end to end in `words`."""

    words: np.ndarray
    offsets: dict[int, int]
    sizes: dict[int, int]

    def may_hold(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Which of the unsigned 64-bit keys may belong to the shard; none that does is missed."""
        size = self.sizes.get(shard)
        if size is None:
            return np.zeros(len(keys), bool)
        word = self.words[(keys & np.uint64(size - 1)).astype(np.int64) + self.offsets[shard]]
        mask = np.zeros(len(keys), np.uint64)
        for shift in _SHIFTS:
            mask |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
        return word & mask == mask


def build_filters(keys: DataFrame) -> ShardedFilter:
    """The filters of all keys: columns shard (few distinct numbers) and key (well mixed 64-bit numbers).

    Only the words of the filters reach the driver, at most MOST_WORDS of them.
    """
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    sizes = {s: 1 << max(0, (n // KEYS_PER_WORD).bit_length()) for s, n in sorted(counts.items())}
    while sum(sizes.values()) > MOST_WORDS:
        sizes = {s: max(1, n // 2) for s, n in sizes.items()}
    offsets = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    words = np.zeros(max(1, sum(sizes.values())), np.uint64)
    if sizes:
        place, last = (
            F.create_map(*(F.lit(x).cast("long") for s in sizes for x in (s, of(s))))
            for of in (offsets.get, lambda s: sizes[s] - 1)
        )
        shard = F.col("shard").cast("long")
        bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {s}) & 63 as int))" for s in _SHIFTS)
        built = keys.select(
            (place[shard] + F.col("key").bitwiseAND(last[shard])).alias("word"), F.expr(bits).alias("bits")
        ).groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        words[built["word"].to_numpy()] = built["bits"].to_numpy().view(np.uint64)
    return ShardedFilter(words, offsets, sizes)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread over their whole range, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
