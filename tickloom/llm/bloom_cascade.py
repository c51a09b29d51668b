"""Bloom filter cascade (Larisch et al., 2017) for exact membership tests over a known universe of keys.

Level 0 holds the member keys. Level 1 holds the false positives of level 0 (non-members), level 2 holds the false
positives of level 1 (members), and so on until a level has no false positives. A key is a member if it passes an odd
number of consecutive levels, starting at level 0.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col

from tickloom.llm.hashing import GOLDEN_GAMMA, mix64
from tickloom.llm.scratch import scratch

# Each level costs a few Spark jobs, so use fewer, sparser levels than a size-optimal cascade would.
_FALSE_POSITIVE_RATE = 1 / 32


class CascadeTooLarge(ValueError):
    """Raised when the cascade would exceed the broadcast size limit."""


def _bit_positions(
    keys: list[bytes], level: int, num_bits: int, num_probes: int
) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions for each probe. Hashes are seeded by level so no two keys collide at every level."""
    state = np.fromiter(
        (xxhash.xxh3_64_intdigest(key, level) for key in keys), np.uint64, len(keys)
    )
    for _ in range(num_probes):
        state += GOLDEN_GAMMA
        yield (mix64(state.copy()) % np.uint64(num_bits)).astype(np.int64)


@dataclass(frozen=True)
class _Level:
    number: int
    bits: int
    probes: int
    words: Broadcast

    @classmethod
    def of(
        cls, keys: DataFrame, level: int, num_bits: int, num_probes: int
    ) -> "_Level":
        """Build and broadcast one Bloom filter, merging the bits set by each task with a bitwise OR per word."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for positions in _bit_positions(
                    batch["key"].to_pylist(), level, num_bits, num_probes
                ):
                    yield pa.record_batch(
                        {"word": positions >> 6, "bits": 1 << (positions & 63)}
                    )

        merged = (
            keys.mapInArrow(set_bits, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64 + 1, np.int64)
        words[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(
            level, num_bits, num_probes, keys.sparkSession.sparkContext.broadcast(words)
        )

    def passes(self, keys: list[bytes]) -> np.ndarray:
        passed = np.ones(len(keys), bool)
        for positions in _bit_positions(keys, self.number, self.bits, self.probes):
            passed &= self.words.value[positions >> 6] >> (positions & 63) & 1 == 1
        return passed

    def passing(self, keys: DataFrame) -> DataFrame:
        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(self.passes(batch["key"].to_pylist())) for batch in batches
            )

        return keys.mapInArrow(filter_batches, keys.schema)


@dataclass(frozen=True)
class BloomCascade:
    """Tests set membership without a join. Results are exact for keys in the universe it was built over."""

    levels: Sequence[_Level]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_bytes: int = 64 << 20,
    ) -> "BloomCascade":
        """Build a cascade for ``members`` over ``universe``. Each has one column of non-null keys, duplicates allowed.

        ``universe_size`` only sizes the first level and may be a rough upper bound. The cascade takes a few bytes per
        member and grows logarithmically with the universe. ``CascadeTooLarge`` is raised before broadcasting a level
        that would take the total size above ``max_bytes``.
        """
        members, universe = (
            keys.toDF("key").select(col("key").cast("binary"))
            for keys in (members, universe)
        )
        levels: list[_Level] = []
        with scratch(members) as save:
            included_keys, excluded_keys = save(members.distinct()), universe
            while num_keys := included_keys.count():
                false_positive_rate = (
                    _FALSE_POSITIVE_RATE
                    if levels
                    else min(num_keys / max(universe_size, 1), 0.5)
                )
                num_probes = math.ceil(-math.log2(false_positive_rate))
                num_bits = math.ceil(num_keys * num_probes / math.log(2))
                if num_bits + sum(level.bits for level in levels) > 8 * max_bytes:
                    raise CascadeTooLarge(
                        f"The cascade needs more than {max_bytes} bytes"
                    )
                levels.append(
                    _Level.of(included_keys, len(levels), num_bits, num_probes)
                )
                false_positives = levels[-1].passing(excluded_keys)
                if excluded_keys is universe:
                    false_positives = false_positives.distinct().join(
                        included_keys, "key", "left_anti"
                    )
                included_keys, excluded_keys = save(false_positives), included_keys
        return cls(levels)

    def contains_each(self, keys: Column) -> Column:
        """Return a membership flag for each key in an array. The array and its elements must be non-null."""

        @arrow_udf("array<boolean>")
        def contains(key_lists: pa.Array) -> pa.Array:
            keys = key_lists.flatten()
            is_member = np.zeros(len(keys), bool)
            candidate_indices = np.arange(len(keys))
            for level in self.levels:
                candidate_indices = candidate_indices[
                    level.passes(keys.take(candidate_indices).to_pylist())
                ]
                is_member[candidate_indices] = level.number % 2 == 0
            offsets = key_lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(offsets - offsets[0], is_member)

        return contains(keys.cast("array<binary>"))
