"""Hashing and grouping of NumPy arrays. Hashes are platform-independent unsigned 64-bit integers."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to ``values`` in place and return them."""
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` values by repeatedly doubling the window width."""
    hashes = values.astype(np.uint64) * _MIX_MULTIPLIER_1
    width = 1
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        combined ^= combined >> 32
        combined *= _MIX_MULTIPLIER_2
        hashes, width = combined, width + step
    return hashes


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (counts.cumsum() - counts), counts
    )


def find_consecutive_runs(
    group_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group id, start and exclusive end of each run of consecutive positions within a group."""
    starts = np.flatnonzero(
        run_start_mask(group_ids)
        | run_start_mask(positions - np.arange(len(positions)))
    )
    return (
        group_ids[starts],
        positions[starts],
        positions[starts] + np.diff(starts, append=len(positions)),
    )
