"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import itertools

import numpy as np
import pyarrow as pa

from tickloom.llm.hashing import run_start_mask
from tickloom.llm.units import Units, pack_uint64_windows

_INITIAL_NGRAM_LENGTH = 8
_SUFFIXES_AT_ONCE = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by their leading q-gram, and each points to the last slot of its bucket. Suffixes in
    one bucket share their first ``offset`` bytes, so the bucket is refined by sorting on the pointers of the suffixes
    ``offset`` bytes ahead. Pointers are updated immediately, so later buckets sort by the refined values. Singleton
    buckets are final; the others are refined again at twice the offset.
    """
    size = len(data)
    ngrams = pack_uint64_windows(data, ">").astype(np.uint64)
    suffixes = np.argsort(ngrams)
    # Sentinel pointers make positions past the end sort first, in descending order of position.
    pointers = np.concatenate([np.empty(size, np.int64), -1 - np.arange(depth)])

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots of non-singleton buckets."""
        run_starts = np.flatnonzero(run_start_mask(keys))
        sizes = np.diff(run_starts, append=len(keys))
        pointers[suffixes[slots]] = np.repeat(slots[run_starts + sizes - 1], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def refine_buckets(slots: np.ndarray, offset: int) -> np.ndarray:
        members = suffixes[slots]
        keys = pointers[members] * (size + depth) + pointers[members + offset]
        order = np.argsort(keys, kind="stable")
        suffixes[slots] = members[order]
        return split_buckets(slots, keys[order])

    unsorted, offset = (
        split_buckets(np.arange(size), ngrams[suffixes]),
        _INITIAL_NGRAM_LENGTH,
    )
    while len(unsorted) and offset < depth:
        bucket_ends = np.searchsorted(
            unsorted, pointers[suffixes[unsorted[::_SUFFIXES_AT_ONCE]]], "right"
        )
        bounds = sorted({0, *bucket_ends[1:].tolist(), len(unsorted)})
        unsorted = np.concatenate(
            [
                refine_buckets(unsorted[low:high], offset)
                for low, high in itertools.pairwise(bounds)
            ]
        )
        offset *= 2
    return suffixes


def prefix_classes(texts: pa.Array, length: int) -> np.ndarray:
    """Assign an equivalence class ID to every ``length``-byte substring of each text.

    Equal substrings share an ID. They are adjacent in the suffix array, so each is compared only with its predecessor.
    """
    units = Units.of(texts)
    _, starts = units.windows(length)
    is_window_start = np.zeros(len(units.data), bool)
    is_window_start[starts] = True
    suffixes = build_suffix_array(units.data, length)
    suffixes = suffixes[is_window_start[suffixes]]

    chunks = pack_uint64_windows(units.data, ">").astype(np.uint64)
    match_indices = np.arange(1, len(suffixes))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for offset in range(0, length, 8):
        shifted = chunks[offset:]
        is_equal = (shifted[previous] ^ shifted[current]) >> 8 * max(
            offset + 8 - length, 0
        ) == 0
        if not is_equal.all():
            match_indices = match_indices[is_equal]
            previous = previous[is_equal]
            current = current[is_equal]

    is_class_start = np.ones(len(suffixes), np.int64)
    is_class_start[match_indices] = 0
    class_ids = np.empty(len(units.data), np.int64)
    class_ids[suffixes] = is_class_start.cumsum()
    return class_ids[starts]
