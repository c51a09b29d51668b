"""Word shingle sets and exact Jaccard similarity comparison."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.batches import slice_by_bytes
from tickloom.llm.hashing import run_start_mask, ngram_hashes, mix64
from tickloom.llm.units import Words

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """One sorted array of distinct 64-bit shingle hashes for each text."""

    members: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "ShingleSets":
        """Build ``length``-word shingles with A-Z lowercased. A shorter text has one shingle, or none without words."""
        members = []
        for row_slice in slice_by_bytes(texts):
            words = Words.of(
                pa.array(
                    [text.lower() for text in texts[row_slice].to_pylist()], pa.binary()
                )
            )
            hashes = mix64(ngram_hashes(words.values, length))
            for start, n_words in zip(words.firsts.tolist(), words.counts.tolist()):
                if n_words >= length:
                    shingles = np.sort(hashes[start : start + n_words - length + 1])
                    members.append(shingles[run_start_mask(shingles)])
                else:
                    short_text_shingles = (
                        [
                            xxhash.xxh3_64_intdigest(
                                words.values[start : start + n_words]
                            )
                        ]
                        if n_words
                        else []
                    )
                    members.append(np.array(short_text_shingles, np.uint64))
        return cls(members)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.fromiter(map(len, self.members), np.int64, len(self.members))

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at ``indices``."""
        return ShingleSets([self.members[i] for i in indices.tolist()])

    def similar_to_centre(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return similar pairs involving the set that overlaps most with the others. Cost is linear in total size."""
        sizes = self.sizes
        set_indices, shingle_ids = self._shared()
        total_overlap = np.bincount(
            set_indices, np.bincount(shingle_ids)[shingle_ids], len(sizes)
        )
        centre = np.argmax(total_overlap / (sizes + sizes.mean()))
        in_centre = np.isin(
            shingle_ids, shingle_ids[set_indices == centre], kind="table"
        )
        overlap = np.bincount(set_indices[in_centre], minlength=len(sizes))
        matches = np.flatnonzero(
            _meets_jaccard_threshold(overlap, sizes + sizes[centre], threshold)
        )
        return np.full(len(matches), centre), matches

    def similar_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs of non-empty sets whose Jaccard similarity is at least ``threshold``."""
        sizes = self.sizes
        set_indices, shingle_ids = self._shared()
        overlap = np.zeros((len(sizes), len(sizes)), np.int64)
        block_width = max(_MATRIX_CELLS // len(sizes), 1)
        for start in range(0, shingle_ids.max(initial=-1) + 1, block_width):
            low, high = np.searchsorted(shingle_ids, [start, start + block_width])
            incidence = np.zeros(
                (len(sizes), shingle_ids[high - 1] - start + 1), np.float32
            )
            incidence[set_indices[low:high], shingle_ids[low:high] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        return np.nonzero(
            np.triu(
                _meets_jaccard_threshold(overlap, sizes[:, None] + sizes, threshold), 1
            )
        )

    def _shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and shingle id of each occurrence of a shingle found in multiple sets, sorted by id."""
        shingles = np.concatenate(self.members)
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        return (
            np.repeat(np.arange(len(self.members)), self.sizes)[order[is_shared]],
            is_run_start[is_shared].cumsum() - 1,
        )


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= threshold.numerator * size_sums
    )
