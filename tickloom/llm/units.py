"""Flattened byte and word representations of a batch of texts, with the start offset of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tickloom.llm.batches import flatten, substrings
from tickloom.llm.hashing import GOLDEN_GAMMA, mix64, concat_ranges

WORD = r"[^\x20\x09-\x0D]+"

_SHORT_WORD_BYTES = 32


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def pack_uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Units:
    """A flattened batch of texts in which each unit is a byte."""

    data: np.ndarray
    values: np.ndarray
    """One integer per unit; equal units have equal values."""
    firsts: np.ndarray
    """The offset of each text's first unit, followed by the total unit count."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Units":
        """Split non-null binary ``texts`` into bytes."""
        data, offsets = flatten(texts)
        return cls(data, data, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.firsts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``length``-unit window that fits within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.firsts[:-1], counts
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of the given non-empty unit ranges."""
        return substrings(self.data, starts, stops)


@dataclass(frozen=True)
class Words(Units):
    """A flattened batch of texts in which each unit is a word, represented by its 64-bit hash."""

    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null binary ``texts`` on ASCII whitespace."""
        data, offsets = flatten(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_mid_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        return cls(
            data,
            _hash_words(data, starts, stops),
            np.searchsorted(starts, offsets),
            starts,
            stops,
        )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of the given non-empty word ranges, including the whitespace between words."""
        return substrings(self.data, self.starts[starts], self.stops[stops - 1])


def _hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash words in vectorized eight-byte steps, falling back to per-word hashing for the few very long ones."""
    chunks = pack_uint64_windows(data, "<")
    lengths = stops - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        hashes[pending] = mix64(
            hashes[pending] ^ (chunks[starts[pending] + offset] << excess_bits)
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes
