"""Text metrics used by the quality filtering rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.batches import make_text_udf, utf8_bytes
from tickloom.llm.frames import derive
from tickloom.llm.hashing import GOLDEN_GAMMA, ngram_hashes
from tickloom.llm.units import Words

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 8


def measure(docs: DataFrame) -> DataFrame:
    """Add metric columns computed over each document's full text. All are 0 for null or empty text.

    * ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and of code points in them.
    * ``n_symbols``: the number of characters in the set ``#*$%&|<>``.
    * ``n_lines`` and ``n_dup_lines``: the number of non-blank lines, and how many of them duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by eight-word windows that repeat within the text, including the
      first occurrence.
    """
    metrics = make_text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS)
    )(utf8_bytes("text"))
    return derive(
        docs, metrics, lambda result: {name: result[name] for name in TEXT_METRICS}
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    counts = np.array(
        [_count_bytes_and_lines(text) for text in texts.to_pylist()], np.int64
    )
    return pa.StructArray.from_arrays(
        [words.counts, *counts.T, _count_repeated_words(words)], TEXT_METRICS
    )


def _count_bytes_and_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    word_chars = len(text.translate(None, _SPACES + _CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    rows, starts = words.windows(_REPEAT_WINDOW)
    keys = (
        ngram_hashes(words.values, _REPEAT_WINDOW)[starts]
        + rows.astype(np.uint64) * GOLDEN_GAMMA
    )
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)
    # Count only words not covered by the previous repeated window, so overlaps are not counted twice.
    new_word_counts = np.minimum(
        np.diff(starts[is_repeated], prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return np.bincount(rows[is_repeated], new_word_counts, len(words.counts)).astype(
        np.int64
    )
