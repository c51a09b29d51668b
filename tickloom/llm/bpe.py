"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.llm.batches import make_text_udf, utf8_bytes

# Pre-tokenization pattern: each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Unicode White_Space characters, equivalent to \s in SPLIT_PATTERN.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Digits and Latin, kana and Han letters whose categories are stable across Unicode versions, plus common punctuation.
_LETTER_OR_DIGIT = "0-9A-Za-z\u3041-\u3093\u30a1-\u30f6\u4e00-\u9fa5"
_PUNCTUATION = r"!-/:-@\[-`{-~\u3001\u3002\uff0c"

# Safe split points: no SPLIT_PATTERN match crosses them or looks ahead past them.
_SAFE_BOUNDARY = re.compile(
    f"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[{_LETTER_OR_DIGIT}])(?=[{_PUNCTUATION}])"
)
_SPACES = re.compile(f"[{_SPACE}]*")


def default_rank_file() -> Path:
    """Return the path of the multilingual rank file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[tuple[str, bool]]:
    """Split ``text`` between pattern matches, at the first safe boundary after every ``piece_chars`` characters.

    Yields ``(piece, is_whitespace_run)``. The flag marks a single whitespace match too long for the regex engine.
    """
    start = 0
    while len(text) - start > piece_chars:
        target_stop = start + piece_chars
        run_stop = _SPACES.match(text, target_stop).end()
        if run_stop - target_stop > piece_chars:
            run_start = target_stop - _SPACES.match(text[start:target_stop][::-1]).end()
            # The last space before non-whitespace text belongs to the next match.
            stop = run_stop if run_stop == len(text) else run_stop - 1
            yield text[start:run_start], False
            yield text[run_start:stop], True
        else:
            boundary = _SAFE_BOUNDARY.search(text, target_stop)
            stop = boundary.start() if boundary else len(text)
            yield text[start:stop], False
        start = stop
    yield text[start:], False


class Tokenizer:
    """BPE column functions for one vocabulary. The rank file is read on the driver and broadcast to the executors.

    There are no special tokens: text that looks like one is encoded as ordinary text. Long texts are encoded in pieces
    of about ``piece_chars`` characters, with the same result as encoding them whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | Path | None = None,
        *,
        piece_chars: int = 1 << 16,
    ):
        ranks = read_ranks(rank_file or default_rank_file())

        def broadcast_encoding(pattern: str):
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            return spark.sparkContext.broadcast(encoding)

        self._splitting = broadcast_encoding(SPLIT_PATTERN)
        self._unsplit = broadcast_encoding("(?s).+")
        self._piece_chars = piece_chars

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array; invalid UTF-8 is replaced with U+FFFD."""

        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._ids(text).astype(np.int32) for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )

        return make_text_udf(encode, "array<int>")(utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may contain partial characters. Returns null for null or unknown ids."""

        def to_bytes(tokens: list[int] | None) -> bytes | None:
            if tokens is None or None in tokens:
                return None
            try:
                return self._splitting.value.decode_bytes(tokens)
            except (KeyError, OverflowError):
                return None

        @arrow_udf("binary")
        def decode(token_lists: pa.Array) -> pa.Array:
            return pa.array(
                [to_bytes(tokens.as_py()) for tokens in token_lists], pa.binary()
            )

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode text and decode it again in one pass.

        Returns a struct of ``packed_ids`` (little-endian uint32 token ids, the format that trainers memory-map) and
        the ``decoded`` bytes.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = [self._ids(text) for text in texts.to_pylist()]
            packed = pa.array(
                [tokens.astype("<u4").tobytes() for tokens in ids], pa.binary()
            )
            decoded = pa.array(
                [self._splitting.value.decode_bytes(tokens.tolist()) for tokens in ids],
                pa.binary(),
            )
            return pa.StructArray.from_arrays(
                [packed, decoded], ["packed_ids", "decoded"]
            )

        return make_text_udf(encode_and_decode, "packed_ids binary, decoded binary")(
            utf8_bytes(text)
        )

    def _ids(self, text: bytes) -> np.ndarray:
        ids = [np.empty(0, np.uint32)]
        for piece, is_whitespace_run in split_at_safe_boundaries(
            text.decode(errors="replace"), self._piece_chars
        ):
            if piece:
                encoding = (
                    self._unsplit if is_whitespace_run else self._splitting
                ).value
                ids.append(np.array(encoding.encode_ordinary(piece), np.uint32))
        return np.concatenate(ids)
