"""Test BPE encoding against tiktoken, and round-trip decoding."""

import hashlib
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    default_rank_file,
    read_ranks,
    split_at_safe_boundaries,
)

FRAGMENTS = [
    "a",
    "é",
    "語",
    "。",
    "'",
    "'s",
    "ll",
    "7",
    ".",
    "🙂",
    " ",
    " " * 9,
    "\n",
    "\N{NO-BREAK SPACE}",
    "\x85",
]


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(default_rank_file())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.integers(1, 6)
)
def test_chunking_preserves_split_pattern_matches(text, chunk_size):
    chunks = split_at_safe_boundaries(text, chunk_size)
    matches = [
        m
        for chunk, is_match in chunks
        for m in ([chunk] if is_match else regex.findall(SPLIT_PATTERN, chunk))
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_token_ids_match_tiktoken_and_round_trip(spark, library):
    texts = [
        "<|endoftext|> it's\x1c fine",
        f"a{' ' * 500}b\n\n",
        "\n" * 301,
        corpus.random_text(60_000, 0),
        "語。" * 999,
    ]
    rows = corpus.with_edge_case_rows(corpus.make_document_rows(texts))
    tokenizer = Tokenizer(spark, piece_chars=50)
    encoded_df = corpus.make_documents_df(spark, rows).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = corpus.collect_in_row_order(
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    )
    assert [row["ids"] for row in actual] == [
        library.encode_ordinary(row["text"] or "") for row in rows
    ]
    assert [row["decoded"] for row in actual] == [
        (row["text"] or "").encode() for row in rows
    ]


def test_encodes_whitespace_run_exceeding_regex_limit(spark):
    text = f"before{' ' * 1_200_000}after"
    result = (
        corpus.make_documents_df(spark, corpus.make_document_rows([text]))
        .select(Tokenizer(spark).round_trip("text"))
        .first()[0]
    )
    assert result.decoded == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, library):
    id_lists = [[library.encode_single_token(b"\xe8")], [], None, [None], [-1], [10**6]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [row[0] for row in df.select(Tokenizer(spark).decode("ids")).collect()] == [
        b"\xe8",
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        corpus.make_documents_df(spark, [])
        .select(Tokenizer(spark).round_trip("text"))
        .collect()
        == []
    )


def test_report_matches_tiktoken(spark, sample, library):
    report = corpus.collect_sorted_by_id(queries.token_digests(spark, sample))
    for row, actual in zip(
        corpus.read_sorted_rows(sample, "documents"), report, strict=True
    ):
        ids = library.encode_ordinary(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        ]
        assert list(actual.values()) == [row["doc_id"], len(ids), *digests]
