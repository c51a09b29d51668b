"""Test shard balance, slot assignment and output files."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.sharding import assign_shards, write_shards


def assert_valid_shard_layout(rows, actual, num_shards, tolerance):
    assert [row["size"] for row in actual] == [
        len((row["text"] or "").encode()) + 8 for row in rows
    ]
    row_counts = Counter(row["shard"] for row in actual)
    shard_sizes = Counter()
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in actual) == expected_slots
    for row in actual:
        shard_sizes[row["shard"]] += row["size"]
    mean_size = shard_sizes.total() / num_shards
    max_doc_size = max((row["size"] for row in actual), default=0)
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance * mean_size + max_doc_size
        for shard in range(num_shards)
    )


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark, folder):
    texts = [
        corpus.random_text(10 + i % 90, i)
        for i in range(1500)
        for _ in range(1 + 2 * (i % 5 == 0))
    ]
    hot_text = corpus.random_text(50, "hot")
    rows = corpus.with_edge_case_rows(
        corpus.make_document_rows([*texts, *[hot_text] * 1200])
    )
    sharded_df = assign_shards(corpus.make_documents_df(spark, rows), 12)
    actual = corpus.collect_in_row_order(sharded_df)
    assert_valid_shard_layout(rows, actual, 12, 0.04)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in actual}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        hot_text
    ]
    repartitioned = corpus.collect_in_row_order(
        assign_shards(corpus.make_documents_df(spark, rows, 7), 12)
    )
    assert [row["shard"] for row in repartitioned] == [row["shard"] for row in actual]

    write_shards(sharded_df.select("doc_id", "text", "shard", "slot"), folder)
    slots = pq.read_table(f"{folder}/shard=3")["slot"].to_pylist()
    assert slots == list(range(sum(row["shard"] == 3 for row in actual)))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [{"text": None}],
        [{"doc_id": 1, "text": "same"}] * 2,
        corpus.make_document_rows([corpus.random_text(100_000, 0), "a", "b"]),
    ],
    ids=["none", "all null", "equal rows", "one very long"],
)
def test_handles_fewer_documents_than_shards(spark, rows):
    assert_valid_shard_layout(
        rows,
        corpus.collect_in_row_order(
            assign_shards(corpus.make_documents_df(spark, rows), 4)
        ),
        4,
        1,
    )


def test_report_is_balanced_and_uses_no_python_udfs(spark, sample):
    layout_df = queries.shard_layout(spark, sample)
    rows = corpus.read_sorted_rows(sample, "documents")
    actual = corpus.collect_sorted_by_id(layout_df)
    assert_valid_shard_layout(rows, actual, queries.SHARDS, 0)
    assert [row["text_crc32"] for row in actual] == [
        zlib.crc32(row["text"].encode()) for row in rows
    ]
    assert not re.search(
        "Python|Arrow|Pandas", layout_df._jdf.queryExecution().executedPlan().toString()
    )
