"""Test the corpus pipeline stages, chaining each on the previous one's output."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tickloom.llm.scratch import materialize_result, scratch
from tickloom.session import CHECKPOINT_DIR


def write_tables(data_dir, rows, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(rows, corpus.SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [corpus.random_text(80, i) for i in range(300)]
    passage = corpus.random_text(60, "passage")
    # Simulate low-quality text by appending symbols to words.
    low_quality = [
        corpus.random_text(80, -i).replace(" ", "$$$ ") for i in range(1, 11)
    ]
    duplicates = [clean[0], corpus.replace_random_words(clean[1], 1, 0)]
    overlapping = [
        f"{corpus.random_text(80, seed)} {passage}" for seed in ("first", "second")
    ]
    rows = [
        {**row, "source": f"s{row['doc_id'] % 3}"}
        for row in corpus.make_document_rows(
            [*clean, *low_quality, *duplicates, *overlapping]
        )
    ]
    data_dir = write_tables(
        tmp_path, rows, [{"doc_id": n, "quality": int(n < 300)} for n in range(310)]
    )

    docs = corpus.make_documents_df(spark, corpus.with_edge_case_rows(rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_result(
            stage(spark, corpus.with_conflicting_columns(docs), data_dir)
        )
        results.append(corpus.collect_sorted_by_id(docs))
    filtered, near_deduped, span_deduped, mixed, encoded = results

    def count_ids(result):
        return Counter(row["doc_id"] for row in result)

    assert all(list(result[0]) == corpus.SCHEMA.names for result in results[:-1])
    assert set(range(314)) - set(count_ids(filtered)) == set(range(300, 310))
    assert count_ids(filtered) - count_ids(near_deduped) == Counter(
        [310, 311, -5, None]
    )
    assert count_ids(span_deduped) == count_ids(near_deduped) and all(
        row["n_chars"] == len(row["text"]) for row in span_deduped
    )
    assert {row["text"] for row in near_deduped} - {
        row["text"] for row in span_deduped
    } == set(overlapping)
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts["s0"] / source_counts["s2"] == pytest.approx(5, rel=0.05)
    assert count_ids(encoded) == count_ids(mixed)
    assert all(
        row["decodes_to_text"] and 0 < 4 * row["n_tokens"] == len(row["packed_ids"])
        for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []


def test_intermediate_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    df = spark.range(5)
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch(df) as checkpoint:
        assert all(str(checkpoint_dir) in path for path in checkpoint(df).inputFiles())
    assert set(checkpoint_dir.iterdir()) == initial_paths
