"""Exact deduplication of long repeated byte sequences in a corpus, using partitioned suffix arrays.

1. Bucket each suffix by a q-gram within its first ``min_bytes`` bytes. This step shuffles only bucket IDs, not text,
   and a bucket whose q-gram occurs at a single corpus position needs no sorting.
2. Shuffle the text of the remaining suffixes by bucket and split oversized buckets (see ``windows``).
3. In each task, sort the suffixes by bucket-pointer refinement and compare adjacent ones (see ``suffix_array``).

Hashes are used only for partitioning; matches are determined by comparing bytes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    struct,
    transform,
)

from tickloom.llm.batches import (
    arrow_schema,
    coalesce_batches,
    slice_by_bytes,
    utf8_bytes,
)
from tickloom.llm.frames import IDENTITY_KEY_TYPE, document_identity_key
from tickloom.llm.joins import salted_join
from tickloom.llm.scratch import Materializer, scratch
from tickloom.llm.suffix_array import prefix_classes
from tickloom.llm.units import Units
from tickloom.llm.windows import (
    DuplicateWindowFinder,
    apply_span_edit,
    outside,
    iter_segments,
    merge_spans,
    with_spans,
)

_SUFFIX_RUN_SCHEMA = (
    f"bucket long, doc {IDENTITY_KEY_TYPE}, start long, stop long, recurs boolean"
)


def find_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges covered by repeated substrings of at least ``min_bytes`` bytes.

    Also adds ``n_removed``, the total span length. Matches may overlap or occur within one document, but never cross
    document boundaries. All occurrences are marked, including the first and those in duplicate rows. Null, empty and
    short texts have no spans. Buckets with more than ``bucket_bytes`` of distinct text are split, which bounds task
    memory and does not affect the result.
    """
    finder = DuplicateWindowFinder(Units, min_bytes, prefix_classes, bucket_bytes)
    texts = docs.select(
        document_identity_key().alias("doc"), utf8_bytes("text").alias("text")
    )
    with scratch(docs) as materialize:
        with scratch(docs) as materialize_temp:
            candidate_runs = materialize(
                _find_shared_bucket_runs(
                    texts, min_bytes, finder.grams[0], materialize_temp
                )
            )

        def add_run_text(run: Column) -> Column:
            text = col("text").substr(
                run["start"] + 1, run["stop"] - run["start"] + min_bytes - 1
            )
            return run.withField("text", text)

        joined = texts.join(candidate_runs.hint("shuffle_hash"), "doc")
        spans = finder.repeated_spans(
            materialize(joined.select("doc", inline(transform("runs", add_run_text)))),
            materialize,
        )
    return with_spans(docs, spans)


def remaining_bytes() -> Column:
    """Return the bytes outside the spans added by :func:`find_repeated_bytes`. May split a multibyte character."""

    def remove_spans(texts: pa.Array, spans: list[list[int]]) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in map(outside, texts.to_pylist(), spans)],
            pa.binary(),
        )

    return coalesce(apply_span_edit(remove_spans, "binary"), utf8_bytes("text"))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Run :func:`find_repeated_bytes` and remove the resulting spans from ``text``.

    Characters partially covered by a span are dropped entirely, so the text remains valid UTF-8. Texts without spans,
    including nulls, are unchanged, and fully duplicated texts become empty.
    """

    def remove_spans(texts: pa.Array, spans: list[list[int]]) -> pa.Array:
        remaining = map(outside, texts.to_pylist(), spans)
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in remaining
            ],
            pa.string(),
        )

    docs_with_spans = find_repeated_bytes(docs, min_bytes, bucket_bytes=bucket_bytes)
    return docs_with_spans.withColumn(
        "text", coalesce(apply_span_edit(remove_spans, "string"), "text")
    )


def _find_shared_bucket_runs(
    texts: DataFrame, min_bytes: int, ngram_size: int, materialize: Materializer
) -> DataFrame:
    """Return, per ``doc``, the ``runs`` of suffixes whose bucket's q-gram occurs at more than one position."""
    schema = arrow_schema(_SUFFIX_RUN_SCHEMA)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            doc_keys = rows["doc"].cast(schema.field("doc").type)
            for segments in iter_segments(
                Units.of(rows["text"]), min_bytes, ngram_size
            ):
                columns = [
                    segments.buckets,
                    doc_keys.take(segments.rows),
                    segments.starts,
                    segments.stops,
                    segments.recurs,
                ]
                yield pa.record_batch(columns, schema=schema)

    runs = materialize(
        texts.mapInArrow(
            lambda batches: coalesce_batches(assign_buckets(batches)),
            _SUFFIX_RUN_SCHEMA,
        )
    )
    bucket_flags = runs.groupBy("bucket").agg(
        ((count("*") > 1) | F.max("recurs")).alias("shared")
    )
    shared_buckets = materialize(bucket_flags.where("shared").select("bucket"))
    candidate_runs = salted_join(
        runs, "bucket", shared_buckets, "left_semi", spread=struct("doc", "start")
    )
    doc_ranges = candidate_runs.groupBy("doc").agg(
        collect_set(struct("start", "stop")).alias("edges")
    )
    return doc_ranges.select("doc", merge_spans(col("edges")).alias("runs"))
