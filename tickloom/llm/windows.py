"""Partitioning that co-locates identical byte or word windows without shuffling each window individually.

A window's *bucket* is its minimizer, the smallest hash among its q-grams, so identical windows share a bucket. Adjacent
windows usually do too, and are shuffled together as one *segment* of text. Identical segments are pre-aggregated before
the shuffle. Buckets that are still oversized are split using longer q-grams, up to the full window length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.batches import (
    arrow_schema,
    coalesce_batches,
    slice_by_bytes,
    make_text_udf,
    utf8_bytes,
)
from tickloom.llm.frames import IDENTITY_KEY_TYPE, document_identity_key
from tickloom.llm.hashing import (
    run_start_mask,
    ngram_hashes,
    find_consecutive_runs,
    sliding_minimum,
)
from tickloom.llm.joins import salted_join, lookup_join
from tickloom.llm.scratch import Materializer, materialize_result
from tickloom.llm.units import Units

SPANS_TYPE = "array<struct<start: long, stop: long>>"

_SEGMENT_SCHEMA = (
    f"bucket long, text binary, doc {IDENTITY_KEY_TYPE}, start long, copies long"
)
_RUN_SCHEMA = f"doc {IDENTITY_KEY_TYPE}, start long, stop long"
_WINDOWS_PER_BATCH = 1 << 15
_GROUP_BYTES = 1 << 18


@dataclass(frozen=True)
class Segments:
    """Runs of adjacent windows that share a bucket."""

    rows: np.ndarray
    starts: np.ndarray
    """The offset of each segment's first window, relative to the start of its text."""
    stops: np.ndarray
    buckets: np.ndarray
    recurs: np.ndarray
    """Whether the bucket's q-gram recurs within the run, in which case the run may contain duplicate windows."""


def iter_segments(units: Units, window: int, ngram_size: int) -> Iterator[Segments]:
    """Bucket all ``window``-unit windows by ``ngram_size``-gram and yield segments of at most ``window`` windows."""
    ends = np.maximum(units.firsts[1:] - window + 1, units.firsts[:-1])
    bounds = np.concatenate([units.firsts, ends])
    for offset in range(0, len(units.values) - window + 1, _WINDOWS_PER_BATCH):
        hashes = ngram_hashes(
            units.values[offset : offset + _WINDOWS_PER_BATCH + window - 1], ngram_size
        )
        buckets = sliding_minimum(hashes, window - ngram_size + 1)
        is_run_start = run_start_mask(buckets)
        is_run_start[
            bounds[(bounds >= offset) & (bounds < offset + len(buckets))] - offset
        ] = True
        recurrences = (
            np.flatnonzero(
                ~is_run_start[1:] & (hashes[: len(buckets) - 1] == buckets[1:])
            )
            + 1
        )
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(buckets))
        is_too_long = counts > window
        splits = [
            np.arange(start, start + count, window)
            for start, count in zip(run_starts[is_too_long], counts[is_too_long])
        ]
        if splits:
            run_starts = np.union1d(run_starts, np.concatenate(splits))
            counts = np.diff(run_starts, append=len(buckets))
        recurs = np.zeros(len(run_starts), bool)
        recurs[np.searchsorted(run_starts, recurrences, "right") - 1] = True
        rows = np.searchsorted(units.firsts, run_starts + offset, "right") - 1
        in_bounds = run_starts + offset < ends[rows]
        starts = (run_starts + offset - units.firsts[rows])[in_bounds]
        bucket_ids = buckets[run_starts[in_bounds]].view(np.int64)
        yield Segments(
            rows[in_bounds],
            starts,
            starts + counts[in_bounds],
            bucket_ids,
            recurs[in_bounds],
        )


def merge_spans(ranges: Column, padding: int = 0) -> Column:
    """Merge ``(start, stop)`` ranges into maximal spans, after extending each stop by ``padding``.

    A reversed range (``start > stop``) is first subtracted from the range that contains it.
    """

    def make_span(start: Column, stop: Column) -> Column:
        return struct(start.alias("start"), stop.alias("stop"))

    def merge(sorted_ranges: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            gap = (
                get(sorted_ranges, index + 1)["start"]
                - get(sorted_ranges, index)["stop"]
            )
            return coalesce(gap > padding, lit(True))

        opening = F.filter(sorted_ranges, lambda _, index: has_gap_after(index - 1))
        closing = F.filter(sorted_ranges, lambda _, index: has_gap_after(index))
        return zip_with(
            opening,
            closing,
            lambda first, last: make_span(first["start"], last["stop"] + padding),
        )

    paired = zip_with(
        sort_array(ranges["start"]), sort_array(ranges["stop"]), make_span
    )
    # Bind the sorted ranges to a lambda argument so they are evaluated once rather than once per element.
    return transform(
        array(F.filter(paired, lambda span: span["start"] < span["stop"])), merge
    )[0]


@dataclass(frozen=True)
class DuplicateWindowFinder:
    """An exact search for windows that occur more than once."""

    units: type[Units]
    window: int
    classify: Callable[[pa.Array, int], np.ndarray]
    """Returns an ID for each window of the given texts, in order. Windows share an ID if and only if they are equal."""
    bucket_bytes: int

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs a length of at least 1")

    @property
    def grams(self) -> list[int]:
        """The q-gram lengths used for initial bucketing and then for splitting oversized buckets."""
        return sorted(
            {max(self.window // 4, 1), self.window - self.window // 8, self.window}
        )

    def repeated_spans(
        self, passages: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return, per ``doc``, the ``spans`` of units covered by repeated windows.

        ``passages`` has one row of ``doc``, ``start``, ``stop`` and ``text`` per run of candidate windows. The
        candidates must include every repeated window; false positives are filtered out.
        """
        ranges = passages.select("doc", "start", "stop")
        pending = passages.withColumn("copies", lit(1).cast("long"))
        for ngram_size in self.grams:
            segments = materialize(self._distinct_segments(pending, ngram_size))
            sizes = segments.groupBy("bucket").agg(F.sum("size").alias("size"))
            oversized = materialize(
                sizes.where(
                    (col("size") > self.bucket_bytes) & lit(ngram_size < self.window)
                )
            )
            num_groups = (
                segments.agg(F.sum("size")).first()[0] or 0
            ) // _GROUP_BYTES + 1
            unique_runs = self._lone_runs(
                salted_join(segments, "bucket", oversized, "left_anti", spread="text"),
                num_groups,
            )
            ranges = ranges.union(unique_runs.select("doc", "stop", "start"))
            if oversized.isEmpty():
                break
            pending = salted_join(
                segments, "bucket", oversized, "left_semi", spread="text"
            )
        doc_ranges = ranges.groupBy("doc").agg(
            collect_set(struct("start", "stop")).alias("edges")
        )
        return materialize_result(
            doc_ranges.select(
                "doc", merge_spans(col("edges"), self.window - 1).alias("spans")
            )
        )

    def _distinct_segments(self, passages: DataFrame, ngram_size: int) -> DataFrame:
        """Deduplicate segments and count their ``copies``. ``doc`` and ``start`` are valid only if the count is 1."""
        schema = arrow_schema(_SEGMENT_SCHEMA)

        def split_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[part]
                for batch in batches
                for part in slice_by_bytes(batch["text"])
            ):
                units = self.units.of(rows["text"])
                for segments in iter_segments(units, self.window, ngram_size):
                    offsets = units.firsts[segments.rows]
                    text = units.between(
                        offsets + segments.starts,
                        offsets + segments.stops + self.window - 1,
                    )
                    start = rows["start"].to_numpy()[segments.rows] + segments.starts
                    doc = rows["doc"].take(segments.rows)
                    copies = rows["copies"].take(segments.rows)
                    yield pa.record_batch(
                        [segments.buckets, text, doc, start, copies], schema=schema
                    )

        projected_df = passages.select("doc", "start", "copies", "text")
        segments_df = projected_df.mapInArrow(
            lambda batches: coalesce_batches(split_passages(batches)), _SEGMENT_SCHEMA
        )
        return segments_df.groupBy("bucket", "text").agg(
            octet_length("text").alias("size"),
            F.sum("copies").alias("copies"),
            struct(F.min("doc.id").alias("id"), F.min("doc.mark").alias("mark")).alias(
                "doc"
            ),
            F.min("start").alias("start"),
        )

    def _lone_runs(self, segments: DataFrame, num_groups: int) -> DataFrame:
        """Find runs of windows that occur exactly once, processing whole buckets in ``num_groups`` groups."""
        schema = arrow_schema(_RUN_SCHEMA)

        def find_unique_runs(group: pa.Table) -> pa.Table:
            texts = group["text"].combine_chunks()
            units = self.units.of(texts)
            class_ids = self.classify(texts, self.window)
            rows, positions = units.windows(self.window)
            is_unique = (
                np.bincount(class_ids, group["copies"].to_numpy()[rows])[class_ids] == 1
            )
            rows, starts, stops = find_consecutive_runs(
                rows[is_unique], positions[is_unique]
            )
            shift = group["start"].to_numpy()[rows] - units.firsts[rows]
            return pa.table(
                [group["doc"].take(rows), starts + shift, stops + shift], schema=schema
            )

        return segments.groupBy(pmod(xxhash64("bucket"), lit(num_groups))).applyInArrow(
            find_unique_runs, _RUN_SCHEMA
        )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's ``spans`` (empty if it has none) and their total length, ``n_removed``."""

    def build_columns(match: Column) -> dict[str, Column]:
        doc_spans = coalesce(match["spans"], array().cast(SPANS_TYPE))
        total_length = aggregate(
            doc_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        return {"spans": doc_spans, "n_removed": total_length}

    # Use a shuffle hash join to avoid sorting the texts.
    return lookup_join(
        docs, document_identity_key(), spans.hint("shuffle_hash"), build_columns
    )


def apply_span_edit(
    edit: Callable[[pa.Array, list[list[int]]], pa.Array], return_type: str
) -> Column:
    """Apply ``edit`` to texts with ``spans``, passed as ``[start, stop, start, ...]``. Other rows yield null."""

    def edit_batch(values: pa.StructArray) -> pa.Array:
        has_spans = values.field("text").is_valid().to_numpy(zero_copy_only=False)
        rows = values.filter(has_spans)
        bounds = [
            [bound for span in spans for bound in span.values()]
            for spans in rows.field("spans").to_pylist()
        ]
        return edit(rows.field("text"), bounds).take(
            pa.array(has_spans.cumsum() - 1, mask=~has_spans)
        )

    text = when(size("spans") > 0, utf8_bytes("text"))
    return make_text_udf(edit_batch, return_type)(
        struct(text.alias("text"), col("spans").alias("spans"))
    )


def outside(text: bytes, bounds: list[int]) -> list[bytes]:
    """Return the slices of ``text`` outside the byte spans given as ``[start, stop, start, ...]``."""
    return [
        text[start:stop]
        for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    ]
