"""Exact deduplication of repeated word windows in a corpus, using a count-min sketch as a prefilter.

1. Build a count-min sketch of the windows in each block of documents. A window's hash is its sketch address and
   determines its counter in every row, so each block's sketch is stored sparsely as a list of addresses.
2. Merge the sketches by shard, so the full sketch scales with the corpus without having to fit on one machine.
   Each shard returns to every block the addresses with an estimated count of at least two.
3. In a second pass, extract the windows at those addresses and group them by their exact words (see ``windows``).

The sketch never underestimates, so there are no false negatives, and the exact grouping removes false positives.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tickloom.llm.batches import (
    arrow_schema,
    flatten,
    slice_by_bytes,
    substrings,
    utf8_bytes,
)
from tickloom.llm.frames import IDENTITY_KEY_TYPE, document_identity_key, total
from tickloom.llm.hashing import (
    run_start_mask,
    ngram_hashes,
    mix64,
    concat_ranges,
    find_consecutive_runs,
)
from tickloom.llm.scratch import scratch
from tickloom.llm.units import Words
from tickloom.llm.windows import (
    DuplicateWindowFinder,
    apply_span_edit,
    outside,
    with_spans,
)

_SKETCH_ROWS = 4
_COUNTERS_PER_WINDOW = 4

_ADDRESSES_SCHEMA = "block int, shard int, addresses binary"
_PASSAGES_SCHEMA = f"doc {IDENTITY_KEY_TYPE}, start long, stop long, text binary"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    *,
    block_bytes: int = 8 << 20,
    bucket_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Adds ``spans``, the maximal ranges of removed words, and ``n_removed``, the number of words removed. Words are split
    on ASCII whitespace and compared without normalization; each is removed with its trailing whitespace. Matches may
    overlap or occur within one document. All occurrences are removed, including the first and those in duplicate rows.
    Null, empty and short texts are unchanged. ``block_bytes`` and ``bucket_bytes`` limit how much text a task sketches
    or groups at once, and do not affect the result.
    """
    finder = DuplicateWindowFinder(Words, window, _exact_window_ids, bucket_bytes)
    with scratch(docs) as materialize:
        spans = finder.repeated_spans(
            materialize(find_candidate_repeats(docs, window, block_bytes)), materialize
        )
    return with_spans(docs, spans).withColumn(
        "text", coalesce(apply_span_edit(_remove_word_spans, "string"), "text")
    )


def find_candidate_repeats(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return runs of windows with an estimated count of at least two, with their words joined by single spaces."""
    min_blocks = total(docs, octet_length("text")) // block_bytes + 1
    num_partitions = min(
        min_blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_blocks = math.ceil(min_blocks / num_partitions) * num_partitions
    address_schema = arrow_schema(_ADDRESSES_SCHEMA)
    passage_schema = arrow_schema(_PASSAGES_SCHEMA)

    def compute_addresses(texts: pa.Array) -> np.ndarray:
        """Return each window's address: the shard in the high 32 bits and the position within it in the low 32."""
        chunks = []
        for part in slice_by_bytes(texts):
            words = Words.of(texts[part])
            hashes = mix64(ngram_hashes(words.values, window))[words.windows(window)[1]]
            chunks.append(
                (hashes >> 32) * np.uint64(num_blocks) >> 32 << 32 | hashes & 0xFFFFFFFF
            )
        return np.concatenate(chunks)

    def build_sketch(block: pa.Table) -> pa.Table:
        addresses = compute_addresses(block["text"].combine_chunks())
        addresses.sort()
        # Cap counts at two, so even a very frequent window sends its shard at most two entries per block.
        addresses = np.concatenate(
            [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
        )
        shard_starts = np.flatnonzero(run_start_mask(addresses >> 32))
        bounds = 4 * np.append(shard_starts, len(addresses))
        packed = substrings(
            addresses.astype(np.uint32).view(np.uint8), bounds[:-1], bounds[1:]
        )
        shards = (addresses[shard_starts] >> 32).astype(np.int32)
        return pa.table(
            [pa.repeat(block["block"][0], len(shards)), shards, packed],
            schema=address_schema,
        )

    def merge_and_estimate(shard: pa.Table) -> pa.Table:
        data, offsets = flatten(shard["addresses"].combine_chunks())
        addresses = data.view(np.uint32)
        repeated = np.flatnonzero(count_min_estimates(addresses) >= 2)
        bounds = 4 * np.searchsorted(repeated, offsets // 4)
        packed = substrings(addresses[repeated].view(np.uint8), bounds[:-1], bounds[1:])
        return pa.table(
            [shard["block"], shard["shard"], packed], schema=address_schema
        ).filter(np.diff(bounds) > 0)

    def extract_passages(block: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(candidates):
            return passage_schema.empty_table()
        data, offsets = flatten(candidates["addresses"].combine_chunks())
        shards = np.repeat(
            candidates["shard"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
        )
        texts = block["text"].combine_chunks()
        mask = pc.is_in(
            compute_addresses(texts), pa.array(shards << 32 | data.view(np.uint32))
        ).to_numpy(zero_copy_only=False)
        tables = []
        for part in slice_by_bytes(texts):
            words = Words.of(texts[part])
            rows, positions = words.windows(window)
            is_candidate = mask[: len(rows)]
            mask = mask[len(rows) :]
            rows, starts, stops = find_consecutive_runs(
                rows[is_candidate], positions[is_candidate]
            )
            passages = [
                b" ".join(text.split())
                for text in words.between(starts, stops + window - 1).to_pylist()
            ]
            columns = [
                block["doc"][part].take(rows),
                starts - words.firsts[rows],
                stops - words.firsts[rows],
                passages,
            ]
            tables.append(pa.table(columns, schema=passage_schema))
        return pa.concat_tables(tables).combine_chunks()

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Distribute groups evenly across tasks. Hash partitioning so few large groups would cause heavy skew."""
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def group_by_block() -> GroupedData:
        texts = docs.select(
            document_identity_key().alias("doc"), utf8_bytes("text").alias("text")
        )
        return repartition_and_group(
            texts.withColumn(
                "block", pmod(xxhash64("doc"), lit(num_blocks)).cast("int")
            ),
            "block",
        )

    sketches = group_by_block().applyInArrow(build_sketch, _ADDRESSES_SCHEMA)
    estimates = repartition_and_group(sketches, "shard").applyInArrow(
        merge_and_estimate, _ADDRESSES_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(repartition_and_group(estimates, "block"))
        .applyInArrow(extract_passages, _PASSAGES_SCHEMA)
    )


def count_min_estimates(addresses: np.ndarray) -> np.ndarray:
    """Estimate each address's frequency with a count-min sketch sized for the input. Never underestimates."""
    bits = (_COUNTERS_PER_WINDOW * max(len(addresses), 1)).bit_length() - 1
    estimates = np.full(len(addresses), len(addresses), np.uint32)
    for multiplier in mix64(np.arange(1, _SKETCH_ROWS + 1, dtype=np.uint64)) | 1:
        indices = (addresses * multiplier >> 64 - bits).view(np.int64)
        counters = np.zeros(1 << bits, np.uint32)
        np.add.at(counters, indices, np.uint32(1))
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def _exact_window_ids(texts: pa.Array, window: int) -> np.ndarray:
    """Assign IDs to the windows of single-spaced texts by exact word sequence rather than by hash."""
    words = pc.split_pattern(texts, b" ")
    offsets = words.offsets.to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    sequences = sliding_window_view(word_ids, window)[
        concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    ]
    keys = pa.Array.from_buffers(
        pa.binary(sequences[0].nbytes), len(sequences), [None, pa.py_buffer(sequences)]
    )
    return keys.dictionary_encode().indices.to_numpy()


def _remove_word_spans(texts: pa.Array, spans: list[list[int]]) -> pa.Array:
    words, (_, offsets) = Words.of(texts), flatten(texts)
    cleaned_texts = []
    for row, (text, bounds) in enumerate(zip(texts.to_pylist(), spans)):
        starts = np.append(
            words.starts[words.firsts[row] : words.firsts[row + 1]] - offsets[row],
            len(text),
        )
        cleaned_texts.append(
            b"".join(outside(text, starts[bounds].tolist())).decode(errors="replace")
        )
    return pa.array(cleaned_texts, pa.string())
