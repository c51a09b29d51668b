"""Range-partition documents into byte-balanced shards using sampled splitters and only built-in Spark functions.

Documents are sorted by text hash, then by id hash, which randomizes their order and keeps identical texts adjacent.
The quantiles of a size-weighted sample split that order into many small ranges. Exact range sizes are then computed,
oversized ranges are resampled and split again, and consecutive ranges are packed into shards.
"""

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.batches import utf8_bytes
from tickloom.llm.frames import long_array, uniform, temp_column_name
from tickloom.llm.scratch import scratch

RECORD_OVERHEAD = 8

Splitter = tuple[int, int]

_RANGES_PER_SHARD = 64
_ROWS_PER_RANGE = 1 << 21
_MOST_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 12
_MAX_LONG = 2**63 - 1


def assign_shards(
    docs: DataFrame, n_shards: int, *, group_share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and ``slot`` (its consecutive position within the shard).

    The size is the text's UTF-8 byte length (0 if null) plus ``RECORD_OVERHEAD``. Identical texts stay in one shard
    unless their total size exceeds both ``group_share`` of a shard and twice the largest document; such a group is
    split by id. Duplicate rows get adjacent slots. A document is never split, so a shard may be empty if there are
    few documents or one is larger than a shard. The result does not depend on the input's partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (octet_length(utf8_bytes("text")).cast("long") + RECORD_OVERHEAD).alias(
        "size"
    )
    hash_inputs = {"key": utf8_bytes("text"), "tie": F.col("doc_id")}
    sort_key = struct(
        *(
            shiftrightunsigned(xxhash64(lit(seed), col), 1).alias(name)
            for name, col in hash_inputs.items()
        )
    )
    with scratch(docs) as materialize:
        splitters, range_stats = _compute_splitters(
            materialize(docs.select(sort_key.alias("point"), size)),
            n_shards,
            group_share,
            seed,
        )

    shard_by_range = [0] * (len(splitters) + 1)
    offset_by_range = [0] * (len(splitters) + 1)
    total_bytes = sum(stats.size for stats in range_stats)
    byte_offset = 0
    shard_row_counts = [0] * n_shards
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * n_shards // (2 * total_bytes)
        shard_by_range[stats.range], offset_by_range[stats.range] = (
            shard,
            shard_row_counts[shard],
        )
        byte_offset, shard_row_counts[shard] = (
            byte_offset + stats.size,
            shard_row_counts[shard] + stats.rows,
        )

    sort_col = temp_column_name()
    range_col = temp_column_name()
    bucketed = docs.withColumns({"size": size, sort_col: sort_key}).withColumn(
        range_col, _range_index(F.col(sort_col), splitters)
    )
    row_index = row_number().over(Window.partitionBy(range_col).orderBy(sort_col)) - 1
    shard_id = long_array(shard_by_range)[F.col(range_col)]
    slot_offset = long_array(offset_by_range)[F.col(range_col)]
    return bucketed.withColumns(
        {"shard": shard_id.cast("int"), "slot": slot_offset + row_index}
    ).drop(sort_col, range_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, each file sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_splitters(
    sort_keys: DataFrame, n_shards: int, group_share: float, seed: int
) -> tuple[list[Splitter], list[Row]]:
    """Return the splitters and non-empty range stats. Both are bounded by a multiple of the target range count."""
    n_rows, total_bytes, max_doc_bytes = sort_keys.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    if not n_rows:
        return [], []
    range_bytes = total_bytes / max(
        min(max(n_shards * _RANGES_PER_SHARD, n_rows // _ROWS_PER_RANGE), _MOST_RANGES),
        n_shards,
    )
    max_group_bytes = max(group_share * total_bytes / n_shards, 2 * max_doc_bytes)
    bytes_per_sample = range_bytes / _SAMPLES_PER_RANGE

    def sample_by_size(df: DataFrame, attempt: int) -> list[Row]:
        """Sample sort keys with probability proportional to size. Each sampled key represents ``weight`` bytes."""
        sampled = df.where(
            uniform(seed + attempt, "point") * bytes_per_sample < F.col("size")
        )
        weights = sampled.groupBy("point.key", "point.tie", "range").agg(
            F.sum(greatest("size", lit(bytes_per_sample)))
        )
        return sorted(weights.toDF("key", "tie", "range", "weight").collect())

    splitters = {
        (row.key, _MAX_LONG)
        for row in _weighted_quantiles(
            sample_by_size(sort_keys.withColumn("range", lit(0)), 0), range_bytes
        )
    }
    for attempt in itertools.count(1):
        bucketed = sort_keys.withColumn(
            "range", _range_index(F.col("point"), sorted(splitters))
        )
        multi_value_flags = (
            (F.min(f"point.{name}") < F.max(f"point.{name}")).alias(f"{name}s")
            for name in ("key", "tie")
        )
        agg_exprs = (
            count("*").alias("rows"),
            F.sum("size").alias("size"),
            *multi_value_flags,
        )
        range_stats = bucketed.groupBy("range").agg(*agg_exprs).collect()
        oversized = [stats for stats in range_stats if stats.size > 2 * range_bytes]
        ranges_to_split = {
            stats.range: stats
            for stats in oversized
            if stats.keys or (stats.ties and stats.size > max_group_bytes)
        }
        if not ranges_to_split:
            return sorted(splitters), sorted(range_stats)
        rows_to_resample = bucketed.where(
            f"range IN ({', '.join(map(str, ranges_to_split))})"
        )
        samples = sample_by_size(
            rows_to_resample.groupBy("point", "range").agg(F.sum("size").alias("size")),
            attempt,
        )
        for range_id, range_samples in itertools.groupby(
            samples, lambda row: row.range
        ):
            # Splitting on both sides isolates a hot key (a text or a row), so every attempt makes progress.
            for row in _weighted_quantiles(range_samples, range_bytes):
                text_bounds = [(row.key - 1, _MAX_LONG), (row.key, _MAX_LONG)]
                splitters.update(
                    text_bounds
                    if ranges_to_split[range_id].keys
                    else [(row.key, row.tie - 1), (row.key, row.tie)]
                )


def _weighted_quantiles(samples: Iterable[Row], interval: float) -> Iterable[Row]:
    """Yield the rows of a sorted sample where the cumulative weight crosses the midpoint of each ``interval``."""
    running_weight = interval / 2
    for row in samples:
        running_weight += row.weight
        if running_weight >= interval:
            running_weight %= interval
            yield row


def _range_index(sort_key: Column, splitters: Sequence[Splitter]) -> Column:
    """Count the splitters less than ``sort_key`` using binary search."""
    if not splitters:
        return lit(0)
    keys, tiebreakers = map(long_array, zip(*splitters))

    def search_step(low: Column, stride: Column) -> Column:
        key = get(keys, low + stride - 1)
        tiebreaker = get(tiebreakers, low + stride - 1)
        is_less = (key < sort_key["key"]) | (
            (key == sort_key["key"]) & (tiebreaker < sort_key["tie"])
        )
        return when(is_less, low + stride).otherwise(low)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))]),
        lit(0),
        search_step,
    )
