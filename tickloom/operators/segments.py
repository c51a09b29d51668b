"""Mitigate data skew by splitting series that are too long for one task into consecutive segments.

As in a range partitioner, boundaries are chosen from a random sample of the table. They therefore follow row
density: a one-second burst is split as evenly as a year of steady quotes. Sampling only affects how the work is
distributed. Every row is processed, and the results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

MAX_SERIES_ROWS = "spark.tickloom.maxSeriesRows"
SEGMENT_COL = "_segment"

# Cap the collected samples and the broadcast boundaries, regardless of table size.
MAX_PROBES = 500_000
MAX_CUTS = 32_768

_MIN_ROWS_TO_SPLIT = 65_536
_SEGMENTS_PER_LONG_SERIES = 16
_SAMPLES_PER_SEGMENT = 8
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class SegmentBoundaries:
    """The boundaries at which long series are split.

    ``starts`` is a sorted list of the JSON-encoded key and order columns of each row that starts a new segment.
    ``affects`` is a predicate that matches at least all rows of the split series and is simple enough to push down.
    """

    schema: StructType
    starts: list[str]
    affects: Column

    def number(self, rows: DataFrame) -> DataFrame:
        """Add ``SEGMENT_COL``, a segment ID that increases along each series.

        The ID is the number of boundaries at or before the row, found by binary search.
        """
        boundaries = from_json(
            lit(f"[{','.join(self.starts)}]"),
            ArrayType(self.schema),
            _JSON_TIMESTAMP_OPTIONS,
        )
        steps = lit(
            [2**power for power in reversed(range(len(self.starts).bit_length()))]
        )
        sort_key = col("_place")

        def advance_search(index: Column, step: Column) -> Column:
            return when(
                sort_key >= try_element_at(boundaries, index + step), index + step
            ).otherwise(index)

        return (
            rows.withColumn("_place", when(self.affects, struct(*self.schema.names)))
            .withColumn(
                SEGMENT_COL,
                when(sort_key.isNull(), 0).otherwise(
                    aggregate(steps, lit(0), advance_search)
                ),
            )
            .drop("_place")
        )


def find_segment_boundaries(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SegmentBoundaries | None:
    """Choose segment boundaries for the long series in ``rows``, or return None if there are none.

    A series is long if its estimated row count exceeds the ``MAX_SERIES_ROWS`` setting or, when that is unset,
    the average number of rows per shuffle partition.
    """
    conf = rows.sparkSession.conf
    configured_max_rows = conf.get(MAX_SERIES_ROWS, None)
    max_rows = int(configured_max_rows or _MIN_ROWS_TO_SPLIT)
    max_samples = min(max_rows, _SEGMENTS_PER_LONG_SERIES * _SAMPLES_PER_SEGMENT)
    sort_keys = rows.select(*key, *order)
    samples = _sample_sort_keys(sort_keys, key, fraction=max_samples / max_rows)
    if not configured_max_rows:
        max_samples = max(
            max_samples, len(samples) // int(conf.get("spark.sql.shuffle.partitions"))
        )

    stride = max(
        max_samples // _SEGMENTS_PER_LONG_SERIES,
        min(max_samples, _SAMPLES_PER_SEGMENT),
        len(samples) // MAX_CUTS + 1,
    )
    samples_by_key = samples.groupby(list(key), sort=False)["place"]
    rank = samples_by_key.cumcount()
    boundaries = samples[
        (samples_by_key.transform("size") > max_samples)
        & (rank > 0)
        & (rank % stride == 0)
    ]
    if boundaries.empty:
        return None
    return SegmentBoundaries(
        sort_keys.schema,
        boundaries["place"].tolist(),
        col(key[0]).isin(boundaries[key[0]].unique().tolist()),
    )


def _sample_sort_keys(
    sort_keys: DataFrame, key: Sequence[str], fraction: float
) -> pd.DataFrame:
    """Return the key columns and JSON-encoded sort key (``place``) for a sorted random sample of rows.

    Retries with a smaller ``fraction`` if the sample reaches ``MAX_PROBES``.
    """
    sort_key_json = to_json(struct(*sort_keys.columns), _JSON_TIMESTAMP_OPTIONS)
    samples = (
        sort_keys.sample(fraction, seed=0)
        .withColumn("place", sort_key_json)
        .limit(MAX_PROBES)
        .toArrow()
    )
    if len(samples) == MAX_PROBES:
        return _sample_sort_keys(
            sort_keys, key, min(fraction, MAX_PROBES / sort_keys.count()) / 2
        )
    return (
        samples.sort_by([(name, "ascending") for name in sort_keys.columns])
        .select([*key, "place"])
        .to_pandas()
    )
