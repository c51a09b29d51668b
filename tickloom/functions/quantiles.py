"""Approximate quantiles from sketches that are built per partition and then merged."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

_PERCENTILES = (50, 95, 99)
_ACCURACY = 2_000


def tail_quantiles(value: Column, suffix: str = "") -> list[Column]:
    """Return ``p50``, ``p95`` and ``p99`` aggregates. Each is an observed value with at most about 0.05% rank error."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in _PERCENTILES], _ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(_PERCENTILES)
    ]
