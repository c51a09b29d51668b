"""Resample corpus sources to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from tickloom.llm.frames import total, uniform
from tickloom.llm.joins import lookup_join
from tickloom.llm.scratch import materialize_result, scratch
from tickloom.llm.units import word_count

# Each source's word counts are aggregated into this many bins by random draw, so only the cutoff bin needs sorting.
_BINS = 4096
_ROWS_PER_PARTITION_ID = 1 << 33


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordering sources by code point, nulls last."""
    with scratch(docs) as save:
        ordered = save(docs.select("source").distinct()).orderBy(
            col("source").asc_nulls_last()
        )
        index_cols = {
            "part": spark_partition_id(),
            "place": monotonically_increasing_id() % _ROWS_PER_PARTITION_ID,
        }
        indexed = save(ordered.withColumns(index_cols))
        offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = indexed.groupBy("part").count().select("part", offset.alias("before"))
        weight = lit([float(value) for value in cycle])[
            ((col("before") + col("place")) % len(cycle)).cast("int")
        ]
        return materialize_result(
            indexed.join(offsets, "part").select("source", weight.alias("weight"))
        )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, up to ``max_epochs`` times ``source_size``.

    Uses water-filling: sources above their cap are clamped and the excess is redistributed by weight until no cap is
    exceeded. If all sources reach their cap, the targets sum to less than the budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    weighted = sources.where(weight > 0)
    scale = 0.0
    prev_num_capped = -1
    while True:
        is_capped = cap <= scale * weight
        totals = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = weighted.agg(*totals).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", when(weight > 0, least(cap, scale * weight)).otherwise(0.0)
            )
        prev_num_capped = num_capped
        scale = max(scale, (budget - (capped_size or 0)) / uncapped_weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> DataFrame:
    """Add the number of ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    ``weights`` has a finite ``weight`` per ``source``. Null is treated as a regular source, and sources without a
    positive weight are excluded. Also adds ``size`` (word count; 0 for null or empty text), ``source_size`` and the
    source's ``target`` (see :func:`allocate_budget`).

    Every document gets one copy per full epoch of its source. For the partial epoch, documents are sampled in seeded
    order until the target is met to within half a document. Duplicate rows get the same number of copies, and sources
    with no words get none. The result does not depend on partitioning or retries.
    """
    draw = uniform(seed, "doc_id", "text")
    with scratch(docs) as save:
        doc_sizes = save(
            docs.select("source", word_count("text").alias("size"), draw.alias("draw"))
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weight_totals = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = save(
            lookup_join(
                source_sizes,
                col("source"),
                weight_totals,
                lambda row: {"weight": row["weight"]},
            )
        )
        targets = allocate_budget(
            sources, share * total(sources, "source_size"), max_epochs
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumns(
            {"epochs": epochs, "wanted": col("target") - epochs * col("source_size")}
        )

        binned = doc_sizes.withColumn("bin", floor(col("draw") * _BINS))
        cutoff_bins = save(_find_cumulative_cutoffs(binned, "bin", targets))
        with_cutoff = lookup_join(
            binned,
            col("source"),
            cutoff_bins,
            lambda row: {"last": row["bin"]},
            spread="draw",
        )
        cutoff_draws = _find_cumulative_cutoffs(
            with_cutoff.where("bin = last"), "draw", cutoff_bins
        )
        plan = materialize_result(
            lookup_join(targets, col("source"), cutoff_draws, lambda row: {"last": row})
        )

    def build_columns(source: Column) -> dict[str, Column]:
        cutoff = source["last"]
        extra_copy = (draw < cutoff["draw"]) | (
            (draw == cutoff["draw"]) & (2 * cutoff["wanted"] >= cutoff["size"])
        )
        return {
            "size": word_count("text"),
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": (source["epochs"] + when(extra_copy, 1).otherwise(0)).cast("int"),
        }

    return lookup_join(docs, col("source"), plan, build_columns, spread=draw)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a zero-based ``epoch`` column."""
    return planned.where("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _find_cumulative_cutoffs(
    doc_sizes: DataFrame, key: str, targets: DataFrame
) -> DataFrame:
    """For each source, find the ``key`` value at which the cumulative size reaches ``wanted`` in ``targets``.

    Returns the cutoff key, its ``size``, and how much of that size is needed to reach the target (``wanted``).
    """
    totals = doc_sizes.groupBy("source", key).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(key)
    ) - col("size")
    totals = totals.withColumn("before", preceding_size)
    targets = targets.select("source", "wanted")
    remaining = lookup_join(
        totals,
        col("source"),
        targets,
        lambda row: {"wanted": row["wanted"] - col("before")},
    )
    return remaining.where("0 < wanted AND wanted <= size").select(
        "source", key, "size", "wanted"
    )
