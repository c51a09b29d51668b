"""Vectorized inference over Arrow batches for a saved MLlib random forest regressor.

Predictions match the model's ``transform``, which is several times slower because it scores row by row.

The top levels of each tree are evaluated by bitmask lookup instead of traversal. Each feature value maps to a mask with
one bit set per reachable path, and ANDing the masks of all features leaves the single path that the row takes.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, get

# The paths through this many levels exactly fill a 32-bit mask.
_TOP_LEVELS = 5
# The masks for this many rows fit in the CPU cache; those for a whole batch do not.
_BLOCK_ROWS = 256


def predict_forest(
    spark: SparkSession, path: str, features: Sequence[Column]
) -> Column:
    """Load the forest at ``path`` and return its mean tree prediction. ``features`` must be continuous and non-null."""
    threshold_col = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    model_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = model_data.select(
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        threshold_col,
    )
    nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, predictions, left, right, split_features, thresholds = (
        column.to_numpy() for column in nodes.columns
    )

    # Index nodes globally across all trees. A leaf is its own child, so a row that reaches one early stays there.
    global_ids = np.arange(len(node_ids))
    is_leaf = left < 0
    children = np.where(
        is_leaf, global_ids, global_ids - node_ids + np.stack([right, left])
    ).T.ravel()
    roots, split_features = global_ids[node_ids == 0], np.maximum(
        split_features, 0
    ).astype(np.intp)
    depth, frontier = 0, roots
    while len(frontier := frontier[~is_leaf[frontier]]):
        depth, frontier = depth + 1, children.reshape(-1, 2)[frontier].ravel()

    levels = [roots[:, None]]
    for _ in range(_TOP_LEVELS):
        levels.append(
            np.hstack([children[2 * levels[-1]], children[2 * levels[-1] + 1]])
        )
    path_ends = levels.pop()
    # NaN sorts last and is never <= a threshold, so it represents values above all thresholds.
    bin_edges = [
        np.append(np.unique(thresholds[~is_leaf & (split_features == index)]), np.nan)
        for index in range(len(features))
    ]
    masks = [
        _build_path_masks(edges, split_features == index, thresholds, levels)
        for index, edges in enumerate(bin_edges)
    ]

    @arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        inputs = np.concatenate(columns)
        row_indices = np.arange(len(columns[0]))
        bins = np.array(
            list(map(np.searchsorted, bin_edges, np.split(inputs, len(columns))))
        )
        offsets = split_features * len(row_indices)
        total = np.zeros(len(row_indices))
        for end_nodes, paths in zip(path_ends, _resolve_tree_paths(masks, bins)):
            node = end_nodes.take(paths)
            for _ in range(depth - _TOP_LEVELS):
                node = children.take(
                    2 * node
                    + (
                        inputs.take(offsets.take(node) + row_indices)
                        <= thresholds.take(node)
                    )
                )
            total += predictions.take(node)
        return pa.array(total / len(roots))

    return predict_batch(*features)


def _resolve_tree_paths(masks: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Return the path index for each tree and row by ANDing the masks of the row's feature ``bins``."""
    paths = np.empty((masks[0].shape[1], bins.shape[1]), np.uint8)
    for start in range(0, bins.shape[1], _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        path_mask = reduce(
            np.bitwise_and,
            (
                mask.take(feature_bins[block], axis=0)
                for mask, feature_bins in zip(masks, bins)
            ),
        )
        paths[:, block] = np.bitwise_count(path_mask - 1).T
    return paths


def _build_path_masks(
    bin_edges: np.ndarray,
    uses_feature: np.ndarray,
    thresholds: np.ndarray,
    levels: list[np.ndarray],
) -> np.ndarray:
    """Build a bitmask of reachable paths per bin and tree, considering only the nodes that split on one feature."""
    is_reachable = np.True_
    for nodes in levels:
        goes_left = bin_edges[:, None, None] <= thresholds[nodes]
        is_reachable = np.dstack(
            [
                is_reachable & (takes_branch | ~uses_feature[nodes])
                for takes_branch in (~goes_left, goes_left)
            ]
        )
    return (
        np.packbits(is_reachable, bitorder="little")
        .view("<u4")
        .reshape(len(bin_edges), -1)
    )
