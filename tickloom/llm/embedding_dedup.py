"""Cluster near-duplicate vectors with an exact range join over pivot-based Voronoi cells.

On the unit sphere, a cosine threshold is equivalent to a distance threshold ``r``. Each vector is assigned to the cell
of its nearest pivot. If two vectors in different cells are within ``r``, the triangle inequality puts one of them
within ``r / 2`` of the cell boundary, so a vector is only replicated to cells whose boundary is that close.

The vectors within ``r / 2`` of a pivot form its *core*. By the same inequality they all match, so a large group of near
duplicates is counted without pairwise comparison, and only vectors within ``3r / 2`` of the pivot can match them. The
core and the remainder of each cell are separate *zones*, which are joined independently in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tickloom.llm.batches import arrow_schema
from tickloom.llm.components import connected_components, union_components
from tickloom.llm.frames import (
    IDENTITY_KEY_TYPE,
    component_columns,
    identity_key,
    uniform,
)
from tickloom.llm.joins import salted_join
from tickloom.llm.scratch import materialize_result, scratch

_FEWEST_PIVOTS, _MOST_PIVOTS = 16, 4096
_MAX_ZONES = 2 * _MOST_PIVOTS
_SAMPLES_PER_PIVOT = 4
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 256, 1 << 20
# Widens every bound so that rounding errors can only add comparisons, never miss a match.
_TOLERANCE = 1e-7

_MATCHES_SCHEMA = f"vertex {IDENTITY_KEY_TYPE}, leader {IDENTITY_KEY_TYPE}, links long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    tile_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Match rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the
    smallest id in its connected component, null only if all ids are null) and ``kept`` (whether that is its own id).
    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of different
    lengths never match. Identical vectors match, including those in duplicate rows.

    Each side of a tile holds about ``tile_values`` elements. Larger tiles use more memory but replicate each vector
    fewer times. Neither the tile size nor ``seed`` affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    df = vectors.select(
        "vec_id",
        when(_is_valid_vector(col("embedding")), col("embedding")).alias("vector"),
    )
    with scratch(vectors) as save:
        aggregates = F.min(identity_key("vec_id", "vector")).alias("vertex"), F.count(
            "*"
        ).alias("copies")
        distinct = save(
            df.where("vector IS NOT NULL").groupBy("vector").agg(*aggregates)
        )
        count, dimensions = distinct.agg(
            F.count("*"), ceil(avg(size("vector")))
        ).first()
        tile_rows = max(tile_values // (dimensions or 1), 1)
        assignment = _assign_zones(
            distinct,
            _choose_pivots(distinct, count, threshold, tile_rows, seed),
            threshold,
        )
        assigned = save(
            distinct.withColumn("place", assignment).select(
                "vertex", "copies", "vector", "place.*"
            )
        )
        # Safe to broadcast: the pivot count is bounded and each pivot has at most two zones.
        zones = broadcast(save(_summarize_zones(assigned)))
        matches = save(
            _join_zones(assigned, zones, threshold, tile_rows).union(
                _link_cores(assigned, zones)
            )
        )

        degrees = matches.groupBy("vertex").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("vertex", "leader"), save)
        joined = distinct.join(degrees, "vertex", "left").join(
            components, "vertex", "left"
        )
        degree = coalesce("links", lit(0)) + col("copies") - 1
        lookup = joined.select(
            "vector",
            degree.alias("links"),
            coalesce("leader", "vertex").alias("leader"),
        )
        result = salted_join(
            df, "vector", save(lookup.where("links > 0")), "left", spread="vec_id"
        )
        n_links = coalesce("links", lit(0)).alias("n_links")
        return materialize_result(
            result.select(
                "vec_id", n_links, *component_columns(col("leader"), col("vec_id"))
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and the vector lengths. Rows are scaled by powers of two to keep squares finite."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


@dataclass(frozen=True)
class _Pivots:
    points: np.ndarray
    lengths: np.ndarray


def _choose_pivots(
    distinct: DataFrame, count: int, threshold: float, tile_rows: int, seed: int
) -> _Pivots:
    """Choose pivots from a bounded sample, targeting half a tile per cell. Matching vectors merge into a centroid."""
    num_pivots = min(max(2 * count // tile_rows, _FEWEST_PIVOTS), _MOST_PIVOTS)
    draw = uniform(seed, "vertex")
    sample_size = num_pivots * _SAMPLES_PER_PIVOT
    sample = (
        distinct.where(draw * count < 2 * sample_size)
        .orderBy(draw)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    matrix, lengths = _to_scaled_matrix(sample["vector"])
    points = _l2_normalize(matrix)
    unassigned = np.ones(len(matrix), bool)
    pivots = {}
    while unassigned.any() and len(pivots) < num_pivots:
        index = np.argmax(unassigned)
        is_match = (
            unassigned
            & (points @ points[index] >= threshold - _TOLERANCE)
            & (lengths == lengths[index])
        )
        pivots[index], unassigned = (
            _l2_normalize(points[is_match].sum(axis=0)),
            unassigned & ~is_match,
        )
    return _Pivots(np.array(list(pivots.values())), lengths[list(pivots)])


def _assign_zones(distinct: DataFrame, pivots: _Pivots, threshold: float) -> Column:
    """Return each vector's primary ``zone`` and replica zones (``visits``). Cell ``c`` has core zone ``2c + 1``."""
    broadcast_pivots = distinct.sparkSession.sparkContext.broadcast(pivots.points)
    pivot_lengths = pivots.lengths
    angle = math.acos(threshold)
    distance = math.sqrt(2 - 2 * threshold)

    def assign_batch(vectors: pa.Array) -> pa.Array:
        (matrix, lengths), points = _to_scaled_matrix(vectors), broadcast_pivots.value
        width = min(matrix.shape[1], points.shape[1])
        rows = np.arange(len(matrix))
        cosines = _l2_normalize(matrix)[:, :width] @ points[:, :width].T
        nearest_pivot = cosines.argmax(axis=1)
        max_cosine = cosines[rows, nearest_pivot]
        in_core = (max_cosine >= math.cos(angle / 2) + _TOLERANCE) & (
            lengths == pivot_lengths[nearest_pivot]
        )
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * points[nearest_pivot] @ points.T, 0)
        )
        cell_mask = (
            max_cosine[:, None] - cosines <= pivot_distances * distance / 2 + _TOLERANCE
        )
        cell_mask[rows, nearest_pivot] = ~in_core
        core_mask = cell_mask & (cosines >= math.cos(1.5 * angle) - _TOLERANCE)
        replica_rows, replica_zones = np.nonzero(
            np.stack([cell_mask, core_mask], axis=2).reshape(len(rows), -1)
        )
        offsets = np.searchsorted(replica_rows, np.arange(len(rows) + 1)).astype(
            np.int32
        )
        zones_per_row = pa.ListArray.from_arrays(
            offsets, replica_zones.astype(np.int32)
        )
        columns = [pa.array(2 * nearest_pivot + in_core, pa.int32()), zones_per_row]
        return pa.StructArray.from_arrays(columns, ["zone", "visits"])

    @arrow_udf("zone int, visits array<int>")
    def assign_zones_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_AT_ONCE):
                yield assign_batch(vectors[start : start + _ROWS_AT_ONCE])

    return assign_zones_udf("vector")


def _summarize_zones(assigned: DataFrame) -> DataFrame:
    members = assigned.groupBy(col("zone").alias("host")).agg(
        F.count("*").alias("residents"),
        F.sum("copies").alias("all_copies"),
        F.min("vertex").alias("first"),
    )
    replicas = (
        assigned.select(explode("visits").alias("host"))
        .groupBy("host")
        .agg(F.count("*").alias("visitors"))
    )
    return members.join(replicas, "host", "left")


def _link_cores(assigned: DataFrame, zones: DataFrame) -> DataFrame:
    members = assigned.where("zone % 2 = 1").join(zones, col("zone") == col("host"))
    return members.select(
        "vertex",
        col("first").alias("leader"),
        expr("all_copies - copies").alias("links"),
    )


def _join_zones(
    assigned: DataFrame, zones: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare each zone's replicas (``visitors``) with its members (``residents``) in a block nested-loop join."""
    schema = arrow_schema(_MATCHES_SCHEMA)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block = pmod(xxhash64("vertex"), ceil(col(side) / tile_rows))
        other_blocks = explode(sequence(lit(0), ceil(col(other_side) / tile_rows) - 1))
        return (
            df.join(zones, "host")
            .withColumn(side, block)
            .withColumn(other_side, other_blocks)
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        members = tile.filter(tile["visits"].is_valid())
        replicas = tile.filter(tile["visits"].is_null())
        if not len(members) or not len(replicas):
            return schema.empty_table()
        return pa.table(_compare(members, replicas, threshold), schema=schema)

    members_df = assign_tiles(
        assigned.withColumn("host", col("zone")), "residents", "visitors"
    )
    replicas_df = assigned.withColumn("host", explode("visits")).drop("visits")
    combined = members_df.unionByName(
        assign_tiles(replicas_df, "visitors", "residents"), allowMissingColumns=True
    )
    tiles = combined.drop("first", "all_copies").groupBy(
        "host", "residents", "visitors", size("vector")
    )
    return tiles.applyInArrow(join_tile, _MATCHES_SCHEMA)


def _compare(members: pa.Table, replicas: pa.Table, threshold: float) -> list:
    """Return the vertex, tile-local component root and match count of each matched row in a tile."""
    rows = pa.concat_tables([members, replicas])
    (matrix, _), vertices = (
        _to_scaled_matrix(rows["vector"]),
        rows["vertex"].combine_chunks(),
    )
    norms = np.linalg.norm(matrix, axis=1)
    zones = rows["zone"].to_numpy()
    copies = rows["copies"].to_numpy()
    ranks = np.argsort(
        np.lexsort([field.to_numpy() for field in reversed(vertices.flatten())])
    )
    replica_zones = members["visits"].combine_chunks()
    # Encode each (member, replica zone) pair as one integer, in ascending order, then append an upper sentinel.
    zone_keys = (
        pc.list_parent_indices(replica_zones).to_numpy() * _MAX_ZONES
        + replica_zones.flatten().to_numpy()
    )
    zone_keys = np.append(zone_keys, len(members) * _MAX_ZONES)

    points = _l2_normalize(matrix)
    roots = np.arange(len(rows))
    degrees = np.zeros(len(rows), np.int64)
    batch_size = max(_PAIRS_AT_ONCE // len(members), 1)
    for start in range(len(members), len(rows), batch_size):
        cosines = points[start : start + batch_size] @ points[: len(members)].T
        replica_idx, member_idx = np.divmod(
            np.flatnonzero(cosines >= threshold - _TOLERANCE), len(members)
        )
        cosine = cosines[replica_idx, member_idx]
        replica_idx = replica_idx + start
        # Recompute borderline cosines directly so the result does not depend on the matrix product's summation order.
        for pair in np.flatnonzero(cosine < threshold + _TOLERANCE):
            i, j = replica_idx[pair], member_idx[pair]
            cosine[pair] = math.fsum(matrix[i] * matrix[j]) / (norms[i] * norms[j])
        # Vectors replicated to each other's zones are compared twice. Count the pair where the replica ranks lower.
        reverse_key = member_idx * _MAX_ZONES + zones[replica_idx]
        compared_twice = (
            zone_keys[np.searchsorted(zone_keys, reverse_key)] == reverse_key
        )
        is_match = (cosine >= threshold) & (
            ~compared_twice | (ranks[replica_idx] < ranks[member_idx])
        )
        replica_idx = replica_idx[is_match]
        member_idx = member_idx[is_match]
        np.add.at(degrees, replica_idx, copies[member_idx])
        np.add.at(degrees, member_idx, copies[replica_idx])
        union_components(roots, replica_idx, member_idx)
    matched = np.flatnonzero(degrees)
    return [vertices.take(matched), vertices.take(roots[matched]), degrees[matched]]
