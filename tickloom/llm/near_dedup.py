"""Cluster near-duplicate documents with a chosen-path similarity join on MinHash tokens.

Spark deduplicates identical shingle sets, then builds the top levels of the trees (see ``chosen_paths``) using ids
only. Texts are shuffled only to nodes that contain documents from multiple clusters. A task splits such a node into
small leaves, compares all pairs in each leaf on the full sets, and emits at most one edge per document.

A large group of near duplicates lands in the same node on every path. The first pass therefore runs on a few trees and
randomly partitions large nodes, which connects such groups at linear cost. The second pass provides the recall
guarantee: it runs on all trees and drops no candidate pair within a node. It skips single-cluster nodes, splits large
multi-cluster nodes further in Spark, and compares the rest in tiles (pairs of blocks). A node with few documents is a
leaf and is never split, regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.batches import (
    arrow_schema,
    coalesce_batches,
    slice_by_bytes,
    make_text_udf,
    utf8_bytes,
)
from tickloom.llm.chosen_paths import ChosenPathForest
from tickloom.llm.components import connected_components
from tickloom.llm.frames import (
    IDENTITY_KEY_TYPE,
    component_columns,
    document_identity_key,
    total,
    temp_column_name,
)
from tickloom.llm.hashing import run_start_mask
from tickloom.llm.joins import salted_join
from tickloom.llm.scratch import Materializer, materialize_result, scratch
from tickloom.llm.shingles import ShingleSets

_LEVELS_PER_SHUFFLE = 3
_FIRST_PASS_TREES = 3
# Number of paths whose tiles may share one copy of their texts. Bounds per-task memory.
_PATHS_PER_TILE_GROUP = 13
# Per-document overhead added to the shingle count when sizing tasks. Bounds the number of short documents in a node.
_DOCUMENT_WEIGHT = 512

_MEMBERS_SCHEMA = f"node long, path long, doc {IDENTITY_KEY_TYPE}, leader {IDENTITY_KEY_TYPE}, weight long"
_EDGES_SCHEMA = f"vertex {IDENTITY_KEY_TYPE}, leader {IDENTITY_KEY_TYPE}"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle; a text that is null or has no words has no shingles and never matches. There are no false positives, and a
    pair exactly at the threshold is found with probability at least ``recall``. ``task_shingles`` bounds how much of a
    node a task processes at once.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    task_shingles: int = 1 << 19
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        ``kept`` is true if that is the row's own id, so duplicate rows get the same value.
        """
        return self._led(docs).select(
            "doc_id", "n_shingles", *component_columns(col("leader"), col("doc_id"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping one row with the smallest id per cluster. All columns are preserved."""
        key_col = temp_column_name()
        duplicates = (
            self._led(docs)
            .where(col("leader") != col("doc"))
            .select(col("doc").alias(key_col))
            .distinct()
        )
        retained = docs.withColumn(key_col, document_identity_key()).join(
            duplicates.hint("shuffle_hash"), key_col, "left_anti"
        )
        return retained.dropDuplicates([key_col]).drop(key_col)

    @property
    def forest(self) -> ChosenPathForest:
        """The chosen-path forest sized for the target recall."""
        return ChosenPathForest(
            Fraction(self.threshold).limit_denominator(10**6),
            self.recall,
            self.leaf_size,
            self.seed,
        )

    def _levels_from(self, level: int) -> range:
        return range(level, min(level + _LEVELS_PER_SHUFFLE, self.forest.depth))

    def _led(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``doc``, ``n_shingles`` and cluster root ``leader`` (null for an empty set)."""
        doc_key = document_identity_key().alias("doc")
        with scratch(docs) as materialize:
            signatures = materialize(
                docs.select("doc_id", doc_key, self._signature().alias("set")).select(
                    "doc_id", "doc", "set.*"
                )
            )
            distinct_sets = materialize(
                signatures.where("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("doc").alias("doc"))
            )
            weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
            representatives = signatures.join(
                distinct_sets.select("doc"), "doc", "left_semi"
            ).dropDuplicates(["doc"])
            assignments = materialize(representatives).select(
                "doc", weight, posexplode("nodes").alias("path", "node")
            )
            shared_nodes = materialize(
                assignments.groupBy("node").count().where("count > 1").select("node")
            )
            members = materialize(
                salted_join(
                    assignments, "node", shared_nodes, "left_semi", spread="doc"
                )
            )
            candidate_keys = members.select("doc").distinct().hint("shuffle_hash")
            texts = docs.select(doc_key, utf8_bytes("text").alias("text")).join(
                candidate_keys, "doc", "left_semi"
            )
            components = self._join(
                members, materialize(texts.dropDuplicates(["doc"])), materialize
            )
            digest_roots = materialize(
                _with_component_roots(distinct_sets, components).select(
                    "digest", "leader"
                )
            )
            clustered = salted_join(
                signatures, "digest", digest_roots, "left", spread="doc"
            )
            return materialize_result(
                clustered.select("doc_id", "doc", "n_shingles", "leader")
            )

    def _signature(self) -> Column:
        """Return a struct of the shingle set's size, its digest, and its node on each path through the top levels."""
        forest, levels = self.forest, self._levels_from(0)
        n_trees = forest.trees

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = ShingleSets.of(texts, self.shingle_words)
            padded_sets = ShingleSets(
                [
                    shingles if len(shingles) else np.zeros(1, np.uint64)
                    for shingles in sets.members
                ]
            )
            nodes_by_path = forest.descend(
                padded_sets,
                dict.fromkeys(range(n_trees), np.zeros(len(texts), np.uint64)),
                levels,
            )
            nodes = np.stack(list(nodes_by_path.values()), axis=1).view(np.int64)
            offsets = np.arange(0, nodes.size + 1, len(nodes_by_path), np.int32)
            digests = pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets.members],
                pa.binary(),
            )
            columns = [
                pa.array(sets.sizes),
                digests,
                pa.ListArray.from_arrays(offsets, nodes.ravel()),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "nodes"]
            )

        return make_text_udf(
            compute_signatures, "n_shingles long, digest binary, nodes array<long>"
        )(utf8_bytes("text"))

    def _join(
        self, members: DataFrame, texts: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Run both similarity join passes on the nodes of the top levels and return the connected components."""
        level = self._levels_from(0).stop
        first_pass = members.where(
            col("path") < _FIRST_PASS_TREES * self.forest.paths(level)
        )
        first_pass = first_pass.withColumn("leader", col("doc"))
        block_id = pmod(
            xxhash64("node", "doc"),
            self._blocks(col("main_weight") + col("other_weight")),
        )
        blocks = salted_join(
            first_pass, "node", materialize(self._mixed_nodes(first_pass)), spread="doc"
        ).withColumn("tile", block_id)
        components = connected_components(
            self._compare(blocks, texts, level, materialize), materialize
        )

        members = materialize(_with_component_roots(members, components))
        edges = components.limit(0)
        while True:
            nodes = materialize(self._mixed_nodes(members))
            can_branch = ~col("is_leaf") & lit(level < self.forest.depth)
            too_large = can_branch & (col("other_weight") > self.task_shingles)
            ready_members = salted_join(
                members, "node", nodes.where(~too_large), spread="doc"
            )
            tiles = ready_members.withColumn("tile", explode(self._tiles()))
            edges = edges.union(self._compare(tiles, texts, level, materialize))
            if nodes.where(too_large).isEmpty():
                break
            levels = self._levels_from(level)
            members_to_split = salted_join(
                members, "node", nodes.where(too_large), "left_semi", spread="doc"
            )
            members = materialize(self._branch(members_to_split, texts, levels))
            level = levels.stop
        edges = materialize(edges)
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges), materialize)
        )

    def _mixed_nodes(self, members: DataFrame) -> DataFrame:
        """Return multi-cluster nodes with their heaviest cluster ``main``, its weight, and the weight of the rest.

        Leaves that contain the same documents are deduplicated. The remaining leaf represents all their paths, so a
        node with ``is_leaf`` set must be compared exhaustively.
        """
        cluster_stats = members.groupBy("node", "leader").agg(
            F.sum("weight").alias("weight"),
            count("*").alias("size"),
            bit_xor(xxhash64("doc")).alias("roster"),
        )
        is_leaf = F.sum("size") <= self.leaf_size
        nodes = cluster_stats.groupBy("node").agg(
            F.max(struct("weight", "leader"))["leader"].alias("main"),
            F.max("weight").alias("main_weight"),
            (F.sum("weight") - F.max("weight")).alias("other_weight"),
            is_leaf.alias("is_leaf"),
            when(is_leaf, bit_xor("roster")).otherwise(col("node")).alias("roster"),
        )
        mixed_nodes = nodes.where("other_weight > 0").groupBy(
            "main", "main_weight", "other_weight", "is_leaf", "roster"
        )
        return mixed_nodes.agg(F.min("node").alias("node")).select(
            "node", "main", "main_weight", "other_weight", "is_leaf"
        )

    def _blocks(self, weight: Column) -> Column:
        """Return the block count for ``weight``, rounded up to a power of two so similar nodes partition alike."""
        return F.pow(2, ceil(log2(ceil(weight / self.task_shingles)))).cast("long")

    def _tiles(self) -> Column:
        """Return a member's tile ids. A tile pairs two blocks of a node; pairs within the main cluster are skipped."""
        n_other_blocks = self._blocks(col("other_weight"))
        n_main_blocks = self._blocks(col("main_weight"))

        def get_tile_ids(block: Column, n_blocks: Column) -> Column:
            paired_blocks = F.filter(
                sequence(lit(0), n_blocks - 1), lambda other: other != block
            )
            return transform(
                paired_blocks,
                lambda other: least(block, other)
                + greatest(block, other) * n_other_blocks,
            )

        main_tiles = get_tile_ids(
            n_other_blocks + pmod(xxhash64("doc"), n_main_blocks), n_other_blocks
        )
        other_tiles = get_tile_ids(
            pmod(xxhash64("doc"), n_other_blocks), n_other_blocks + n_main_blocks
        )
        return when(col("leader") == col("main"), main_tiles).otherwise(other_tiles)

    def _branch(self, members: DataFrame, texts: DataFrame, levels: range) -> DataFrame:
        """Split nodes through ``levels`` and return the members of the resulting descendant nodes."""
        forest = self.forest
        schema = arrow_schema(_MEMBERS_SCHEMA)

        def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_bytes(batch["text"])
            ):
                encoded_texts = chunk["text"].dictionary_encode()
                sets = ShingleSets.of(
                    encoded_texts.dictionary, self.shingle_words
                ).take(encoded_texts.indices.to_numpy())
                paths = chunk["path"].to_numpy()
                parents = chunk["node"].to_numpy().view(np.uint64)
                for path in np.unique(paths).tolist():
                    indices = np.flatnonzero(paths == path)
                    passthrough_cols = (
                        chunk.select(["doc", "leader", "weight"]).take(indices).columns
                    )
                    for child, nodes in forest.descend(
                        sets.take(indices), {path: parents[indices]}, levels
                    ).items():
                        yield pa.record_batch(
                            [
                                nodes.view(np.int64),
                                np.full(len(indices), child),
                                *passthrough_cols,
                            ],
                            schema=schema,
                        )

        return members.join(texts, "doc").mapInArrow(
            lambda batches: coalesce_batches(split_nodes(batches)), _MEMBERS_SCHEMA
        )

    def _compare(
        self, tiles: DataFrame, texts: DataFrame, level: int, materialize: Materializer
    ) -> DataFrame:
        """Return edges between the clusters of similar documents in each tile. Each task handles many tile groups."""
        forest = self.forest
        schema = arrow_schema(_EDGES_SCHEMA)

        def find_edges(group: pa.Table) -> pa.Table:
            labels = group["leader"].combine_chunks()
            assignments = group["places"].combine_chunks()
            sets = ShingleSets.of(group["text"].combine_chunks(), self.shingle_words)
            keys = np.stack([field.to_numpy() for field in labels.flatten()], axis=1)
            _, first_indices, vertices = np.unique(
                keys, return_index=True, return_inverse=True, axis=0
            )
            tile_ids, paths = (
                field.to_numpy() for field in assignments.flatten().flatten()
            )
            roots = np.arange(len(first_indices))
            doc_indices = assignments.value_parent_indices().to_numpy()
            order = np.argsort(tile_ids)
            for indices in np.split(
                order, np.flatnonzero(run_start_mask(tile_ids[order]))[1:]
            ):
                forest.link(
                    sets.take(doc_indices[indices]),
                    vertices[doc_indices[indices]],
                    roots,
                    level,
                    int(paths[indices[0]]),
                )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.table(
                [
                    labels.take(first_indices[non_roots]),
                    labels.take(first_indices[roots[non_roots]]),
                ],
                schema=schema,
            )

        tile_groups = materialize(_group_tiles(tiles, self.task_shingles))
        n_buckets = 2 * total(tile_groups, "weight") // self.task_shingles + 1
        return (
            tile_groups.join(texts, "doc")
            .groupBy(pmod("parcel", lit(n_buckets)))
            .applyInArrow(find_edges, _EDGES_SCHEMA)
        )


def _group_tiles(tiles: DataFrame, task_shingles: int) -> DataFrame:
    """Group heavily overlapping tiles so that each document is shuffled once per group, with its tiles in ``places``.

    A cluster shares tiles with its neighbours on many paths. Those tiles usually have the same minimum member hash,
    which determines the group key ``parcel``. Only members in exactly one tile of their node count towards the minimum,
    so a group has at most one tile per path. Long documents leave many blocks empty; tiles left with a single cluster
    cannot produce edges and are dropped before the join with the texts.
    """
    tiles = tiles.withColumn("tile", xxhash64("node", "tile"))
    tile_window = Window.partitionBy("tile")
    in_one_tile = (col("leader") == col("main")) & (
        col("other_weight") <= task_shingles
    )
    min_hash = F.min(when(in_one_tile, xxhash64("doc"))).over(tile_window)
    group_key = xxhash64(
        coalesce(min_hash, "tile"), floor(col("path") / _PATHS_PER_TILE_GROUP)
    )
    keyed_tiles = tiles.withColumns(
        {
            "parcel": group_key,
            "is_mixed": F.min("leader").over(tile_window)
            != F.max("leader").over(tile_window),
        }
    )
    grouped = keyed_tiles.where("is_mixed").groupBy("parcel", "doc", "leader", "weight")
    return grouped.agg(collect_list(struct("tile", "path")).alias("places"))


def _with_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("vertex", "doc"), "doc", "left")
    return joined.withColumn("leader", coalesce("leader", "doc"))
