"""Random trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree edge buckets sets by their MinHash under that edge's hash function, so two sets collide with probability
equal to their Jaccard similarity. The number of paths grows by a factor of 1 / threshold per level, so a pair at the
threshold keeps colliding on about one path while less similar pairs are pruned.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from tickloom.llm.components import union_components
from tickloom.llm.hashing import GOLDEN_GAMMA, run_start_mask, mix64
from tickloom.llm.shingles import ShingleSets

_MAX_PATHS_PER_TREE = 16
_MAX_LEVELS = 12


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized so that a pair at ``threshold`` shares a leaf with probability ``recall``."""

    threshold: Fraction
    recall: float
    leaf_size: int
    seed: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def paths(self, level: int) -> int:
        """Return the number of paths from a tree's root to ``level``."""
        return 2 ** math.floor(-level * math.log2(self.threshold))

    @property
    def depth(self) -> int:
        """The maximum depth, at which every node is a leaf regardless of its size."""
        levels_within_limit = (
            level
            for level in range(1, _MAX_LEVELS + 1)
            if self.paths(level) <= _MAX_PATHS_PER_TREE
        )
        return max(levels_within_limit, default=1)

    @property
    def trees(self) -> int:
        """The number of trees, derived from the probability that a pair at the threshold collides at maximum depth."""
        survival_prob = 1.0
        for level in reversed(range(self.depth)):
            survival_prob = 1 - (1 - self.threshold * survival_prob) ** len(
                self._children(level, 0)
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-survival_prob))
        )

    def descend(
        self, sets: ShingleSets, nodes: dict[int, np.ndarray], levels: range
    ) -> dict[int, np.ndarray]:
        """Hash non-empty sets into child nodes through ``levels``. ``nodes`` maps each path to the sets' node ids."""
        sizes = sets.sizes
        shingles = np.concatenate(sets.members).astype(np.uint32)
        set_offsets = sizes.cumsum() - sizes
        permuted = np.empty_like(shingles)
        for level in levels:
            parents, nodes = nodes, {}
            for path, parent_ids in parents.items():
                for child_path in self._children(level, path):
                    edge_hash = xxhash.xxh3_64_intdigest(
                        f"{self.seed} {level} {child_path}".encode()
                    )
                    np.multiply(shingles, np.uint32(edge_hash >> 32 | 1), out=permuted)
                    nodes[child_path] = mix64(
                        (parent_ids ^ np.uint64(edge_hash)) * GOLDEN_GAMMA
                        + np.minimum.reduceat(permuted, set_offsets)
                    )
        return nodes

    def link(
        self,
        sets: ShingleSets,
        vertices: np.ndarray,
        roots: np.ndarray,
        level: int,
        path: int,
    ) -> None:
        """Union the ``vertices`` of similar sets in a node and its descendants, updating ``roots`` in place."""

        def all_connected(members: np.ndarray) -> bool:
            return bool((roots[members] == roots[members[0]]).all())

        if len(vertices) > self.leaf_size and not all_connected(vertices):
            # Branching would not separate near-identical sets, but comparing with their centre links them in one pass.
            union_components(
                roots,
                *(
                    vertices[indices]
                    for indices in sets.similar_to_centre(self.threshold)
                ),
            )
        if all_connected(vertices):
            return
        if len(vertices) <= self.leaf_size or level >= self.depth:
            union_components(
                roots,
                *(vertices[indices] for indices in sets.similar_pairs(self.threshold)),
            )
            return
        current_nodes = {path: np.zeros(len(vertices), np.uint64)}
        for child_path, node_ids in self.descend(
            sets, current_nodes, range(level, level + 1)
        ).items():
            order = np.argsort(node_ids)
            for rows in np.split(
                order, np.flatnonzero(run_start_mask(node_ids[order]))[1:]
            ):
                if len(rows) > 1:
                    self.link(
                        sets.take(rows), vertices[rows], roots, level + 1, child_path
                    )

    def _children(self, level: int, path: int) -> range:
        fan_out = self.paths(level + 1) // self.paths(level)
        return range(path * fan_out, (path + 1) * fan_out)
