"""A vantage-point tree for maximum inner product search over one shard of vectors.

An extra coordinate maps all vectors onto a sphere, where a query's nearest point is also the one
with the largest inner product (Bachrach et al., 2014). The tree indexes these augmented points, for
which the triangle inequality holds (Yianilos, 1993). Queries traverse the tree as a batch, so each
step is a single matrix multiplication.
"""

from dataclasses import dataclass

import numpy as np

NO_NEIGHBOUR_ID = np.iinfo(np.int64).max

# Allow for rounding errors so that neither pruning nor prefiltering drops a tie.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-12
_PRODUCTS_PER_BATCH = 1 << 21
_HOME_NODE_SIZE_FACTOR = 8


@dataclass(frozen=True)
class _Node:
    """A leaf, or an internal node with each child's min and max distance from its vantage point."""

    members: np.ndarray
    vantage: np.ndarray | None = None
    shells: tuple[tuple[float, float], ...] = ()
    halves: tuple["_Node", ...] = ()


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def _distances(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ vantage[: points.shape[1]], 0))


class VantagePointTree:
    """An index of finite, non-zero vectors with unique ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.ids, self.vectors = ids, vectors
        norms = _l2_norms(vectors)
        self.radius = norms.max()
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0))
        points = np.column_stack([vectors / self.radius, extra_coordinate])
        self.root = _build_subtree(points, np.argsort(ids), leaf_size)


def _build_subtree(points: np.ndarray, members: np.ndarray, leaf_size: int) -> _Node:
    if len(members) <= leaf_size:
        return _Node(members)
    # The last member is farthest from the parent's vantage point, so near a corner of the space.
    vantage = points[members[-1]].copy()
    distances = _distances(points[members], vantage)
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    distance_bounds = tuple(
        (distances[half[0]], distances[half[-1]]) for half in halves
    )
    children = tuple(
        _build_subtree(points, members[half], leaf_size) for half in halves
    )
    return _Node(members, vantage, distance_bounds, children)


class KnnSearch:
    """Find each query's top ``k`` ``ids`` and ``scores``, by descending score then ascending id.

    A subtree is pruned if ``factor`` times its distance lower bound exceeds the current k-th best
    distance. A factor of 1 gives an exact search. With a larger one, each neighbour returned is at
    most ``factor`` times as far away as the true one. Unfilled slots hold ``NO_NEIGHBOUR_ID``.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        norms = _l2_norms(queries)
        self._directions = queries / norms[:, None]
        self._largest_scores = norms * tree.radius
        self.ids = np.full((len(queries), k), NO_NEIGHBOUR_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0
        self._homes = np.full(len(queries), -1)
        self._go_home(tree.root, np.arange(len(queries)))
        self._explore(tree.root, np.arange(len(queries)))

    def _gaps(self, node: _Node, active: np.ndarray) -> list[np.ndarray]:
        """Return triangle-inequality lower bounds on each query's distance to each child."""
        distances = _distances(self._directions[active], node.vantage)
        return [
            np.maximum(min_dist - distances, distances - max_dist)
            for min_dist, max_dist in node.shells
        ]

    def _go_home(self, node: _Node, active: np.ndarray) -> None:
        """Seed each query's top-k from its closest subtree to get a tight pruning bound."""
        if (
            node.halves
            and len(node.members) > _HOME_NODE_SIZE_FACTOR * self.ids.shape[1]
        ):
            inner_is_closer = np.less_equal(*self._gaps(node, active))
            for child, mask in zip(node.halves, (inner_is_closer, ~inner_is_closer)):
                if mask.any():
                    self._go_home(child, active[mask])
        else:
            self._homes[active] = id(node)
            self._scan(node.members, active)

    def _explore(self, node: _Node, active: np.ndarray) -> None:
        active = active[self._homes[active] != id(node)]
        if not node.halves:
            self._scan(node.members, active)
            return
        for child, lower_bounds in zip(node.halves, self._gaps(node, active)):
            cosines = self.scores[active, -1] / self._largest_scores[active]
            search_radii = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            if (
                mask := (lower_bounds - _DISTANCE_TOLERANCE) * self._factor
                <= search_radii
            ).any():
                self._explore(child, active[mask])

    def _scan(self, leaf: np.ndarray, active: np.ndarray) -> None:
        """Prefilter a leaf with one fast matrix product, then score candidates in a fixed order."""
        self.compared += len(leaf) * len(active)
        ids = self._tree.ids[leaf]
        vectors = self._tree.vectors[leaf]
        thresholds = (
            self.scores[active, -1] - _PRODUCT_TOLERANCE * self._largest_scores[active]
        )
        query_idx, member_idx = np.nonzero(
            self._queries[active] @ vectors.T >= thresholds[:, None]
        )
        not_self = ids[member_idx] != self._query_ids[active[query_idx]]
        query_idx = active[query_idx[not_self]]
        member_idx = member_idx[not_self]
        step = max(_PRODUCTS_PER_BATCH // vectors.shape[1], 1)
        for start in range(0, len(query_idx), step):
            rows = query_idx[start : start + step]
            cols = member_idx[start : start + step]
            self._admit(
                rows, ids[cols], (self._queries[rows] * vectors[cols]).sum(axis=1)
            )

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k results. Candidates must be sorted by ``query_idx``."""
        rows, starts, counts = np.unique(
            query_idx, return_index=True, return_counts=True
        )
        k = self.ids.shape[1]
        pad_width = ((0, 0), (0, counts.max()))
        all_ids = np.pad(self.ids[rows], pad_width, constant_values=NO_NEIGHBOUR_ID)
        all_scores = np.pad(self.scores[rows], pad_width, constant_values=-np.inf)
        row_idx = np.repeat(np.arange(len(rows)), counts)
        col_idx = k + np.arange(len(query_idx)) - starts[row_idx]
        all_ids[row_idx, col_idx], all_scores[row_idx, col_idx] = ids, scores
        top_k_idx = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.ids[rows] = np.take_along_axis(all_ids, top_k_idx, axis=1)
        self.scores[rows] = np.take_along_axis(all_scores, top_k_idx, axis=1)
