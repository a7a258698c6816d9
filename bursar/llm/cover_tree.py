"""Exact maximum inner product search (MIPS) between two sets of vectors, using dual cover tree traversal.

Uses the bound from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). For a query ball
with centre q and radius r, and a data ball with centre x and radius s, no inner product exceeds
q.x + r|x| + s|q| + rs. The pair is pruned if this is below the lowest k-th best score of those queries.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np

from bursar.llm.arrays import lengths_to_offsets, concat_ranges

# A child's covering radius is its parent's radius divided by this base.
_BASE = 2.0
# In high dimensions, nearly every point can need its own ball, so candidate centres are evaluated in batches.
_CENTRE_BATCH_SIZE = 64
_MAX_DEPTH = 32
# Radii have rounding error, so bounds are padded by this fraction of the largest possible inner product.
_TOLERANCE = 1e-6
_SCORE_BATCH_SIZE = 2**17


class CoverTree:
    """Cover tree over a set of points. Nodes are integer IDs, the root is 0, and leaves can hold multiple points.

    A node's first child shares its centre (nesting), each point is assigned to the nearest child (covering),
    and child centres are at least as far apart as any point is from its assigned centre (separation).
    Each node has as many children as are needed to cover its points at half its radius.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points, self.leaf_size = points, leaf_size
        self._order = np.arange(len(points))
        sq_norms = np.einsum("ij,ij->i", points, points)
        nodes = [(0, 0, len(points), 0)]
        radii, first_children, child_counts = [], [], []
        for centre, start, size, depth in nodes:
            rows = self._order[start : start + size]
            radius, centres, nearest = _compute_cover(
                points, sq_norms, rows, centre, size > leaf_size and depth < _MAX_DEPTH
            )
            radii.append(radius)
            first_children.append(len(nodes))
            child_counts.append(len(centres) if len(centres) > 1 else 0)
            if len(centres) > 1:
                rows[:] = rows[np.argsort(nearest, kind="stable")]
                for child_centre, child_size in zip(centres, np.bincount(nearest)):
                    nodes.append((child_centre, start, child_size, depth + 1))
                    start += child_size
        centre_rows, self._starts, self.sizes, _ = np.array(nodes).T
        self.centres = points[centre_rows]
        self.norms = np.sqrt(sq_norms[centre_rows])
        self.radii = np.array(radii)
        self._first_children = np.array(first_children)
        self._child_counts = np.array(child_counts)
        self.is_leaf = self._child_counts == 0

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the child IDs of the given nodes."""
        return concat_ranges(self._first_children[nodes], self._child_counts[nodes])

    def rows(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the row indices of all points in the given nodes' subtrees."""
        return self._order[concat_ranges(self._starts[nodes], self.sizes[nodes])]


def _compute_cover(
    points: np.ndarray,
    sq_norms: np.ndarray,
    rows: np.ndarray,
    centre: int,
    should_split: bool,
) -> tuple[float, list[int], np.ndarray]:
    """Return the radius of `rows` around `centre`, the covering centres, and each row's nearest centre index.

    If `should_split` is false, `centre` is the only covering centre.
    """

    def squared_distances(
        left: np.ndarray, right: np.ndarray | list[int]
    ) -> np.ndarray:
        return (
            points[left] @ (-2 * points[right]).T
            + sq_norms[left, None]
            + sq_norms[right]
        )

    sq_dists = np.where(
        rows == centre, 0, squared_distances(rows, [centre])[:, 0].clip(min=0)
    )
    radius = np.sqrt(sq_dists.max())
    sq_child_radius = sq_dists.max() / _BASE**2
    centres = [centre]
    nearest = np.zeros(len(rows), np.int64)
    while should_split and len(uncovered := np.flatnonzero(sq_dists > sq_child_radius)):
        farthest = uncovered[
            np.argsort(-sq_dists[uncovered])[: min(len(centres), _CENTRE_BATCH_SIZE)]
        ]
        is_too_close = np.tril(
            squared_distances(rows[farthest], rows[farthest]) <= sq_child_radius, -1
        ).any(axis=1)
        new_centres = farthest[~is_too_close]
        sq_dists[new_centres], nearest[new_centres] = 0, len(centres) + np.arange(
            len(new_centres)
        )
        remaining = np.flatnonzero(sq_dists)
        new_sq_dists = squared_distances(rows[remaining], rows[new_centres])
        best = new_sq_dists.argmin(axis=1)
        min_sq_dists = new_sq_dists[np.arange(len(remaining)), best].clip(min=0)
        closer = min_sq_dists < sq_dists[remaining]
        sq_dists[remaining[closer]], nearest[remaining[closer]] = (
            min_sq_dists[closer],
            len(centres) + best[closer],
        )
        centres.extend(rows[new_centres])
    return radius, centres, nearest


def _children_larger_than(tree: CoverTree, size: int, node: int) -> np.ndarray:
    children = tree.children([node])
    return children[tree.sizes[children] > size]


class DualTreeSearch:
    """Find each query's top-`k` `scores` and their `ids`, in descending score order with ties broken by lowest ID.

    A query never matches its own ID in `query_ids`. If it has fewer than `k` candidates, scores are padded with -inf.
    `products` counts the query-data inner products evaluated, excluding those used to compute bounds.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        data_ids: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
    ):
        self._queries = queries
        self._data = data
        self._data_ids = data_ids
        self._own_ids = query_ids
        self._k = k
        self.scores = np.full((len(queries.points), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.products = 0
        # Lower bound on each query's k-th best score.
        self._floors = np.full(len(queries.points), -np.inf)
        self._ample_children = cache(partial(_children_larger_than, data, k))
        for query_leaf in np.flatnonzero(queries.is_leaf):
            self._seed(query_leaf)
        self._descend(np.array([0]), np.array([0]))

    def _seed(self, query_leaf: int) -> None:
        """Seed a query leaf's lower bounds by greedy descent of the data tree, so pruning can start at the roots."""
        data_node = 0
        while len(candidates := self._ample_children(data_node)):
            data_node = candidates[
                (
                    self._data.centres[candidates] @ self._queries.centres[query_leaf]
                ).argmax()
            ]
        query_rows = self._queries.rows([query_leaf])
        scores = self._score(query_rows, self._data.rows([data_node])[: 8 * self._k])
        if scores.shape[1] >= self._k:
            self._floors[query_rows] = np.partition(scores, -self._k, axis=1)[
                :, -self._k
            ]

    def _descend(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Search `data_nodes` for one query node or a batch of sibling leaves, expanding each pair's larger ball."""
        queries, data = self._queries, self._data
        at_leaves = queries.is_leaf[query_nodes].all()
        lower_bounds = self._worst(query_nodes)
        while True:
            upper_bounds = self._bounds(query_nodes, data_nodes)
            keep_mask = (upper_bounds >= lower_bounds).any(axis=1)
            data_nodes = data_nodes[keep_mask]
            expand_mask = ~data.is_leaf[data_nodes] & (
                at_leaves | (data.radii[data_nodes] > queries.radii[query_nodes].max())
            )
            if not expand_mask.any():
                break
            data_nodes = np.concatenate(
                [data_nodes[~expand_mask], data.children(data_nodes[expand_mask])]
            )
        if at_leaves:
            self._scan(query_nodes, data_nodes, upper_bounds[keep_mask])
        children = queries.children(query_nodes)
        for child in children[~queries.is_leaf[children]]:
            self._descend(np.array([child]), data_nodes)
        # Batch small leaves together; each keeps its own bounds.
        query_leaves = children[queries.is_leaf[children]]
        batch_ids = lengths_to_offsets(queries.sizes[query_leaves])[:-1] // max(
            queries.leaf_size, 1
        )
        for batch_id in np.unique(batch_ids):
            self._descend(query_leaves[batch_ids == batch_id], data_nodes)

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return the minimum lower bound among the queries in each node."""
        starts = lengths_to_offsets(self._queries.sizes[query_nodes])[:-1]
        return np.minimum.reduceat(
            self._floors[self._queries.rows(query_nodes)], starts
        )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return inner product upper bounds, with one row per data node and one column per query node."""
        q_norms = self._queries.norms[query_nodes]
        q_radii = self._queries.radii[query_nodes]
        x_norms = self._data.norms[data_nodes]
        x_radii = self._data.radii[data_nodes]
        centre_dots = (
            self._data.centres[data_nodes] @ self._queries.centres[query_nodes].T
        )
        slack = _TOLERANCE * (q_norms + q_radii)
        return centre_dots + np.column_stack([x_norms, x_radii]) @ np.array(
            [q_radii + slack, q_norms + q_radii + slack]
        )

    def _scan(
        self, query_nodes: np.ndarray, data_leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score data leaves in descending order of upper bound, pruning the rest as the lower bounds tighten."""
        query_rows = self._queries.rows(query_nodes)
        scan_order = np.argsort(-upper_bounds.max(axis=1))
        chunk_size = max(_SCORE_BATCH_SIZE // len(query_rows), self._k)
        num_scanned = 0
        while len(batch := scan_order[num_scanned : 2 * num_scanned + 2]):
            keep_mask = (upper_bounds[batch] >= self._worst(query_nodes)).any(axis=1)
            data_rows = self._data.rows(data_leaves[batch[keep_mask]])
            for start in range(0, len(data_rows), chunk_size):
                self._merge(query_rows, data_rows[start : start + chunk_size])
            num_scanned += len(batch)

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        scores = self._queries.points[query_rows] @ self._data.points[data_rows].T
        self.products += scores.size
        if self._own_ids is not None:
            scores[self._own_ids[query_rows, None] == self._data_ids[data_rows]] = (
                -np.inf
            )
        return scores

    def _merge(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = np.hstack(
            [self.scores[query_rows], self._score(query_rows, data_rows)]
        )
        ids = np.hstack(
            [
                self.ids[query_rows],
                np.broadcast_to(
                    self._data_ids[data_rows], (len(query_rows), len(data_rows))
                ),
            ]
        )
        kth_scores = np.partition(scores, -self._k, axis=1)[:, -self._k]
        query_idx, candidate_idx = np.nonzero(scores >= kth_scores[:, None])
        scores = scores[query_idx, candidate_idx]
        ids = ids[query_idx, candidate_idx]
        starts = np.searchsorted(query_idx, np.arange(len(query_rows)))
        top_k_idx = np.lexsort((ids, -scores, query_idx))[
            starts[:, None] + np.arange(self._k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
        self._floors[query_rows] = np.maximum(self._floors[query_rows], kth_scores)
