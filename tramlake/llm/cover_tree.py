"""A cover tree over one block of vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), and the bound on inner products follows
Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import numpy as np

LEAF_POINTS = 32
_SCALE_STEP = 1.3
_MAX_CHILDREN = 32
_MATMUL_BATCH_SIZE = 256
_TOLERANCE = 1e-7
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _partition_points(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Cluster points around centres more than ``radius`` apart, listing each centre first.

    The first point is always a centre. In high dimensions nearly every point would become one, so
    a limited number are chosen farthest-first and the rest are assigned to the nearest centre.
    """
    offsets = points - points[0]
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(points), np.intp)
    centres = [0]
    while len(centres) < _MAX_CHILDREN and min_sq_dists.max() > radius**2:
        centre = int(min_sq_dists.argmax())
        sq_dists = sq_norms - 2 * (offsets @ offsets[centre]) + sq_norms[centre]
        assignments[sq_dists < min_sq_dists] = centre
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        centres.append(centre)
    assignments[centres] = -1
    return [
        np.append(centre, np.flatnonzero(assignments == centre)) for centre in centres
    ]


class CoverTree:
    """Nested bounding balls over integer vectors, reordered so each node is a contiguous range.

    A node's first vector is its centre, and its ``radius`` is the distance to its farthest vector.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        self.children = []
        for start, end in spans:
            members = order[start:end].copy()
            radii.append(_distances(points[members], points[members[0]]).max())
            first_child = len(spans)
            if len(members) > leaf_points and radii[-1] > 0:
                clusters = _partition_points(points[members], radii[-1] / _SCALE_STEP)
                order[start:end] = members[np.concatenate(clusters)]
                ends = start + np.cumsum([len(cluster) for cluster in clusters])
                spans.extend(zip([start, *ends[:-1]], ends))
            self.children.append(np.arange(first_child, len(spans)))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.start, self.end = np.array(spans).T
        self.radius, self.centre = np.array(radii), self.points[self.start]
        self.length = np.linalg.norm(self.centre, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])

    def rows_under(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the vectors covered by ``nodes``, in node order."""
        sizes = self.end[nodes] - self.start[nodes]
        return np.repeat(self.end[nodes] - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )

    def refined(self, nodes: np.ndarray, radius: float) -> np.ndarray:
        """Replace nodes with their descendants until each is a leaf or within ``radius``."""
        while (expand := ~self.is_leaf[nodes] & (self.radius[nodes] > radius)).any():
            nodes = np.concatenate(
                [nodes[~expand], *(self.children[node] for node in nodes[expand])]
            )
        return nodes


class DualTreeSearch:
    """Finds each query's top ``k`` inner products, breaking ties by the smaller id.

    ``products`` counts the inner products computed after pruning.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), _LOWEST)
        self.ids = np.full((len(queries.ids), k), _HIGHEST)
        self.products = 0
        query_norm_bound, data_norm_bound = (
            t.length[0] + t.radius[0] for t in (queries, data)
        )
        self._floats_are_exact = query_norm_bound * data_norm_bound < 2.0**52

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of the top-k matches."""
        data, root = self.data, np.zeros(1, np.intp)
        stack = [(root, root)]
        while stack:
            query_nodes, nodes = stack.pop()
            query_nodes = self.queries.refined(query_nodes, data.radius[nodes].max())
            bounds = self._bounds(query_nodes, nodes)
            is_candidate = bounds >= self._worst_kth(query_nodes)[:, None]
            query_mask = is_candidate.any(axis=1)
            data_mask = is_candidate.any(axis=0)
            self._score(query_nodes[query_mask], nodes[data_mask & data.is_leaf[nodes]])
            internal = np.flatnonzero(data_mask & ~data.is_leaf[nodes])
            if not len(internal):
                continue
            # Visit each query node's highest-bound data node first to raise the pruning threshold.
            is_best = internal[bounds[:, internal].argmax(axis=1)][
                :, None
            ] == np.arange(len(nodes))
            for mask in (is_candidate & ~is_best, is_candidate & is_best):
                stack.extend(
                    (query_nodes[mask[:, column]], data.children[nodes[column]])
                    for column in internal
                    if mask[:, column].any()
                )
        is_match = self.scores > _LOWEST
        return (
            self.queries.ids[np.nonzero(is_match)[0]],
            self.ids[is_match],
            self.scores[is_match],
        )

    def _bounds(self, query_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of query and data nodes."""
        queries, data = self.queries, self.data
        query_norm = queries.length[query_nodes]
        data_norm = data.length[nodes]
        norm_bound = np.outer(
            query_norm + queries.radius[query_nodes], data_norm + data.radius[nodes]
        )
        slack = norm_bound * (1 + _TOLERANCE) - np.outer(query_norm, data_norm)
        return np.maximum(
            queries.centre[query_nodes] @ data.centre[nodes].T + slack, _LOWEST
        )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self.queries.end[query_nodes] - self.queries.start[query_nodes]
        kth_scores = self.scores[self.queries.rows_under(query_nodes), -1]
        return np.minimum.reduceat(kth_scores, sizes.cumsum() - sizes)

    def _score(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        rows = self.queries.rows_under(query_nodes)
        columns = self.data.rows_under(leaves)
        self.products += len(rows) * len(columns)
        for start in range(0, len(columns), _MATMUL_BATCH_SIZE):
            batch = columns[start : start + _MATMUL_BATCH_SIZE]
            scores = self._inner_products(rows, batch)
            ids = self.data.ids[batch]
            if self.skip_own_id:
                scores[self.queries.ids[rows, None] == ids] = _LOWEST
            update_mask = scores.max(axis=1) >= self.scores[rows, -1]
            self._keep_best(rows[update_mask], scores[update_mask], ids)

    def _inner_products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        if self._floats_are_exact:
            return (self.queries.points[rows] @ self.data.points[columns].T).astype(
                np.int64
            )
        left = self.queries.vectors[rows]
        right = self.data.vectors[columns]
        exact_products = left.astype(object) @ right.astype(object).T
        return exact_products.clip(_LOWEST + 1, _HIGHEST).astype(np.int64)

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.k]
        self.ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[rows] = np.take_along_axis(scores, top_k, axis=1)
