"""Cover trees over a single block of integer vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), with bucketed leaves so that the base case is a matrix
product. The bound for a pair of nodes is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

# Sentinel score for an unfilled top-k slot. Real scores are clipped to stay above it.
EMPTY_SLOT = np.iinfo(np.int64).min

# The covering radius shrinks by at least this factor at each level.
_BASE = 1.3
# Relative tolerance added to the floating-point bounds, so that rounding never prunes a true neighbour.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as arrays: points in tree order, and each node's centre, radius, point range and child range."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
        float_points = points.astype(float)
        order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii = []
        children = []
        for centre, start, stop in nodes:
            members = order[start:stop]
            offsets = float_points[members] - float_points[centre]
            radii.append(np.linalg.norm(offsets, axis=1).max())
            first_child = len(nodes)
            if len(members) > leaf_size:
                clusters = _build_cover(offsets, radii[-1] / _BASE, leaf_size)
                position = start
                for child_centre, cluster in clusters:
                    nodes.append(
                        (members[child_centre], position, position + len(cluster))
                    )
                    position += len(cluster)
                order[start:stop] = members[
                    np.concatenate([cluster for _, cluster in clusters])
                ]
            children.append((first_child, len(nodes)))
        nodes = np.array(nodes)
        min_dtype = np.min_scalar_type(
            min(int(points.min(initial=0)), -int(points.max(initial=0)) - 1)
        )
        points = points.astype(min_dtype)
        return cls(
            ids[order],
            points[order],
            points[nodes[:, 0]],
            np.array(radii),
            nodes[:, 1:],
            np.array(children),
        )

    def below(self, node: int) -> np.ndarray:
        """Return the node's children, or the node itself if it is a leaf."""
        return (
            np.array([node]) if self.is_leaf(node) else np.arange(*self.children[node])
        )

    def is_leaf(self, node: int) -> bool:
        return self.children[node, 0] == self.children[node, 1]

    def span(self, node: int) -> slice:
        return slice(*self.spans[node])

    def to_bytes(self) -> bytes:
        with io.BytesIO() as stream:
            for array in vars(self).values():
                np.save(stream, array)
            return stream.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        with io.BytesIO(serialized) as stream:
            return cls(*(np.load(stream) for _ in fields(cls)))


def _build_cover(
    offsets: np.ndarray, radius: float, leaf_size: int
) -> list[tuple[int, np.ndarray]]:
    """Pick centres more than `radius` apart, starting at the origin, and assign each point to its nearest centre.

    Every point is within `radius` of its centre, but balls too small to justify a node are pooled into leaves.
    Points are also pooled if they are all identical.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_distances = sq_norms.copy()
    assignments = np.full(len(offsets), sq_norms.argmin())
    while min_sq_distances[farthest := min_sq_distances.argmax()] > radius**2:
        sq_distances = sq_norms - 2 * (offsets @ offsets[farthest]) + sq_norms[farthest]
        assignments[sq_distances < min_sq_distances] = farthest
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    is_pooled = (np.bincount(assignments)[assignments] <= leaf_size // 16) | (
        radius == 0
    )
    balls = [
        (centre, np.flatnonzero(assignments == centre))
        for centre in np.unique(assignments[~is_pooled])
    ]
    pool = np.flatnonzero(is_pooled)
    return balls + [
        (pool[start], pool[start : start + leaf_size])
        for start in range(0, len(pool), leaf_size)
    ]


class TopKNeighbours:
    """Tracks the running top-`k` `scores` and `ids` for each query in a tree. A query never matches its own id."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), EMPTY_SLOT)
        self.ids = np.zeros_like(self.scores)
        self.products_computed = 0

    def search(self, data: CoverTree) -> None:
        """Traverse both trees, highest bound first, pruning node pairs that cannot improve any query's top k."""
        stack = [(np.inf, 0, 0)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self.scores[self.queries.span(query_node), -1].min():
                continue
            if self.queries.is_leaf(query_node) and data.is_leaf(data_node):
                self._compare(self.queries.span(query_node), data, data.span(data_node))
                continue
            query_nodes = self.queries.below(query_node)
            data_nodes = data.below(data_node)
            bounds = self._bounds(query_nodes, data, data_nodes)
            rows, columns = np.unravel_index(bounds.argsort(axis=None), bounds.shape)
            stack += zip(bounds[rows, columns], query_nodes[rows], data_nodes[columns])

    def _bounds(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the inner product between points for each pair of query and data nodes."""
        left = self.queries.centres[query_nodes].astype(float)
        right = data.centres[data_nodes].astype(float)
        left_norms = np.linalg.norm(left, axis=1)
        right_norms = np.linalg.norm(right, axis=1)
        max_norm_products = np.outer(
            left_norms + self.queries.radii[query_nodes],
            right_norms + data.radii[data_nodes],
        )
        bounds = (
            _dot_products(left, right)
            + (1 + _TOLERANCE) * max_norm_products
            - np.outer(left_norms, right_norms)
        )
        return np.maximum(bounds, EMPTY_SLOT)

    def _compare(self, query_span: slice, data: CoverTree, data_span: slice) -> None:
        scores = _exact_dot_products(
            self.queries.points[query_span], data.points[data_span]
        )
        ids = data.ids[data_span]
        self.products_computed += scores.size
        scores[self.queries.ids[query_span, None] == ids] = EMPTY_SLOT
        is_candidate = scores >= self.scores[query_span, -1:]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = is_candidate.any(axis=0)
        if len(rows):
            scores = np.hstack(
                [self.scores[query_span][rows], scores[rows][:, columns]]
            )
            ids = np.hstack(
                [self.ids[query_span][rows], np.tile(ids[columns], (len(rows), 1))]
            )
            top_k_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
            self.scores[query_span][rows] = np.take_along_axis(
                scores, top_k_indices, axis=1
            )
            self.ids[query_span][rows] = np.take_along_axis(ids, top_k_indices, axis=1)


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    num_dims = min(left.shape[1], right.shape[1])
    return left[:, :num_dims] @ right[:, :num_dims].T


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products in float64 if every partial sum fits exactly, otherwise in arbitrary-precision integers."""
    float_left = left.astype(float)
    float_right = right.astype(float)
    if (
        np.abs(float_left).max(initial=0)
        * np.abs(float_right).max(initial=0)
        * left.shape[1]
        < 2**53
    ):
        return _dot_products(float_left, float_right).astype(np.int64)
    return (
        _dot_products(left.astype(object), right.astype(object))
        .clip(EMPTY_SLOT + 1, -EMPTY_SLOT - 1)
        .astype(np.int64)
    )
