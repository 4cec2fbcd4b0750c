"""Cover tree for a block of vectors, with dual-tree maximum inner product search.

Each node's centre is one of its points, and all its points lie within its covering radius. The
child centres, which include the parent's centre, form an epsilon-net: they cover the node's points
at a smaller radius and are at least that far apart. The search follows Curtin and Ram,
"Dual-tree fast exact max-kernel search" (2014).
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The radius halves at each level, or shrinks less if halving would exceed this many children.
MAX_CHILDREN = 8
# Maximum leaf size. Pairs of leaves are scored by matrix multiplication.
LEAF_POINTS = 64
# Relative tolerance added to bounds, so that rounding errors never prune a valid candidate.
ROUNDING_TOLERANCE = 1e-9


def farthest_first(
    points: np.ndarray, max_centres: int, radius: float = 0.0
) -> tuple[list[int], np.ndarray]:
    """Pick centres farthest-first from point 0; return their indices and the point assignments."""
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    min_distances = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < max_centres and min_distances.max() > radius:
        centres.append(int(min_distances.argmax()))
        distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, distances)
    return centres, assignments


def score_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one ball and each other ball."""
    norm = np.linalg.norm(centre)
    norms = np.linalg.norm(centres, axis=1)
    max_norm_products = (norm + radius) * (norms + radii)
    return (
        centres @ centre + max_norm_products * (1 + ROUNDING_TOLERANCE) - norm * norms
    )


@dataclass(frozen=True)
class CoverTree:
    """Cover tree whose nodes are contiguous ranges of points, centre first. Node 0 is the root."""

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more points."""
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        nodes = []
        while len(nodes) < len(ranges):
            start, size = ranges[len(nodes)]
            indices = order[start : start + size]
            radius = np.linalg.norm(points[indices] - points[indices[0]], axis=1).max()
            child_sizes = np.empty(0, np.int64)
            if size > LEAF_POINTS:
                centres, assignments = farthest_first(
                    points[indices], MAX_CHILDREN, radius / 2
                )
                if len(centres) == 1:
                    assignments = np.arange(size) // LEAF_POINTS
                indices[:] = indices[
                    np.lexsort((~np.isin(np.arange(size), centres), assignments))
                ]
                child_sizes = np.bincount(assignments)
            nodes.append((start, size, radius, len(ranges), len(child_sizes)))
            ranges += zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes)
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        """Deserialise a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialise the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def ball(self, nodes: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and covering radius of one or more nodes."""
        return self.points[self.start[nodes]], self.radius[nodes]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return _expand_ranges(self.start[nodes], self.size[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return _expand_ranges(self.first_child[nodes], self.n_children[nodes])


def search(
    queries: CoverTree, data: CoverTree, k: int, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, data ids and scores for each query's top ``k`` at or above its threshold.

    ``thresholds`` holds a known kth-best score for each query, or negative infinity, and is updated
    in place. A node pair is pruned once its upper bound is below the lowest threshold under its
    query node. Pairs with the same id are excluded, and ties go to the smaller id.
    """
    stack = [(0, np.zeros(1, np.int64))]
    while stack:
        node, frontier = stack.pop()
        query_slice = slice(
            queries.start[node], queries.start[node] + queries.size[node]
        )
        is_leaf = queries.n_children[node] == 0
        while True:
            bounds = score_bounds(*queries.ball(node), *data.ball(frontier))
            is_candidate = bounds >= thresholds[query_slice].min()
            frontier, bounds = frontier[is_candidate], bounds[is_candidate]
            is_coarser = is_leaf | (data.radius[frontier] >= queries.radius[node])
            to_expand = is_coarser & (data.n_children[frontier] > 0)
            if not to_expand.any():
                break
            frontier = np.concatenate(
                [frontier[~to_expand], data.children(frontier[to_expand])]
            )
        if len(frontier) and is_leaf:
            ids = queries.ids[query_slice]
            points = queries.points[query_slice]
            yield _scan_leaves(
                ids, points, thresholds[query_slice], data, frontier, bounds, k
            )
        elif len(frontier):
            stack += [(child, frontier) for child in queries.children(np.array([node]))]


def _scan_leaves(
    query_ids: np.ndarray,
    points: np.ndarray,
    thresholds: np.ndarray,
    data: CoverTree,
    leaves: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score queries against leaves in descending bound order, until the rest can be pruned."""
    # A recomputed inner product may round differently, and must still meet its threshold.
    max_norm = np.linalg.norm(data.points[0]) + data.radius[0]
    order = np.argsort(-bounds)
    slack = ROUNDING_TOLERANCE * max_norm * np.linalg.norm(points, axis=1)
    scores = np.empty((len(query_ids), 0))
    data_ids = np.empty(0, np.int64)
    n_leaves = MAX_CHILDREN
    while len(order := order[bounds[order] >= thresholds.min()]):
        members = data.members(leaves[order[:n_leaves]])
        order = order[n_leaves:]
        n_leaves = n_leaves * MAX_CHILDREN
        products = points @ data.points[members].T
        products[query_ids[:, None] == data.ids[members]] = -np.inf
        scores = np.hstack([scores, products])
        data_ids = np.append(data_ids, data.ids[members])
        if len(data_ids) >= k:
            np.maximum(
                thresholds,
                np.partition(scores, -k, axis=1)[:, -k] - slack,
                out=thresholds,
            )

    rows, columns = np.nonzero((scores >= thresholds[:, None]) & (scores > -np.inf))
    ranking = np.lexsort((data_ids[columns], -scores[rows, columns], rows))
    top_k = ranking[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return (
        query_ids[rows[top_k]],
        data_ids[columns[top_k]],
        scores[rows[top_k], columns[top_k]],
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into a flat array of indices."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
