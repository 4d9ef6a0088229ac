"""KD-tree for exact maximum inner product search over integer vectors."""

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np

from adloom.llm.vectors import EXACT_DOUBLE_LIMIT, to_python_ints

NO_MIN_SCORE = -math.inf


@dataclass(frozen=True)
class KdTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    The tree is complete: the root is node 1, and node i has children 2i and 2i + 1. Each node covers a
    contiguous span of ``ids`` and ``vectors``, and ``longest`` holds the maximum squared norm in that span.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    low: np.ndarray
    high: np.ndarray
    longest: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "KdTree":
        num_leaves = 1 << (max(len(ids) - 1, 0) // max(leaf_size, 2)).bit_length()
        vectors = vectors.astype(np.float64)
        order = np.arange(len(ids))
        spans = np.tile([0, len(ids)], (2 * num_leaves, 1))
        low, high = np.zeros((2, 2 * num_leaves, vectors.shape[1]))
        max_sq_norms = np.zeros(2 * num_leaves)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        for node in range(1, 2 * num_leaves):
            start, end = spans[node]
            indices = order[start:end]
            points = vectors[indices]
            low[node], high[node] = points.min(axis=0), points.max(axis=0)
            max_sq_norms[node] = sq_norms[indices].max()
            if node < num_leaves:
                mid = len(indices) // 2
                split_dim = (high[node] - low[node]).argmax()
                order[start:end] = indices[np.argpartition(points[:, split_dim], mid)]
                spans[2 * node], spans[2 * node + 1] = (start, start + mid), (
                    start + mid,
                    end,
                )
        return cls(ids[order], vectors[order], spans, low, high, max_sq_norms)

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, query: np.ndarray, k: int, floor: float = NO_MIN_SCORE
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs scoring at least ``floor``, breaking ties by smaller ID.

        Best-first search visits nodes in descending order of upper bound. ``floor`` is raised to the kth
        best score so far, and the search stops when no queued node can reach it.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            sq_norm_sums = query @ query + self.longest
            bounds = self._bounds(query, sq_norm_sums).tolist()
        top_k, heap = [], [(-bounds[1], 1)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if 2 * node < len(bounds):
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            span = slice(*self.spans[node])
            scores = _inner_products(self.vectors[span], query, sq_norm_sums[node])
            if scores.max() >= floor:
                mask = scores >= floor
                candidates = zip(
                    (-scores[mask]).tolist(), self.ids[span][mask].tolist()
                )
                top_k = sorted([*top_k, *candidates])[:k]
                floor = -top_k[-1][0] if len(top_k) == k else floor
        return [(vec_id, -neg_score) for neg_score, vec_id in top_k]

    def _bounds(self, query: np.ndarray, sq_norm_sums: np.ndarray) -> np.ndarray:
        """Return an upper bound on each node's scores: the minimum of its box-corner and distance bounds.

        The distance bound follows from 2 q.x = |q|^2 + |x|^2 - |q - x|^2. A small margin covers rounding
        error, and nodes whose terms could overflow get an infinite bound.
        """
        corner_bound = self.high @ np.maximum(query, 0) + self.low @ np.minimum(
            query, 0
        )
        gap = np.clip(query, self.low, self.high) - query
        bounds = (
            np.minimum(
                corner_bound, (sq_norm_sums - np.einsum("ij,ij->i", gap, gap)) / 2
            )
            + 1e-9 * sq_norm_sums
        )
        return np.where(sq_norm_sums < 1e300, bounds, np.inf)


def _inner_products(
    vectors: np.ndarray, query: np.ndarray, sq_norm_sum: float
) -> np.ndarray:
    """Compute exact inner products, using doubles if the partial-sum bound (|q|^2 + |x|^2) / 2 allows it."""
    if sq_norm_sum < EXACT_DOUBLE_LIMIT:
        return (vectors @ query).astype(np.int64)
    return to_python_ints(vectors) @ to_python_ints(query)
