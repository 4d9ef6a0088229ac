"""Equal-average equal-variance nearest centroid search (Lee and Chen, 1994; Baek et al., 1997).

For a d-dimensional vector with component sum S and deviation V = sqrt(d * |x|^2 - S^2),

    d * |x - c|^2  >=  (S_x - S_c)^2 + (V_x - V_c)^2.

Centroids are sorted by sum (equivalently, by mean) and scanned outward from the query vector's sum. The first
term terminates the scan early, the full bound prunes individual centroids, and distances are computed for the rest.
The search uses integer arithmetic and prunes only strictly farther centroids, so ties are never missed.
"""

import math
from typing import NamedTuple

import numpy as np

from adloom.llm.vectors import to_python_ints

# Every term fits in int64 as long as the largest absolute component times the dimension is below this limit.
_NARROW_LIMIT = 1 << 29
# Deviations are rounded to integers, which can overestimate their difference by less than this tolerance.
_ROUNDING = 2


class NearestCentroidResult(NamedTuple):
    """Each vector's nearest centroid, its squared distance, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Find the nearest centroid for all rows of ``vectors`` at once, breaking ties by lowest centroid index."""
    max_abs = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max()))
    fits_int64 = max_abs * vectors.shape[1] < _NARROW_LIMIT
    vectors, centroids = (
        m.astype(np.int64) if fits_int64 else to_python_ints(m)
        for m in (vectors, centroids)
    )
    (sums, deviations), (centroid_sums, centroid_deviations) = _moments(
        vectors
    ), _moments(centroids)
    scan, rows = _CentroidScan(sums, centroid_sums), np.arange(len(vectors))

    cluster = scan.advance(rows)
    best = NearestCentroidResult(
        cluster,
        _squared_norms(vectors - centroids[cluster]),
        np.ones(len(rows), np.int64),
    )
    for _ in range(len(centroids) - 1):
        candidates = scan.advance(rows)
        slack = (
            vectors.shape[1] * best.distance[rows]
            - (sums[rows] - centroid_sums[candidates]) ** 2
        )
        rows, candidates, slack = (
            values[slack >= 0] for values in (rows, candidates, slack)
        )
        if not len(rows):
            break
        deviation_gap = np.maximum(
            np.abs(deviations[rows] - centroid_deviations[candidates]) - _ROUNDING, 0
        )
        row_ids, centroid_ids = (
            values[deviation_gap**2 <= slack] for values in (rows, candidates)
        )
        distances = _squared_norms(vectors[row_ids] - centroids[centroid_ids])
        best_distances = best.distance[row_ids]
        is_better = (distances < best_distances) | (
            (distances == best_distances) & (centroid_ids < best.cluster[row_ids])
        )
        best.cluster[row_ids[is_better]], best.distance[row_ids[is_better]] = (
            centroid_ids[is_better],
            distances[is_better],
        )
        best.measured[row_ids] += 1
    return best


class _CentroidScan:
    """Iterates over the centroids for each vector, in order of increasing absolute difference between their sums."""

    def __init__(self, sums: np.ndarray, centroid_sums: np.ndarray):
        self._order = centroid_sums.argsort(kind="stable")
        self._sums, self._sorted = sums, centroid_sums[self._order]
        self._above = np.searchsorted(self._sorted, sums)
        self._below = self._above - 1

    def advance(self, rows: np.ndarray) -> np.ndarray:
        """Return the next centroid for each of ``rows``. Every row must have an unvisited centroid left."""
        below = self._below[rows]
        above = self._above[rows]
        sums = self._sums[rows]
        lower, upper = (
            self._sorted.take(indices, mode="clip") for indices in (below, above)
        )
        use_lower = (above == len(self._order)) | (
            (below >= 0) & (sums - lower <= upper - sums)
        )
        self._below[rows], self._above[rows] = below - use_lower, above + ~use_lower
        return self._order[np.where(use_lower, below, above)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = vectors.sum(axis=1)
    squared_deviations = vectors.shape[1] * _squared_norms(vectors) - sums * sums
    if vectors.dtype == object:
        return sums, np.frompyfunc(math.isqrt, 1, 1)(squared_deviations)
    return sums, np.sqrt(squared_deviations).astype(np.int64)
