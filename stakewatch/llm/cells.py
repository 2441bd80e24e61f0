"""Partitioning of unit vectors into Voronoi cells with spherical k-means.

Each vector is assigned to the cell of its nearest centroid. Any other cell lies entirely beyond the
hyperplane bisecting the two centroids, so it can contain a match only if that hyperplane is within
the threshold angle of the vector. Cells with nearby centroids are grouped into a *bucket*, which
receives a single copy of the vector.
"""

import math
from typing import NamedTuple

import numpy as np

MAX_CENTROIDS = 1024
# Lloyd's algorithm stops when mean cosine similarity to the centroids improves by less than this.
_TOLERANCE = 1e-4
# Safety margin well above a distance's rounding error, so the bound holds in floating point.
_MARGIN = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. All-zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    batches = np.array_split(points, 1 + len(points) // 2048)
    nearest = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    )
    return nearest, np.einsum("ij,ij->i", points, centroids[nearest])


def spherical_kmeans(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Fit up to ``k`` unit centroids to unit ``points``. Empty clusters keep their centroid."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    previous_similarity = -np.inf
    while True:
        nearest, cosines = _find_nearest_centroids(points, centroids)
        if cosines.mean() < previous_similarity + _TOLERANCE:
            return centroids
        previous_similarity = cosines.mean()
        sums = np.stack(
            [np.bincount(nearest, axis, len(centroids)) for axis in points.T], axis=1
        )
        new_centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
        centroids = new_centroids.astype(points.dtype)


def fit_codebooks(
    points: np.ndarray, num_cells: int, max_centroids: int = MAX_CENTROIDS
) -> list[np.ndarray]:
    """Fit the fewest equal-sized residual codebooks needed to produce ``num_cells`` cells."""
    num_levels = max(1, math.ceil(math.log(num_cells, max_centroids)))
    codebooks = []
    for level in range(num_levels):
        codebooks.append(
            spherical_kmeans(points, math.ceil(num_cells ** (1 / num_levels)), level)
        )
        nearest, cosines = _find_nearest_centroids(points, codebooks[-1])
        points = l2_normalize(points - cosines[:, None] * codebooks[-1][nearest])
    return codebooks


def find_nearest_cells(
    points: np.ndarray, codebooks: list[np.ndarray], nprobe: int
) -> np.ndarray:
    """Return the ``nprobe`` cells that best approximate each point, using beam search."""
    row = np.arange(len(points))[:, None]
    residuals = points[:, None, :]
    cells = np.zeros_like(row)
    scores = np.zeros(row.shape, points.dtype)
    for centroids in codebooks:
        dots = (residuals.reshape(-1, points.shape[1]) @ centroids.T).reshape(
            *cells.shape, -1
        )
        totals = (scores[:, :, None] + dots * np.abs(dots)).reshape(len(points), -1)
        beam_width = min(nprobe, totals.shape[1])
        top_indices = np.argpartition(-totals, beam_width - 1, axis=1)[:, :beam_width]
        beam, code = np.divmod(top_indices, len(centroids))
        residuals = (
            residuals[row, beam] - dots[row, beam, code][:, :, None] * centroids[code]
        )
        cells = cells[row, beam] * len(centroids) + code
        scores = totals[row, top_indices]
    return cells


class Buckets(NamedTuple):
    """Centroids sorted by bucket, with the start offset of each bucket.

    A point whose dot product with centroid ``a`` exceeds its dot product with ``b`` by more than
    ``leeway[a, b]`` has no match in cell ``b``.
    """

    centroids: np.ndarray
    starts: np.ndarray
    leeway: np.ndarray

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bucket and a mask of the buckets that may contain a match."""
        dots = points @ self.centroids.T
        nearest = dots.argmax(axis=1)
        candidate_mask = dots.max(axis=1, keepdims=True) - dots <= self.leeway[nearest]
        bucket_ids = self.starts.searchsorted(nearest, "right") - 1
        return bucket_ids, np.logical_or.reduceat(candidate_mask, self.starts, axis=1)


def fit_buckets(
    points: np.ndarray, num_cells: int, num_buckets: int, threshold: float
) -> Buckets:
    """Fit up to ``num_cells`` cells in about ``num_buckets`` buckets for a cosine ``threshold``."""
    centroids = spherical_kmeans(points, num_cells).astype(np.float64)
    coarse_codebooks = fit_codebooks(centroids, min(num_buckets, len(centroids)))
    bucket_ids = find_nearest_cells(centroids, coarse_codebooks, 1)[:, 0]
    centroids = centroids[bucket_ids.argsort()]
    _, starts = np.unique(np.sort(bucket_ids), return_index=True)
    distances = np.stack(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    sine = math.sqrt(1 - max(threshold, 0) ** 2)
    return Buckets(centroids, starts, sine * distances + _MARGIN)
