"""Detect dense clusters of near-duplicate unit vectors.

Plain k-means wastes centroids on a dense cluster, splitting it into many mutually adjacent cells.
To avoid this, each cluster is collapsed to a single point before the cells are fitted.

Most pairwise comparisons within a cluster can also be skipped. A cluster's *core* is the region
within half the threshold angle of its centre. By the triangle inequality, any two vectors in the
same core match, and vectors in different cores cannot match if the centres are more than twice the
threshold angle apart.
"""

import math
from typing import NamedTuple

import numpy as np

from stakewatch.llm.cells import MAX_CENTROIDS, l2_normalize

# With this many seeds, a cluster large enough to attract several centroids almost surely has one.
MAX_SEEDS = 2 * MAX_CENTROIDS
# Well above a cosine's rounding error, so the triangle inequality holds in floating point.
_MARGIN = 1e-9


class DenseClusters(NamedTuple):
    """Unit-length cluster centres, largest cluster first, and the cosine threshold for a match."""

    centres: np.ndarray
    threshold: float

    def cores(self, points: np.ndarray) -> np.ndarray:
        """Return the 1-based ID of the core containing each unit vector, or 0 if there is none."""
        cutoff = math.sqrt((1 + self.threshold) / 2) + _MARGIN
        return np.column_stack(
            [np.full(len(points), cutoff), points @ self.centres.T]
        ).argmax(axis=1)

    def reached(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the cores that may contain a match for each unit vector."""
        angle = 1.5 * math.acos(max(self.threshold - _MARGIN, -1))
        return points @ self.centres.T >= math.cos(min(angle, math.pi)) - _MARGIN

    def families(self) -> np.ndarray:
        """Greedily colour the cores so that no match spans two cores of the same colour.

        The result is indexed by core ID. Index 0 (no core) has colour 0.
        """
        min_cosine = math.cos(min(2 * math.acos(self.threshold), math.pi)) - _MARGIN
        colours = np.zeros(len(self.centres), np.int32)
        for core, is_adjacent in enumerate(self.centres @ self.centres.T >= min_cosine):
            colours[core] = np.setdiff1d(np.arange(1, core + 2), colours[is_adjacent])[
                0
            ]
        return np.insert(colours, 0, 0)


def find_dense_clusters(
    sample: np.ndarray, threshold: float, min_size: float
) -> tuple[DenseClusters, np.ndarray]:
    """Find clusters of at least ``min_size`` points in a shuffled ``sample`` of unit vectors.

    Return the clusters, and the sample with each cluster's members collapsed to its centre.
    """
    seed_blocks = np.array_split(sample[:MAX_SEEDS], MAX_SEEDS // 64)
    support = np.concatenate(
        [(block @ sample.T >= threshold).sum(axis=1) for block in seed_blocks]
    )
    centres = []
    unassigned = np.ones(len(sample), bool)
    for seed in np.argsort(-support, kind="stable")[: (support >= min_size).sum()]:
        if not unassigned[seed]:
            continue
        is_member = unassigned & (sample @ sample[seed] >= threshold)
        if is_member.sum() >= min_size:
            centres.append(
                l2_normalize(sample[is_member].sum(axis=0, dtype=np.float64))
            )
            unassigned &= ~is_member & (
                sample @ centres[-1].astype(sample.dtype) < threshold
            )
    clusters = DenseClusters(np.reshape(centres, (-1, sample.shape[1])), threshold)
    return clusters, np.vstack(
        [sample[unassigned], clusters.centres], dtype=sample.dtype
    )
