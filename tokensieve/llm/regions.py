"""The root page of a distributed M-tree: one bounding ball per region, defined by a pivot and a covering radius."""

from typing import NamedTuple

import numpy as np

from tokensieve.llm.mtree import TOLERANCE


class Root(NamedTuple):
    """Region bounds: every vector in region i lies within ``radii[i]`` of ``pivots[i]``."""

    pivots: np.ndarray
    radii: np.ndarray

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """For each query, return the region whose pivot has the highest inner product with it."""
        queries, pivots = _pad_to_same_width(queries, self.pivots)
        return (queries @ pivots.T).argmax(axis=1)

    def within_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """For each query, return a mask of the regions that could contain a vector meeting its minimum score.

        Uses the upper bound ``dot(q, x) <= dot(q, p) + |q| r``.
        """
        queries, pivots = _pad_to_same_width(queries, self.pivots)
        radii = self.radii + TOLERANCE * (self.radii + np.linalg.norm(pivots, axis=1))
        return (
            queries @ pivots.T + np.outer(np.linalg.norm(queries, axis=1), radii)
            >= min_scores[:, None]
        )


def select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct vectors by farthest-first traversal, which keeps covering radii small.

    Return the origin if the sample is empty.
    """
    if not sample.size:
        return np.zeros((1, 1), np.int64)
    points = sample.astype(float)
    pivot_idx = []
    min_dists = np.full(len(sample), np.inf)
    while len(pivot_idx) < max_pivots and min_dists.any():
        pivot_idx.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, np.linalg.norm(points - points[pivot_idx[-1]], axis=1)
        )
    return sample[pivot_idx]


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    vectors, pivots = _pad_to_same_width(vectors, pivots)
    nearest = (2 * vectors @ pivots.T - np.square(pivots).sum(axis=1)).argmax(axis=1)
    return nearest, np.linalg.norm(vectors - pivots[nearest], axis=1)


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix.astype(float), ((0, 0), (0, width - matrix.shape[1])))
        for matrix in matrices
    ]
