"""Exact nearest-centroid assignment for a batch of integer points using ball k-means (Xia et al., 2020).

Each centroid (codebook entry) and its members form a ball cluster. A point can only move to a centroid at most twice
as far from its current centroid as the point itself, so the radius determines the neighbouring clusters. Points
closer than half the distance to the nearest neighbour lie in the stable area and need no further comparisons. Half
the distances to the other neighbours divide the rest into annuli, and a point in annulus m is compared with the m
nearest neighbours.

All distances are integer squared distances and all bounds are inclusive, so ties resolve as in a brute-force search.
"""

from typing import NamedTuple

import numpy as np


class Assignment(NamedTuple):
    """Each point's nearest centroid and squared distance, plus the number of point-centroid distances computed."""

    entries: np.ndarray
    distances: np.ndarray
    n_compared: int


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def assign_afresh(points: np.ndarray, codebook: np.ndarray) -> Assignment:
    """Compute the initial assignment by comparing each point with every centroid. Ties go to the lower index."""
    distances = np.stack([_squared_norms(points - centroid) for centroid in codebook])
    return Assignment(distances.argmin(axis=0), distances.min(axis=0), distances.size)


def reassign(
    points: np.ndarray, codebook: np.ndarray, previous: np.ndarray
) -> Assignment:
    """Reassign points from their `previous` clusters after a centroid update. Ties go to the lower index."""
    labels = previous.astype(np.intp)
    distances = _squared_norms(points - codebook[previous])
    thresholds = (_squared_norms(codebook[:, None] - codebook) + 3) // 4
    n_compared = len(points)
    for cluster in np.unique(previous):
        members = np.flatnonzero(previous == cluster)
        members = members[np.argsort(distances[members])]
        member_distances = distances[members]
        neighbours = np.flatnonzero(thresholds[cluster] <= member_distances[-1])
        neighbours = neighbours[neighbours != cluster]
        for neighbour, start in zip(
            neighbours,
            np.searchsorted(member_distances, thresholds[cluster, neighbours]),
        ):
            candidates = members[start:]
            new_dist = _squared_norms(points[candidates] - codebook[neighbour])
            best_dist = distances[candidates]
            is_better = (new_dist < best_dist) | (new_dist == best_dist) & (
                neighbour < labels[candidates]
            )
            labels[candidates[is_better]], distances[candidates[is_better]] = (
                neighbour,
                new_dist[is_better],
            )
            n_compared += len(candidates)
    return Assignment(labels, distances, n_compared)
