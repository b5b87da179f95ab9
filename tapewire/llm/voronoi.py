"""Geometry helpers for a nearest-neighbour join over Voronoi cells (Lu et al., VLDB 2012).

Maximum inner product search is reduced to nearest-neighbour search on a sphere: each candidate is
augmented with one coordinate so that it has the maximum norm, and each query is scaled to that
norm. A higher inner product then corresponds to a smaller distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Added to every distance bound on the unit sphere. Much larger than any floating-point error.
_DISTANCE_TOLERANCE = 1e-5


def augment_candidates(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / max(radius, 1.0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def augment_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([vectors / np.maximum(norms, 1.0), np.zeros(len(vectors))])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass
class QueryCell:
    """The number of queries assigned to a pivot and their maximum distance from it."""

    pivot: int
    queries: int
    radius: float


@dataclass
class QueryGroup:
    """Cells that are searched together. `reach` holds the candidate search radius of each pivot."""

    pivots: list[int]
    reach: np.ndarray
    queries: int


def _compute_search_radius(
    cell: QueryCell, pivot_distances: np.ndarray, nearest_candidates: np.ndarray, k: int
) -> float:
    """Return a radius around the cell's pivot that covers the `k` nearest candidates of its queries."""
    upper_bounds = np.sort(
        pivot_distances[cell.pivot, nearest_candidates[:, 0].astype(int)]
        + nearest_candidates[:, 1]
    )
    return upper_bounds[:k][-1] + 2 * cell.radius + _DISTANCE_TOLERANCE


def plan_groups(
    pivots: np.ndarray,
    cells: list[QueryCell],
    nearest_candidates: np.ndarray,
    k: int,
    group_size: int,
) -> list[QueryGroup]:
    """Merge neighbouring cells into groups and compute their search radii.

    Every group except possibly the last has at least `group_size` queries. `nearest_candidates`
    holds a (pivot index, distance) row for each of the candidates nearest to each pivot.
    """
    pivot_distances = pairwise_distances(pivots, pivots)
    groups = []
    remaining = sorted(cells, key=lambda cell: cell.pivot)
    while remaining:
        seed = remaining[0].pivot
        remaining.sort(key=lambda cell: pivot_distances[seed, cell.pivot])
        cumulative_queries = np.cumsum([cell.queries for cell in remaining])
        num_cells = min(cumulative_queries.searchsorted(group_size) + 1, len(remaining))
        members, remaining = remaining[:num_cells], remaining[num_cells:]
        radii = np.array(
            [
                _compute_search_radius(cell, pivot_distances, nearest_candidates, k)
                for cell in members
            ]
        )
        groups.append(
            QueryGroup(
                [cell.pivot for cell in members],
                radii,
                int(cumulative_queries[num_cells - 1]),
            )
        )
    return groups
