"""Voronoi partitioning for the Jaccard similarity join, for sets that fit in a single task.

A set's home region is that of its nearest pivot. If two sets within ``radius`` of each other have different home
regions, the triangle inequality puts each at most ``2 * radius`` farther from the other's pivot than from its own.
Sets in this boundary window are replicated to the lower-indexed region. Each recursion level flags its replicas
with one bit of a window mask. Pairs whose masks overlap are skipped, so each pair is compared in at most one region.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np

from broadsheet.llm.ragged import Ragged, locate, run_starts
from broadsheet.operators.kernels import union_components

# Reject a split if any region's share of the sets, or the overall replication factor, exceeds these limits.
MAX_REGION_SHARE = 0.9
MAX_REPLICATION = 2

_WINDOW_BITS = 62
_RING_SETS = 512
_MATRIX_CELLS = 1 << 21
# Widen windows by this tolerance so floating-point rounding never excludes a set on the boundary.
_EPSILON = 1e-9


def overlaps(left: Ragged, right: Ragged, shared: np.ndarray) -> np.ndarray:
    """Return the intersection size of each left-right pair, counting only values in the sorted array ``shared``."""
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // max(len(left), len(right)))
    for start in range(0, len(shared), chunk_size):
        values = shared[start : start + chunk_size]
        counts += (
            _incidence_matrix(left, values) @ _incidence_matrix(right, values).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(sets: Ragged, values: np.ndarray) -> np.ndarray:
    found, column_indices = locate(values, sets.values)
    matrix = np.zeros((len(sets), len(values)), np.float32)
    matrix[sets.row_of_values()[found], column_indices] = 1
    return matrix


def jaccard_distances(sets: Ragged, pivot: np.ndarray) -> np.ndarray:
    """Return the Jaccard distance from each set to ``pivot``."""
    intersection_sizes = sets.sums(locate(pivot, sets.values)[0])
    return 1 - intersection_sizes / (sets.sizes + len(pivot) - intersection_sizes)


def compute_centroid(sets: Ragged) -> np.ndarray:
    """Return the values present in at least half of the sets, falling back to the most frequent values."""
    values, counts = np.unique(sets.values, return_counts=True)
    return values[counts >= min(len(sets) / 2, counts.max())]


@dataclass(frozen=True)
class JaccardSpace:
    """Matches sets with similarity >= ``threshold``, splitting regions above ``leaf_size`` up to ``pivots`` ways."""

    threshold: Fraction
    pivots: int
    leaf_size: int

    @property
    def radius(self) -> float:
        return float(1 - self.threshold) + _EPSILON

    def pivot_distances(self, sets: Ragged, candidates: Ragged) -> np.ndarray:
        """Return one column of distances per pivot. Candidates within one window share a pivot at their centroid."""
        columns = []
        is_unassigned = np.ones(len(candidates), bool)
        for index, candidate in enumerate(candidates):
            if is_unassigned[index]:
                in_cluster = is_unassigned & (
                    jaccard_distances(candidates, candidate) <= 2 * self.radius
                )
                columns.append(
                    jaccard_distances(
                        sets,
                        compute_centroid(candidates.take(np.flatnonzero(in_cluster))),
                    )
                )
                is_unassigned &= ~in_cluster
        return np.column_stack(columns)

    def in_core(self, distance: np.ndarray) -> np.ndarray:
        """Return a mask of sets so close to a pivot that the triangle inequality guarantees they match each other."""
        return 2 * distance <= self.radius - 2 * _EPSILON

    def place(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's home region and a set-by-region membership matrix that includes replicas."""
        home_regions = distances.argmin(axis=1)
        in_window = distances - distances.min(axis=1, keepdims=True) <= 2 * self.radius
        return home_regions, in_window & (
            np.arange(distances.shape[1]) <= home_regions[:, None]
        )

    def join(
        self, sets: Ragged, windows: np.ndarray, copy_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per set, the lowest index in its connected component and the total ``copy_counts`` of its matches."""
        roots = np.arange(len(sets))
        match_counts = np.zeros(len(sets), np.int64)
        for left, right, is_match in self._links(sets, windows):
            match_counts[left] += is_match @ copy_counts[right]
            match_counts[right] += copy_counts[left] @ is_match
            rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
            roots = union_components(roots, np.stack([left[rows], right[columns]]))
        return roots, match_counts

    def _links(
        self, sets: Ragged, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(left rows, right rows, match matrix)`` blocks that cover each matching pair exactly once."""
        if len(sets) <= self.leaf_size:
            yield from self._links_by_rings(sets, windows, np.zeros(len(sets)))
            return
        candidates = np.random.default_rng(len(sets)).permutation(len(sets))[
            : self.pivots
        ]
        distances = self.pivot_distances(sets, sets.take(candidates))
        home_regions, membership = self.place(distances)
        region_shares = membership.mean(axis=0)
        level = int(windows.max()).bit_length()
        if (
            region_shares.max() > MAX_REGION_SHARE
            or region_shares.sum() > MAX_REPLICATION
            or level >= _WINDOW_BITS
        ):
            yield from self._links_by_rings(
                sets, windows, distances[:, distances.std(axis=0).argmax()]
            )
            return
        for region in np.unique(home_regions):
            rows = np.flatnonzero(membership[:, region])
            region_windows = windows[rows] | np.where(
                home_regions[rows] == region, 0, 1 << level
            )
            for left, right, is_match in self._links(sets.take(rows), region_windows):
                yield rows[left], rows[right], is_match

    def _links_by_rings(
        self, sets: Ragged, windows: np.ndarray, distance: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket sets into rings by pivot ``distance`` and compare exactly. Rings over ``radius`` apart cannot match."""
        order = np.argsort(distance, kind="stable")
        rings = [
            order[start : start + _RING_SETS]
            for start in range(0, len(order), _RING_SETS)
        ]
        for inner, outer in combinations_with_replacement(rings, 2):
            is_candidate = windows[inner, None] & windows[outer] == 0
            if (
                distance[outer[0]] - distance[inner[-1]] > self.radius
                or not is_candidate.any()
            ):
                continue
            left, right = sets.take(inner), sets.take(outer)
            values = np.sort(left.values)
            if inner is outer:
                is_candidate = np.triu(is_candidate, 1)
                values = values[~run_starts(values)]
            else:
                values = values[locate(np.sort(right.values), values)[0]]
            intersection = overlaps(left, right, values[run_starts(values)])
            union = left.sizes[:, None] + right.sizes - intersection
            yield inner, outer, is_candidate & (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
