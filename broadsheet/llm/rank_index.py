"""A learned index that maps the rank of a text boundary to its byte offset.

Offsets grow almost linearly with rank, at a slope that depends on the writing system. The model is piecewise linear:
each segment is bisected until its absolute error is at most ``MAX_ERROR`` everywhere. The residuals fit in four bits
per boundary and correct each prediction to the exact offset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ERROR = 7

_MAX_SEGMENT_LENGTH = 1024
# Slopes use fixed-point arithmetic so that fitting and prediction round identically.
_SLOPE_BITS = 16


@dataclass(frozen=True)
class RankIndex:
    """Linear segments (``first_ranks``, ``intercepts``, ``slopes``) with ``residuals`` packed two per byte."""

    first_ranks: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Fit an index to non-empty, ascending ``offsets``. Each segment interpolates between its endpoints."""
        padding = offsets[-1] + 1 + np.arange(-len(offsets) % _MAX_SEGMENT_LENGTH)
        points = np.append(offsets, padding).reshape(-1, _MAX_SEGMENT_LENGTH)
        segment_ids = np.arange(len(points))
        residuals = np.empty(points.size, np.uint8)
        segments = []
        # A two-point segment has zero error, so bisection always terminates.
        while len(points):
            size, intercepts = points.shape[1], points[:, 0]
            slopes = ((points[:, -1] - intercepts) << _SLOPE_BITS) // (size - 1)
            errors = points - (
                ((slopes[:, None] * np.arange(size)) >> _SLOPE_BITS)
                + intercepts[:, None]
            )
            fits = np.maximum(errors.max(axis=1), -errors.min(axis=1)) <= MAX_ERROR
            # If a segment exceeds the error bound, its halves overwrite these residuals in the next iteration.
            residuals.reshape(-1, size)[segment_ids] = errors.astype(
                np.uint8
            ) + np.uint8(MAX_ERROR)
            segments.append(np.stack([segment_ids * size, intercepts, slopes])[:, fits])
            points = points[~fits].reshape(-1, size // 2)
            segment_ids = (2 * segment_ids[~fits, None] + (0, 1)).ravel()
        fitted = np.hstack(segments)
        return cls(
            *fitted[:, np.argsort(fitted[0])], residuals[::2] | residuals[1::2] << 4
        )

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate the offset of each rank to within ``MAX_ERROR``, without applying residuals."""
        segment = np.searchsorted(self.first_ranks, ranks, "right") - 1
        return self.intercepts[segment] + (
            (self.slopes[segment] * (ranks - self.first_ranks[segment])) >> _SLOPE_BITS
        )

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offset of each rank."""
        biased_residuals = (self.residuals[ranks // 2] >> (4 * (ranks % 2))) & 0xF
        return self.predict(ranks) + biased_residuals - MAX_ERROR
