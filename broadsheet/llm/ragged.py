"""Ragged arrays: variable-length rows stored in two flat NumPy arrays, for vectorized processing of many documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def locate(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_values``, and the index of each match's first occurrence."""
    indices = np.searchsorted(sorted_values, values)
    found = (
        sorted_values.take(indices, mode="clip") == values
        if len(sorted_values)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
        return cls.of_sizes(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_runs(cls, keys: np.ndarray, values: np.ndarray) -> Ragged:
        """Group ``values`` into one row per run of equal ``keys``."""
        return cls(values, np.append(np.flatnonzero(run_starts(keys)), len(keys)))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_texts(cls, texts: pa.Array) -> Ragged:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_texts(self) -> pa.LargeStringArray:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer or boolean ``weights`` by row, given one weight per value."""
        sums = np.zeros(len(self), np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return sums

    def followed_by(self, other: Ragged) -> Ragged:
        return Ragged.of_sizes(
            np.append(self.values, other.values), np.append(self.sizes, other.sizes)
        )

    def take(self, rows: np.ndarray) -> Ragged:
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[rows], self.sizes[rows])],
            self.sizes[rows],
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by ``mask``, preserving the number of rows."""
        return Ragged.of_sizes(self.values[mask], self.sums(mask))

    def heads(self, counts: np.ndarray) -> Ragged:
        """Truncate row ``i`` to at most ``counts[i]`` values."""
        counts = np.minimum(counts, self.sizes)
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], counts)], counts
        )

    def distinct(self) -> Ragged:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)
