"""A fixed-size hash table mapping byte strings to numbers, with vectorized inserts and lookups.

The hash only selects the slot. Every hit is verified against the key bytes, so crafted collisions can cause a miss
but never return another key's value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from broadsheet.llm.ragged import Ragged, concat_ranges
from broadsheet.llm.shingles import (
    byte_windows,
    remaining_window_offsets,
    leading_bytes,
    mix,
)


@dataclass(frozen=True)
class Spans:
    """Non-empty byte strings within ``data``. ``heads`` holds their eight-byte prefixes, which cover most in full."""

    data: np.ndarray
    windows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    heads: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, strings: Ragged) -> Spans:
        windows = byte_windows(strings.values, "<i8")
        starts = strings.offsets[:-1]
        sizes = strings.sizes
        prefixes = leading_bytes(windows[starts], sizes)
        long_spans = np.flatnonzero(sizes > 8)
        hash_inputs = prefixes + sizes
        hash_inputs[long_spans] += mix(
            windows[starts[long_spans] + sizes[long_spans] - 8]
        )
        return cls(strings.values, windows, starts, sizes, prefixes, mix(hash_inputs))

    def take(self, rows: np.ndarray) -> Spans:
        return Spans(
            self.data,
            self.windows,
            self.starts[rows],
            self.sizes[rows],
            self.heads[rows],
            self.hashes[rows],
        )

    def strings(self) -> Ragged:
        return Ragged.of_sizes(
            self.data[concat_ranges(self.starts, self.sizes)], self.sizes
        )


class SpanTable:
    """A direct-mapped table with ``num_slots`` rounded up to a power of two and ``key_bytes`` of total key storage."""

    def __init__(self, num_slots: int, key_bytes: int, value_type: type):
        slot_dtype = [("head", np.int64), ("start", np.int32), ("size", np.int32)]
        self._slots = np.zeros(1 << (num_slots - 1).bit_length(), slot_dtype)
        self._values = np.zeros(len(self._slots), value_type)
        self._keys = np.zeros(key_bytes + 8, np.uint8)
        self._used = 0

    @property
    def room(self) -> int:
        """The remaining key storage capacity, in bytes."""
        return len(self._keys) - 8 - self._used

    def add(self, strings: Ragged, values: np.ndarray) -> None:
        """Insert ``strings``, evicting existing entries. If several map to the same slot, only the first is kept."""
        spans = Spans.of(strings)
        slots, first_indices = np.unique(
            spans.hashes & (len(self._slots) - 1), return_index=True
        )
        fields = (
            spans.heads[first_indices],
            self._used + spans.starts[first_indices],
            spans.sizes[first_indices],
        )
        self._slots[slots], self._values[slots] = (
            np.rec.fromarrays(fields, self._slots.dtype),
            values[first_indices],
        )
        self._keys[self._used : self._used + len(strings.values)] = strings.values
        self._used += len(strings.values)

    def lookup(self, spans: Spans) -> np.ndarray:
        """Return the value for each string, or 0 if the table has no exact match."""
        slots = spans.hashes & (len(self._slots) - 1)
        entries = self._slots.take(slots)
        is_hit = (entries["head"] == spans.heads) & (entries["size"] == spans.sizes)
        span_ids, offsets = remaining_window_offsets(spans.sizes * is_hit)
        stored = np.ndarray(len(self._keys) - 7, "<i8", self._keys, strides=(1,))[
            entries["start"][span_ids] + offsets
        ]
        diffs = leading_bytes(
            stored ^ spans.windows[spans.starts[span_ids] + offsets],
            spans.sizes[span_ids] - offsets,
        )
        is_hit[span_ids[diffs != 0]] = False
        return self._values.take(slots) * is_hit
