"""Split a batch of texts into words without normalization, and extract or remove spans of words.

Word indices run across the whole batch. A span is a half-open range ``[start, end)`` of word indices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.ragged import Ragged, concat_ranges
from broadsheet.llm.shingles import (
    SPACE,
    hash_spans,
    find_marked_spans,
    append_newlines,
)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace, with ``starts`` as byte offsets into ``text`` and ``sizes`` grouped by text."""

    text: Ragged
    starts: np.ndarray
    sizes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split ``texts`` into words. Null texts produce no words."""
        text = append_newlines(texts)
        return cls(text, *find_marked_spans(text, ~is_white_space(text.values)))

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.sizes.offsets

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.sizes.sizes

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Collisions are easy to construct, so results must never rely on hashes alone."""
        return hash_spans(self.text.values, self.starts, self.sizes.values)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as an Arrow string array."""
        return Ragged.of_sizes(
            self.text.values[~is_white_space(self.text.values)], self.sizes.values
        ).to_texts()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def merged(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text and return them in sorted order."""
        order = np.argsort(span_starts, kind="stable")
        span_starts = span_starts[order]
        max_ends = np.maximum.accumulate(span_ends[order])
        is_new_span = np.ones(len(span_starts), bool)
        is_new_span[1:] = (span_starts[1:] > max_ends[:-1]) | (
            np.diff(self.text_of(span_starts)) > 0
        )
        return span_starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def joined(self, span_starts: np.ndarray, span_ends: np.ndarray) -> pa.Array:
        """Return each span as a string of words joined by single spaces."""
        return self._joined(
            Ragged.of_sizes(
                concat_ranges(span_starts, span_ends - span_starts),
                span_ends - span_starts,
            )
        )

    def without(
        self, span_starts: np.ndarray, span_ends: np.ndarray, keep_spacing: bool
    ) -> pa.Array:
        """Return each text with the given spans removed. The spans must already be ``merged``.

        With ``keep_spacing``, only the spans' words and their trailing whitespace are removed. Otherwise, the
        remaining words are joined by single spaces.
        """
        if not keep_spacing:
            keep_mask = np.ones(len(self.starts), bool)
            keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
            return self._joined(
                Ragged(np.arange(len(keep_mask)), self.offsets).where(keep_mask)
            )
        terminators = self.text.offsets[1:] - 1
        byte_ends = np.minimum(
            np.append(self.starts, len(self.text.values))[span_ends],
            terminators[self.text_of(span_starts)],
        )
        keep_mask = np.ones(len(self.text.values), bool)
        keep_mask[terminators] = keep_mask[
            concat_ranges(
                self.starts[span_starts], byte_ends - self.starts[span_starts]
            )
        ] = False
        return self.text.where(keep_mask).to_texts().cast(pa.string())

    def listed(self, span_starts: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        """Group sorted spans by text, as structs with a text-relative ``start`` and the given ``fields``."""
        relative_starts = span_starts - self.offsets[self.text_of(span_starts)]
        spans = pa.StructArray.from_arrays(
            [relative_starts, *fields.values()], ["start", *fields]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(span_starts, self.offsets).astype(np.int32), spans
        )

    def _joined(self, word_indices: Ragged) -> pa.Array:
        word_lists = pa.LargeListArray.from_arrays(
            word_indices.offsets, self.strings.take(word_indices.values)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )
