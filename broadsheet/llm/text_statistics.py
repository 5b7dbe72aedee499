"""Language-agnostic document statistics that distinguish prose from lists, all-caps text, markup and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from broadsheet.llm.ragged import Ragged, run_starts
from broadsheet.llm.shingles import (
    SPACE,
    SPLIT_AT_SPACES,
    hash_spans,
    find_marked_spans,
    build_shingle_sets,
    append_newlines,
    translate_bytes,
)
from broadsheet.llm.workers import apply_text_udf

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "stuttered_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "finished_line_share",
)

_SHORT_WORD_BYTES = 3
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_SENTENCE_ENDS = ".?!\"'"


def _build_byte_mask(characters: str, beyond_ascii: bool = False) -> bytes:
    return bytes(
        beyond_ascii if byte > 0x7F else chr(byte) in characters for byte in range(256)
    )


_BYTE_CLASSES = {
    "letter_share": _build_byte_mask(string.ascii_letters, beyond_ascii=True),
    "upper_case_share": _build_byte_mask(string.ascii_uppercase),
    "digit_share": _build_byte_mask(string.digits),
    "punctuation_share": _build_byte_mask(_PROSE_PUNCTUATION),
    "symbol_share": _build_byte_mask(
        "".join(set(string.punctuation) - set(_PROSE_PUNCTUATION))
    ),
}
_SENTENCE_END_MASK = _build_byte_mask(_SENTENCE_ENDS)


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``STATISTICS`` for a batch of texts. 0/0 is treated as 0, so null and empty texts get all zeros."""
    text = append_newlines(texts)
    lowercased = translate_bytes(text.values, SPLIT_AT_SPACES)
    word_starts, word_sizes = find_marked_spans(text, lowercased != SPACE)
    line_starts, line_sizes = find_marked_spans(
        text, (text.values != ord("\n")) & (text.values != ord("\r"))
    )
    words = Ragged(
        hash_spans(lowercased, word_starts, word_sizes.values), word_sizes.offsets
    )
    lines = Ragged(
        hash_spans(lowercased, line_starts, line_sizes.values), line_sizes.offsets
    )
    word_bytes = words.sums(word_sizes.values)
    last_bytes = text.values[line_starts + line_sizes.values - 1]
    is_consecutive_duplicate = ~(
        run_starts(words.values) | run_starts(words.row_of_values())
    )
    ratios = {
        "words": (words.sizes, 1),
        "bytes_per_word": (word_bytes, words.sizes),
        "words_per_line": (words.sizes, lines.sizes),
        **{
            name: (text.sums(translate_bytes(text.values, mask)), word_bytes)
            for name, mask in _BYTE_CLASSES.items()
        },
        "short_word_share": (
            words.sums(word_sizes.values <= _SHORT_WORD_BYTES),
            words.sizes,
        ),
        "distinct_word_share": (words.distinct().sizes, words.sizes),
        "stuttered_word_share": (words.sums(is_consecutive_duplicate), words.sizes),
        "distinct_trigram_share": (build_shingle_sets(words, 3).sizes, words.sizes - 2),
        "distinct_line_share": (lines.distinct().sizes, lines.sizes),
        "finished_line_share": (
            lines.sums(translate_bytes(last_bytes, _SENTENCE_END_MASK)),
            lines.sizes,
        ),
    }
    values = [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in STATISTICS]
    return pa.StructArray.from_arrays(values, STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct column with the ``STATISTICS`` of ``text``."""
    return apply_text_udf(
        text, measure, ", ".join(f"{name} double" for name in STATISTICS)
    )
