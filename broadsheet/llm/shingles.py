"""Compute 64-bit hashes of words and word n-grams (shingles), one batch of texts at a time.

An attacker who knows the hash key can craft colliding words. Where hashes determine a result, each job therefore
generates a random key after the texts were written. The key affects results only through accidental collisions.
"""

from __future__ import annotations

import secrets
import unicodedata
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.ragged import Ragged, concat_ranges

SPACE = 0x20

# Byte translation tables that lowercase A-Z and map separators to a space. The separators are ASCII whitespace
# and all non-alphanumeric ASCII, respectively.
SPLIT_AT_SPACES = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_SYMBOLS = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Unicode blocks of scripts written without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; kana,
# ideographs and Yi; compatibility ideographs; and the two supplementary ideographic planes.
UNSPACED_BLOCKS = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0xA4CF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)

HashKey = tuple[int, int]
DEFAULT_HASH_KEY: HashKey = (0, 0)

_SEPARATOR, _LETTER, _WORD = range(3)
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset of ``data``, padding the end with spaces."""
    padded = np.concatenate([data, np.full(8, SPACE, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` through the translation ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def secret_key() -> HashKey:
    """Generate a random hash key, so that collisions cannot be crafted in advance."""
    return secrets.randbits(63), secrets.randbits(63)


def leading_bytes(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keep the first ``counts`` bytes of the eight-byte ``windows`` and zero the rest."""
    return windows & _LEADING_BYTE_MASKS[np.minimum(counts, 8)]


def remaining_window_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given span ``sizes``, return the span index and relative offset of each eight-byte window after the first."""
    long_spans = np.flatnonzero(sizes > 8)
    extra_window_counts = (sizes[long_spans] - 1) // 8
    return np.repeat(long_spans, extra_window_counts), 8 * concat_ranges(
        1, extra_window_counts
    )


def hash_spans(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    key: HashKey = DEFAULT_HASH_KEY,
) -> np.ndarray:
    """Hash each non-empty span of ``data`` in full, reading eight bytes at a time."""
    windows = byte_windows(data, "<i8")

    def hash_windows(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(leading_bytes(windows[positions], remaining) ^ key[0])
            + (remaining ^ key[1])
        )

    hashes, (span_ids, offsets) = hash_windows(starts, sizes), remaining_window_offsets(
        sizes
    )
    np.add.at(
        hashes,
        span_ids,
        hash_windows(starts[span_ids] + offsets, sizes[span_ids] - offsets),
    )
    return hashes


def append_newlines(texts: pa.Array) -> Ragged:
    """Return each text's bytes with a trailing newline, so that words and lines never cross text boundaries."""
    parts = (
        texts.fill_null(""),
        pa.scalar("", texts.type),
        pa.scalar("\n", texts.type),
    )
    return Ragged.from_texts(pc.binary_join_element_wise(*parts))


def find_marked_spans(text: Ragged, mask: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the starts and per-text sizes of the true runs in ``mask``, for ``text`` from ``append_newlines``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts = boundaries[::2].copy()
    return starts, Ragged(
        boundaries[1::2] - starts, np.searchsorted(starts, text.offsets)
    )


def hash_words(texts: pa.Array, key: HashKey) -> Ragged:
    """Hash the words of each text in order, after lowercasing A-Z."""
    text = append_newlines(texts)
    data = translate_bytes(text.values, SPLIT_AT_SPACES)
    starts, sizes = find_marked_spans(text, data != SPACE)
    return Ragged(hash_spans(data, starts, sizes.values, key), sizes.offsets)


@cache
def _classify_code_point(point: int) -> int:
    """Classify a non-ASCII code point as a separator, part of a word, or a standalone word."""
    character = chr(point)
    if unicodedata.category(character)[
        0
    ] not in "LMN" or "VARIATION SELECTOR" in unicodedata.name(character, ""):
        return _SEPARATOR
    return (
        _WORD
        if any(first <= point <= last for first, last in UNSPACED_BLOCKS)
        else _LETTER
    )


def hash_normalized_words(texts: pa.Array, key: HashKey) -> Ragged:
    """Hash each text's runs of letters, marks and digits, ignoring case, Unicode normalization form and punctuation.

    Each character in ``UNSPACED_BLOCKS`` is treated as a separate word.
    """
    raw_texts = texts.fill_null("").to_pylist()
    normalized = [
        text if text.isascii() else unicodedata.normalize("NFKC", text).casefold()
        for text in raw_texts
    ]
    text = append_newlines(pa.array(normalized, pa.large_string()))
    data = translate_bytes(text.values, SPLIT_AT_SYMBOLS)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.fromiter(map(_classify_code_point, distinct.tolist()), np.int8)[
        inverse
    ]
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)

    in_word = data != SPACE
    in_word[
        concat_ranges(
            lead_offsets[char_classes == _SEPARATOR],
            byte_widths[char_classes == _SEPARATOR],
        )
    ] = False
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[lead_offsets[char_classes == _WORD]] = is_boundary[
        (lead_offsets + byte_widths)[char_classes == _WORD]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries])
    starts = boundaries[start_indices]
    return Ragged(
        hash_spans(data, starts, boundaries[start_indices + 1] - starts, key),
        np.searchsorted(starts, text.offsets),
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive ``hashes``."""
    ngram_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix(ngram_hashes)


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingles. A shorter text gets one, or none if it has no words."""
    padded_starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(words) + 1) * (width - 1), np.int64)
    padded[concat_ranges(padded_starts, words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged.of_sizes(
        hash_ngrams(padded, width)[concat_ranges(padded_starts, counts)], counts
    ).distinct()


@dataclass(frozen=True)
class Shingler:
    """Builds sets of ``width``-word shingles, splitting on ASCII whitespace and using one secret hash key per job."""

    width: int
    key: HashKey = field(default_factory=secret_key, repr=False)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the shingle sets for a batch of texts. See ``build_shingle_sets``."""
        return build_shingle_sets(hash_words(texts, self.key), self.width)
