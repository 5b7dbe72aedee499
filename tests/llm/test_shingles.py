"""Test word and shingle hashing against a pure-Python reference implementation."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from broadsheet.llm.ragged import Ragged
from broadsheet.llm.shingles import (
    DEFAULT_HASH_KEY,
    Shingler,
    hash_normalized_words,
    hash_spans,
    secret_key,
    hash_words,
)
from broadsheet.llm.workers import block_slices

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\t",
    "\x0b",
    "\x1c",
    "\xa0",
    "abcdefgh",
    "𠮷",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


def reference_shingles(text, width=5):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_colliding_word(word):
    """Build a word of 16 printable characters whose hash collides with ``word`` under the default key."""
    modulus, rng = 1 << 64, random.Random(0)

    def invert_mix(value):
        for shift, factor in (
            (31, 0x94D049BB133111EB),
            (27, 0xBF58476D1CE4E5B9),
            (30, 1),
        ):
            value = (
                (value ^ value >> shift ^ value >> 2 * shift)
                * pow(factor, -1, modulus)
                % modulus
            )
        return (value - 0x9E3779B97F4A7C15) % modulus

    suffixes = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(400_000)
    ]
    spans = Ragged.from_texts(pa.array([word, *suffixes]))
    target, *hashes = hash_spans(spans.values, spans.offsets[:-1], spans.sizes).tolist()
    prefixes = (
        invert_mix((invert_mix((target - h) % modulus) - 16) % modulus).to_bytes(
            8, "little"
        )
        for h in hashes
    )
    return next(
        prefix.decode() + suffix
        for prefix, suffix in zip(prefixes, suffixes)
        if re.fullmatch(rb"[!-@[-~]+", prefix)
    )


@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashed = [
        set(row)
        for row in Shingler(width).sets(pa.array(["skipped", *texts], pa.string())[1:])
    ]
    expected = [reference_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    word = "a" * 8 + "b" * 8 + "c" * 8
    variants = [word[:i] + "x" + word[i + 1 :] for i in range(24)] + [
        word + "\0",
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert (
        len(
            set(
                hash_words(pa.array([" ".join([word, *variants])]), secret_key()).values
            )
        )
        == 27
    )


def test_secret_key_prevents_crafted_hash_collision():
    pair = pa.array(["hello", make_colliding_word("hello")])
    assert (
        len(set(hash_words(pair, DEFAULT_HASH_KEY).values)) == 1
        and len(set(hash_words(pair, secret_key()).values)) == 2
    )


def test_unspaced_scripts_split_by_character_and_combining_marks_do_not_split_words():
    texts = [
        "谁写了abc的𠮷。ไทย",
        "谁 写 了 ABC 的 𠮷 ไ ท ย",
        "हिन्दी 한국어 \u2764\ufe0fok",
        "हिन्दी, 한국어 OK",
    ]
    unspaced, spaced, with_emoji, plain = (
        row.tolist() for row in hash_normalized_words(pa.array(texts), secret_key())
    )
    assert (
        unspaced == spaced
        and len(spaced) == 9
        and with_emoji == plain
        and len(plain) == 3
    )


def test_normalization_ignores_case_punctuation_and_unicode_form():
    plain, styled = hash_normalized_words(
        pa.array(["straße café 12 x", "“STRASSE”—CAFÉ, (12)_x!!"]), secret_key()
    )
    assert plain.tolist() == styled.tolist() and len(plain) == 4


def test_block_slices_cover_all_texts_and_isolate_oversized_text():
    blocks = list(block_slices(pa.array(["a", None, "b" * 2_000_000, *["c"] * 300])))
    assert [(block.start, block.stop) for block in blocks] == [
        (0, 2),
        (2, 3),
        (3, 259),
        (259, 303),
    ]
