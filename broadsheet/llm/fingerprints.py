"""Order MinHash (Marçais et al. 2019): locality-sensitive fingerprints for edit distance.

Standard MinHash treats a text as a set, so it cannot detect repetition or reordering. Order MinHash tags each k-mer
with its occurrence number to capture repetition. For each of several permutations, it selects the few smallest
tagged k-mers and hashes them together in text order to capture reordering.

The permutations are evenly spaced rotations of a single hash ring. Each is uniformly random, but a text only needs
to be hashed and sorted once for all of them. Everything is computed per row with built-in Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, let

# Token patterns: whitespace-delimited words (each East Asian character is its own word), or single characters.
WORDS = r"[^\s\u2E80-\uD7FF]+|\S"
CHARACTERS = r"(?s)."

_DIGITS_PER_TUPLE = 8


def _pack_entry(hash_value: Column, position: Column) -> Column:
    """Pack a 32-bit hash and a position into one bigint that sorts by hash, then by position."""
    return F.shiftleft(hash_value.cast("bigint"), 32).bitwiseOR(position.cast("bigint"))


def _unpack_hash(entry: Column) -> Column:
    return F.shiftright(entry, 32)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(0xFFFFFFFF)


def _count_below(entries: Column, strides: Column, hash_value: Column) -> Column:
    """Count the sorted ``entries`` with a hash below ``hash_value``, by binary search over descending ``strides``."""

    def advance_search(count: Column, stride: Column) -> Column:
        return F.when(
            _unpack_hash(F.get(entries, count + stride - 1)) < hash_value,
            count + stride,
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance_search)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash fingerprinting scheme.

    A fingerprint has ``tuples`` hashes, each covering ``tuple_size`` k-mers. A k-mer is ``k`` consecutive tokens
    matching ``token_pattern``.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 32
    token_pattern: str = WORDS

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError(
                "k, the tuple size and the number of tuples must be positive"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the hex fingerprint of the full ``text``. Fewer than ``k`` tokens (even zero) form a single k-mer."""

        def fingerprint_tokens(tokens: Column) -> Column:
            bits = F.sequence(
                F.floor(F.log2(F.size(tokens) + 1)).cast("int"), F.lit(0), F.lit(-1)
            )
            strides = F.transform(
                bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit)
            )
            return let(
                strides, lambda bound_strides: self._signature(tokens, bound_strides)
            )

        non_null_text = F.coalesce(text.cast("string"), F.lit(""))
        return let(
            F.regexp_extract_all(non_null_text, F.lit(self.token_pattern), 0),
            fingerprint_tokens,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching tuples, from 0 to 1."""
        tuples = (
            F.regexp_extract_all(side, F.lit(f".{{{_DIGITS_PER_TUPLE}}}"), 0)
            for side in (left, right)
        )
        matches = F.zip_with(
            *tuples, lambda left_hash, right_hash: F.when(left_hash == right_hash, True)
        )
        return F.size(F.array_compact(matches)) / self.tuples

    def _kmer(self, tokens: Column, position: Column) -> list[Column]:
        return [
            F.get(tokens, position + offset if offset else position)
            for offset in range(self.k)
        ]

    def _circle(self, tokens: Column, strides: Column) -> Column:
        """Build the hash ring: sorted entries for all k-mers, each hashed with its occurrence number."""

        def rehash_with_occurrences(kmers: Column) -> Column:
            def rehash_entry(entry: Column, index: Column) -> Column:
                is_repeat = _unpack_hash(F.get(kmers, index - 1)) == _unpack_hash(entry)
                occurrence = F.when(
                    is_repeat, index - _count_below(kmers, strides, _unpack_hash(entry))
                ).otherwise(0)
                return _pack_entry(
                    F.hash(_pack_entry(_unpack_hash(entry), occurrence)),
                    _unpack_position(entry),
                )

            return F.sort_array(F.transform(kmers, rehash_entry))

        positions = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))
        entries = F.transform(
            positions,
            lambda position: _pack_entry(
                F.hash(*self._kmer(tokens, position)), position
            ),
        )
        return let(F.sort_array(entries), rehash_with_occurrences)

    def _signature(self, tokens: Column, strides: Column) -> Column:
        def hash_tuple(ring: Column, start: Column) -> Column:
            min_entries = (
                ring[(start + rank) % F.size(ring)] for rank in range(self.tuple_size)
            )
            sorted_positions = F.sort_array(
                F.array(*(_unpack_position(entry).cast("int") for entry in min_entries))
            )
            kmers = F.transform(
                sorted_positions,
                lambda position: F.xxhash64(*self._kmer(tokens, position)),
            )
            return F.lpad(
                F.hex(F.shiftrightunsigned(F.xxhash64(kmers), 32)),
                _DIGITS_PER_TUPLE,
                "0",
            )

        def build_signature(ring: Column) -> Column:
            origins = F.lit(
                [
                    (rotation << 32) // self.tuples - (1 << 31)
                    for rotation in range(self.tuples)
                ]
            )
            start_indices = F.transform(
                origins, lambda origin: _count_below(ring, strides, origin)
            )
            return F.array_join(
                F.transform(start_indices, lambda start: hash_tuple(ring, start)), ""
            )

        return let(self._circle(tokens, strides), build_signature)


def add_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash(), text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``, computed only from each text's tokens.

    Texts are never truncated. Null, empty and blank texts share a fingerprint, as do duplicate rows. An existing
    ``fingerprint`` column is overwritten and all others are preserved. Empty input produces an empty result.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(column(text_column)))
