"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

The Jaccard similarity between an item and a document containing it is tiny and decreases as the document grows, so
no single signature length suits all pairs. Items and documents are therefore partitioned by size. For each pair of
partitions, the containment threshold sets the minimum overlap of a match, which determines how many min-hashes the
document signature needs to produce a collision. Every candidate is then verified against the full shingle sets.

An item with fewer words than the shingle width becomes a single narrower shingle. These items are partitioned
separately and probed with document shingles of the same width.

The index is broadcast in bounded-size shards, one at a time. Documents are scanned once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, select_id_and_text, with_numbered_columns
from broadsheet.llm.ragged import Ragged, locate
from broadsheet.llm.shingles import (
    HashKey,
    hash_normalized_words,
    secret_key,
    build_shingle_sets,
)
from broadsheet.llm.workers import map_text_batches, apply_text_udf
from broadsheet.operators.joins import skew_join
from broadsheet.operators.numbering import dense_id
from broadsheet.sources.scratch import materialize

MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
)

# Maximum size ratio between the largest and smallest set in a partition.
_ITEM_SIZE_RATIO = 2.0
_DOCUMENT_SIZE_RATIO = 1.25
_FILTER_SLOTS_PER_HASH = 16


@dataclass(frozen=True)
class ContainmentOptions:
    """Options for the containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's ``width``-word shingles.
    Items shorter than ``width`` must appear in full. Items with fewer than ``min_words`` words are skipped, so that
    short answers such as "yes" do not flag much of the corpus as contaminated.

    ``miss_rate`` bounds the false negative probability per matching pair. Each broadcast index shard holds up to
    ``index_shingles`` shingles, plus at most one extra item.
    """

    width: int = 5
    threshold: float = 0.75
    min_words: int = 1
    miss_rate: float = 1e-9
    index_shingles: int = 4_000_000

    def __post_init__(self) -> None:
        sizes = self.width, self.min_words, self.index_shingles
        if not (0 < self.threshold <= 1 and 0 <= self.miss_rate < 1) or min(sizes) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], the miss rate in [0, 1), and the sizes positive"
            )

    def least_overlap(self, item_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared shingles required to match an item of each size."""
        threshold = Fraction(self.threshold).limit_denominator()
        return -(-item_sizes * threshold.numerator // threshold.denominator)


@dataclass(frozen=True)
class _ItemPartition:
    """Inverted index from signature hashes to items, for one partition of similarly sized items."""

    hashes: np.ndarray
    items: Ragged
    occupied: np.ndarray
    signature_share: float

    @classmethod
    def of(
        cls, sets: Ragged, rows: np.ndarray, options: ContainmentOptions
    ) -> _ItemPartition:
        min_overlap = options.least_overlap(sets.sizes[rows])
        # Prefix filter: the smallest hash an item shares with a matching document always falls within this prefix.
        signatures = sets.take(rows).heads(sets.sizes[rows] - min_overlap + 1)
        order = np.argsort(signatures.values)
        items = Ragged.of_runs(
            signatures.values[order], rows[signatures.row_of_values()[order]]
        )
        hashes = signatures.values[order][items.offsets[:-1]]
        occupied = np.zeros(
            1 << (len(hashes) * _FILTER_SLOTS_PER_HASH).bit_length(), bool
        )
        occupied[hashes & (len(occupied) - 1)] = True
        # A signature with a fraction s of a document's shingles misses all o shared ones with probability (1 - s) ** o.
        return cls(
            hashes, items, occupied, 1 - options.miss_rate ** (1 / min_overlap.min())
        )

    def candidates(
        self, documents: Ragged, size_bounds: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (document, item) row index pairs whose signatures share a hash."""
        signatures = documents.heads(
            np.ceil(size_bounds * self.signature_share).astype(np.int64)
        )
        probes = np.flatnonzero(
            self.occupied[signatures.values & (len(self.occupied) - 1)]
        )
        found, positions = locate(self.hashes, signatures.values[probes])
        doc_rows = np.searchsorted(signatures.offsets, probes[found], "right") - 1
        items = self.items.take(positions)
        return set(
            zip(np.repeat(doc_rows, items.sizes).tolist(), items.values.tolist())
        )


def _size_bounds(sizes: np.ndarray, ratio: float) -> np.ndarray:
    """Return the upper bound of the partition containing each size."""
    return ratio ** np.ceil(np.log(np.maximum(sizes, 1)) / math.log(ratio))


class _ItemIndex:
    """Index of one benchmark shard: signatures partitioned by width and size, plus full sets for verification."""

    def __init__(self, items: pa.Table, options: ContainmentOptions, key: HashKey):
        self._ids = items["item_id"].combine_chunks()
        self._sets = Ragged.from_arrow(items["shingles"])
        self._options, self._key = options, key
        widths = items["width"].to_numpy()
        bounds = _size_bounds(self._sets.sizes, _ITEM_SIZE_RATIO)
        self._partitions: dict[int, list[_ItemPartition]] = {}
        for width, bound in set(zip(widths.tolist(), bounds.tolist())):
            rows = np.flatnonzero((widths == width) & (bounds == bound))
            self._partitions.setdefault(width, []).append(
                _ItemPartition.of(self._sets, rows, options)
            )

    def _verified(self, texts: pa.Array) -> np.ndarray:
        """Return verified matches as a (3, n) array of text indices, item indices and shared shingle counts."""
        words = hash_normalized_words(texts, self._key)
        overlaps = []
        for width, partitions in self._partitions.items():
            documents = build_shingle_sets(words, width)
            bounds = _size_bounds(documents.sizes, _DOCUMENT_SIZE_RATIO)
            overlaps += [
                (row, item, locate(documents[row], self._sets[item])[0].sum())
                for partition in partitions
                for row, item in partition.candidates(documents, bounds)
            ]
        _, items, shared_counts = candidates = (
            np.array(overlaps, np.int64).reshape(-1, 3).T
        )
        return candidates[
            :, shared_counts >= self._options.least_overlap(self._sets.sizes[items])
        ]

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_rows, item_rows, shared_counts = self._verified(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_rows),
                "item_id": self._ids.take(item_rows),
                "shared_shingles": shared_counts,
                "item_shingles": self._sets.sizes[item_rows],
            }
        )

    def contains_any(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.isin(np.arange(len(texts)), self._verified(texts)[0]))


def _build_item_shingle_sets(
    benchmark: DataFrame, options: ContainmentOptions, key: HashKey
) -> DataFrame:
    """Return the shingle ``width`` and shingle set of each distinct item with at least ``min_words`` words."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_normalized_words(batch["text"], key)
            widths = np.minimum(words.sizes, options.width)
            is_eligible = words.sizes >= options.min_words
            for width in np.unique(widths[is_eligible]).tolist():
                rows = np.flatnonzero(is_eligible & (widths == width))
                sets = build_shingle_sets(words.take(rows), width).to_arrow()
                yield pa.record_batch(
                    {
                        "item_id": batch["doc_id"].take(rows),
                        "width": widths[rows],
                        "shingles": sets,
                    }
                )

    schema = "item_id bigint, width bigint, shingles array<bigint>"
    return map_text_batches(
        select_id_and_text(benchmark, "item_id", "text"), shingle_batches, schema
    ).distinct()


class _StoredBenchmark:
    """Item shingle sets materialized to shared storage and split into shards (``parts``) small enough to broadcast."""

    def __init__(self, benchmark: DataFrame, options: ContainmentOptions):
        self._options = options
        self._key = secret_key()
        size = options.index_shingles
        items = materialize(
            _build_item_shingle_sets(benchmark, options, self._key), "benchmark"
        )
        total = items.selectExpr("coalesce(sum(size(shingles)), 0)").first()[0]
        self.parts = [items]
        if total > size:
            items = materialize(
                dense_id(
                    items, ["item_id", "shingles"], "last", weight="size(shingles)"
                ),
                "benchmark",
            )
            self.parts = [
                items.where(f"last > {start} AND last <= {start + size}")
                for start in range(0, total, size)
            ]

    def broadcast(self, shard: DataFrame) -> Broadcast:
        """Build and broadcast the index for one shard in ``parts``."""
        return shard.sparkSession.sparkContext.broadcast(
            _ItemIndex(shard.toArrow(), self._options, self._key)
        )

    def in_turn(self, search: Callable[[Broadcast], DataFrame]) -> DataFrame:
        """Run ``search`` on each shard sequentially and union the results.

        Each result is materialized and its broadcast destroyed before the next index is built.
        """
        results = []
        for shard in self.parts:
            index = self.broadcast(shard)
            results.append(materialize(search(index), "matches"))
            index.destroy()
        return reduce(DataFrame.union, results)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the ``MATCH_SCHEMA`` columns and ``containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are never truncated, and matching ignores case
    and punctuation. In scripts without spaces, such as Chinese or Thai, each character counts as a word. An item
    shorter than the shingle width matches wherever its words appear consecutively. The threshold is inclusive.

    Null texts and texts without words never match, and null ids are reported as null. Duplicate documents are
    reported once per row, while duplicate items are deduplicated. Other columns are ignored. The result is empty if
    either input is empty.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    stored_benchmark = _StoredBenchmark(benchmark, options)

    def search(index: Broadcast) -> DataFrame:
        return map_text_batches(
            texts, lambda batches: map(index.value.search, batches), MATCH_SCHEMA
        )

    matches = (
        search(stored_benchmark.broadcast(*stored_benchmark.parts))
        if len(stored_benchmark.parts) == 1
        else stored_benchmark.in_turn(search)
    )
    return matches.selectExpr("*", "shared_shingles / item_shingles AS containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows of ``docs`` whose text contains a benchmark item, as defined by ``find_contamination``.

    Only the text column is checked, and it is never truncated. All other rows are unchanged, including duplicates
    and null texts, and an empty benchmark drops nothing. With a single index shard, rows are filtered during the
    scan. Otherwise, digests of the contaminated texts are computed per shard and anti-joined against ``docs``.
    """
    stored_benchmark = _StoredBenchmark(benchmark, options)
    text = column(text_column).cast("string")

    def is_contaminated(index: Broadcast) -> Column:
        return apply_text_udf(
            text, lambda texts: index.value.contains_any(texts), "boolean"
        )

    if len(stored_benchmark.parts) == 1:
        return docs.where(
            ~is_contaminated(stored_benchmark.broadcast(*stored_benchmark.parts))
        )
    digest = F.unhex(F.sha2(text, 256))
    matched_digests = stored_benchmark.in_turn(
        lambda index: docs.where(is_contaminated(index))
        .select(digest.alias("digest"))
        .distinct()
    )
    clean_docs = skew_join(
        with_numbered_columns(docs, digest=digest), matched_digests, ["digest"], "anti"
    )
    return clean_docs.drop("digest").toDF(*docs.columns)
