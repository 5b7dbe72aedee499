"""Partition a corpus into neighbourhoods (blocks) so that similar documents always fall in the same one.

Unrelated texts are all at Jaccard distance 1 from each other and from every pivot, so the triangle inequality cannot
prune them. This module uses prefix filtering instead. With shingles ordered from rare to frequent, two sets that
share a fraction ``t`` of their shingles have their rarest common shingle within the first ``1 - t`` of each set.
Sets that are not connected by such prefix shingles cannot be similar, so there are no false negatives.

For the smaller set, that shingle is within the tighter prefix ``(1 - t) / (1 + t)``. A set with a shared shingle in
that prefix is an anchor, and every similar pair includes one. Pages built from a common template are rarely anchors.

Shingles that occur in the same documents are interchangeable and are grouped by ``holders``, a hash of their
posting list.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import hash_sample
from broadsheet.llm.ragged import Ragged, locate
from broadsheet.llm.shingles import Shingler, mix
from broadsheet.llm.workers import map_text_batches
from broadsheet.operators.graphs import connected_components
from broadsheet.operators.joins import skew_join
from broadsheet.session import shuffle_partitions
from broadsheet.sources.scratch import materialize

# Boilerplate is detected from a sample and never shuffled. Which shingles it covers affects only load balancing.
_SAMPLED_DOCUMENTS = 1000
_MIN_BOILERPLATE_HITS = 4
_MAX_BOILERPLATE_SHINGLES = 1 << 17

_POSTINGS_PER_BUCKET = 1 << 20
_EDGES_PER_TASK = 1 << 20


def components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Run ``connected_components`` with the partition count sized for at most ``max_edges`` edges."""
    return connected_components(
        edges.toDF("src", "dst").coalesce(
            max(1, math.ceil(max_edges / _EDGES_PER_TASK))
        )
    )


@dataclass(frozen=True)
class RarityOrder:
    """A global ordering of a corpus's shingles by document frequency, with boilerplate last."""

    shingler: Shingler
    threshold: Fraction
    boilerplate: Broadcast

    PROFILE_SCHEMA = "needed bigint, rare_boilerplate array<bigint>"

    @classmethod
    def of(
        cls, texts: DataFrame, shingler: Shingler, threshold: Fraction
    ) -> RarityOrder:
        """Build the ordering from ``doc_id`` and ``text`` rows, using ``shingler`` to compute their shingle sets."""

        def shingle_fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = shingler.sets(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(sets.row_of_values()),
                        "shingle": sets.values,
                    }
                )

        spark = texts.sparkSession
        rate = (_SAMPLED_DOCUMENTS + shuffle_partitions(spark)) / max(texts.count(), 1)
        frequent = (
            map_text_batches(
                texts.where(hash_sample(F.col("doc_id"), rate)),
                shingle_fn,
                "doc_id bigint, shingle bigint",
            )
            .groupBy("shingle")
            .agg(
                F.expr("count(*) AS hits"),
                F.expr("bit_xor(xxhash64(doc_id)) AS holders"),
            )
            .where(f"hits >= {_MIN_BOILERPLATE_HITS}")
            .orderBy(F.desc("hits"), "shingle")
            .limit(_MAX_BOILERPLATE_SHINGLES)
            .toArrow()
            .sort_by("shingle")
        )
        rank_keys = np.column_stack(
            [frequent["hits"].to_numpy(), frequent["holders"].to_numpy()]
        )
        ranks = np.unique(rank_keys, axis=0, return_inverse=True)[1].ravel()
        return cls(
            shingler,
            threshold,
            spark.sparkContext.broadcast((frequent["shingle"].to_numpy(), ranks)),
        )

    def profile(self, sets: Ragged) -> dict[str, pa.Array]:
        """Compute the per-set columns required by ``neighbourhoods``.

        A similar set must share at least ``needed`` non-boilerplate shingles. If none are needed, it may share
        only boilerplate, which must then include a shingle whose rank is listed in ``rare_boilerplate``.
        """
        shingles, ranks = self.boilerplate.value
        is_boilerplate, indices = locate(shingles, sets.values)
        doc_ranks = Ragged.of_sizes(ranks[indices], sets.sums(is_boilerplate))
        doc_ranks = Ragged(
            doc_ranks.values[np.lexsort((doc_ranks.values, doc_ranks.row_of_values()))],
            doc_ranks.offsets,
        )
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        # Shingles are counted by a truncated hash, so colliding shingles within a set may count as one.
        collisions = (
            sets.sizes - Ragged(_short_hash(sets.values), sets.offsets).distinct().sizes
        )
        return {
            "needed": pa.array(min_overlap - doc_ranks.sizes - collisions),
            "rare_boilerplate": doc_ranks.heads(
                np.maximum(doc_ranks.sizes - min_overlap + 1, 0)
            )
            .distinct()
            .to_arrow(),
        }

    def neighbourhoods(
        self, texts: DataFrame, sets: DataFrame, total_shingles: int
    ) -> DataFrame:
        """Return ``doc_id``, ``neighbourhood`` and ``is_anchor`` for the profiled ``sets``, excluding singletons."""
        prefixes = materialize(
            self._rare_shingles(texts, sets, total_shingles), "rare-shingles"
        )
        hubs = (
            prefixes.groupBy("holders")
            .agg(
                F.expr("min(doc_id) AS hub"),
                F.expr("count(*) > 1 AND any(anchors) AS connects"),
            )
            .where("connects")
        )
        edges = (
            skew_join(prefixes, hubs, ["holders"])
            .where("doc_id != hub")
            .select("doc_id", "hub")
            .distinct()
        )
        anchors = prefixes.groupBy("doc_id").agg(F.expr("any(anchors) AS is_anchor"))
        return (
            components(edges, prefixes.count())
            .toDF("doc_id", "neighbourhood")
            .join(anchors, "doc_id")
        )

    def _rare_shingles(
        self, texts: DataFrame, sets: DataFrame, total_shingles: int
    ) -> DataFrame:
        """Return ``doc_id`` and ``holders`` for each set's shared prefix shingles.

        ``anchors`` flags the shingles that make the set an anchor.
        """
        buckets = max(1, math.ceil(total_shingles / _POSTINGS_PER_BUCKET))
        postings = map_text_batches(
            texts,
            lambda batches: self._post(batches, buckets),
            "bucket int, keys binary, ids binary",
        )
        shared = postings.groupBy("bucket").applyInArrow(
            _find_shared_postings, "doc_id bigint, docs bigint, holders bigint"
        )
        margin = 2 * self.threshold / (1 + self.threshold) - self.threshold
        sets = sets.selectExpr(
            "*",
            f"needed + n_shingles * {margin.numerator} DIV {margin.denominator} AS anchoring",
        )
        frequency_window = "PARTITION BY doc_id ORDER BY docs DESC, holders DESC ROWS UNBOUNDED PRECEDING"
        prefixes = (
            shared.groupBy("doc_id", "docs", "holders")
            .count()
            .withColumn("reachable", F.expr(f"sum(count) OVER ({frequency_window})"))
            .join(sets, "doc_id")
            .where("reachable >= needed AND docs > copies")
            .selectExpr("doc_id", "holders", "reachable >= anchoring AS anchors")
        )
        return prefixes.union(
            sets.selectExpr("doc_id", "explode(rare_boilerplate)", "anchoring <= 0")
        )

    def _post(
        self, batches: Iterable[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit a (shingle, document id) posting for each non-boilerplate shingle, hash-bucketed for counting."""
        shingles, ids = [], []
        for batch in batches:
            sets = self.shingler.sets(batch["text"])
            sets = sets.where(~locate(self.boilerplate.value[0], sets.values)[0])
            shingles.append(sets.values)
            ids.append(np.repeat(batch["doc_id"].to_numpy(), sets.sizes))
            if sum(map(len, ids)) >= _POSTINGS_PER_BUCKET:
                yield _encode_postings(
                    np.concatenate(shingles), np.concatenate(ids), buckets
                )
                shingles, ids = [], []
        if ids:
            yield _encode_postings(
                np.concatenate(shingles), np.concatenate(ids), buckets
            )


def _short_hash(shingles: np.ndarray) -> np.ndarray:
    """Return the 32-bit keys that identify shingles within a bucket. A collision can only enlarge a neighbourhood."""
    return (shingles >> 32).astype(np.int32)


def _encode_postings(
    shingles: np.ndarray, ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Encode one row per bucket at just over four bytes per posting, with ids delta-encoded and compressed."""
    bucket = (shingles.astype(np.uint32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    rows_by_bucket = Ragged.of_runs(bucket[order], order)
    return pa.record_batch(
        {
            "bucket": bucket[order[rows_by_bucket.offsets[:-1]]].astype(np.int32),
            "keys": pa.array(
                [_short_hash(shingles[rows]).tobytes() for rows in rows_by_bucket],
                pa.binary(),
            ),
            "ids": pa.array(
                [
                    zlib.compress(np.diff(ids[rows], prepend=0), 1)
                    for rows in rows_by_bucket
                ],
                pa.binary(),
            ),
        }
    )


def _find_shared_postings(parcels: pa.Table) -> pa.Table:
    """Decode a bucket's postings and return those whose shingle occurs in multiple documents.

    Each row has the ``doc_id``, the shingle's document frequency (``docs``) and its posting list hash (``holders``).
    """
    keys = np.frombuffer(b"".join(parcels["keys"].to_pylist()), np.int32)
    delta_buffers = map(zlib.decompress, parcels["ids"].to_pylist())
    ids = np.concatenate(
        [np.frombuffer(buffer, np.int64).cumsum() for buffer in delta_buffers]
    )
    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    posting_lists = Ragged.of_runs(packed_keys >> 32, ids[packed_keys & 0xFFFFFFFF])
    posting_lists = posting_lists.take(np.flatnonzero(posting_lists.sizes > 1))
    return pa.table(
        {
            "doc_id": posting_lists.values,
            "docs": np.repeat(posting_lists.sizes, posting_lists.sizes),
            "holders": np.repeat(
                posting_lists.sums(mix(posting_lists.values)), posting_lists.sizes
            ),
        }
    )
