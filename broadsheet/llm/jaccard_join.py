"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Documents are deduplicated by shingle set, so any number of exact duplicates becomes a single point.
2. The points are partitioned into ``neighbourhoods`` such that no link crosses between them.
3. Each neighbourhood is joined as a metric space: pivots partition it into Voronoi regions, points near a boundary
   are replicated across it, and the regions are split recursively, first across the cluster (``regions``) and then
   within a task (``voronoi``), where the remaining pairs are compared exactly.
4. Tasks emit a link count and a spanning edge per point rather than all pairs, and connected components are computed
   from those edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import broadcast_if_small, filter_by_ids, select_id_and_text
from broadsheet.llm.neighbourhoods import RarityOrder, components
from broadsheet.llm.ragged import Ragged
from broadsheet.llm.regions import TaskSize, join_regions
from broadsheet.llm.shingles import Shingler
from broadsheet.llm.voronoi import JaccardSpace
from broadsheet.llm.workers import map_text_batches
from broadsheet.operators.joins import skew_join
from broadsheet.sources.scratch import materialize


@dataclass(frozen=True)
class JoinOptions:
    """Options for the Jaccard similarity join.

    Documents are linked if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    The other options only affect partitioning. A region is split around up to ``pivots`` pivots: across the cluster
    if it has more than ``task_shingles`` shingles, and within its task if it has more than ``leaf_size`` sets.
    A region above ``spread_shingles`` is also split across the cluster if it exceeds the average load per task.
    """

    width: int = 5
    threshold: float = 0.75
    pivots: int = 16
    task_shingles: int = 1 << 20
    leaf_size: int = 16
    spread_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        sizes = (
            self.width,
            self.pivots,
            self.task_shingles,
            self.leaf_size,
            self.spread_shingles,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all other options positive"
            )


def jaccard_join(
    docs: DataFrame,
    options: JoinOptions = JoinOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link similar documents and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Texts are tokenized on ASCII whitespace, with
    A to Z lowercased, and are never truncated. Shingles are compared as 64-bit hashes under a secret key, so hash
    collisions cannot be crafted to force a link. The threshold is inclusive.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same but much cheaper to compute when
    a text has many near-duplicates, because documents already known to be connected are not compared.

    A text shorter than the shingle width becomes a single shingle. A null or blank text has no shingles or links and
    forms its own component. A row with a null id has no links and a null component. Duplicate rows count as one
    document but are reported once per row, and an id with multiple texts is reported for each text. Other columns
    are ignored. Empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    space = JaccardSpace(
        Fraction(options.threshold).limit_denominator(10_000),
        options.pivots,
        options.leaf_size,
    )
    order = RarityOrder.of(texts_with_id, Shingler(options.width), space.threshold)

    profiles = materialize(_build_set_profiles(texts, order), "profiles")
    sets = materialize(
        profiles.where("digest IS NOT NULL")
        .groupBy("digest", "n_shingles", "needed", "rare_boilerplate")
        .agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(DISTINCT doc_id) AS copies"),
            F.expr("count(*) AS rows"),
        ),
        "sets",
    )
    total_shingles, has_duplicates = sets.selectExpr(
        "coalesce(sum(n_shingles * rows), 0)", "any(rows > copies)"
    ).first()
    neighbours = order.neighbourhoods(texts_with_id, sets, total_shingles).join(
        sets, "doc_id"
    )
    members = _members(texts_with_id, neighbours, order.shingler)
    members = members.dropDuplicates(["digest"]) if has_duplicates else members
    task_size = TaskSize(options.spread_shingles, options.task_shingles)
    edges = materialize(join_regions(members, space, task_size, count_links), "linked")

    component_ids = components(edges.select("doc_id", "root"), edges.count()).toDF(
        "doc_id", "component"
    )
    linked_sets = (
        sets.join(
            edges.groupBy("doc_id").agg(F.expr("sum(links) AS links")), "doc_id", "left"
        )
        .join(component_ids, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
        .where("links > 0")
    )
    documents = profiles.select("doc_id", "n_shingles", "digest")
    joined = skew_join(documents, linked_sets, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    options: JoinOptions = JoinOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the minimum id in each ``jaccard_join`` component.

    All columns are preserved. Documents without words and rows with a null id are kept. Rows with the same id and
    text are reduced to one. An id with multiple texts is dropped only if each has a near-duplicate with a lower id.
    """
    duplicates = materialize(
        jaccard_join(docs, options, id_column, text_column, count_links=False)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("any(component_id = doc_id) AS stays"),
            F.expr("count(*) AS row_count"),
        )
        .where("NOT stays OR row_count > 1"),
        "duplicates",
    )
    unique_docs = filter_by_ids(docs, id_column, duplicates.select("doc_id"), "anti")
    multi_row_ids = duplicates.where("stays").select("doc_id")
    if multi_row_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, id_column, multi_row_ids, "semi").dropDuplicates(
            [id_column, text_column]
        )
    )


def _compute_digests(sets: Ragged) -> pa.Array:
    return pa.array(
        [hashlib.sha256(row).digest()[:16] if len(row) else None for row in sets],
        pa.binary(),
    )


def _build_set_profiles(texts: DataFrame, order: RarityOrder) -> DataFrame:
    """Summarize each row's shingle set. ``digest`` is null for rows that cannot link (null id or no shingles)."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = order.shingler.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": _compute_digests(sets),
                    **order.profile(sets),
                }
            )

    profiles = map_text_batches(
        texts,
        profile_batches,
        f"doc_id bigint, n_shingles bigint, digest binary, {order.PROFILE_SCHEMA}",
    )
    return profiles.withColumn("digest", F.expr("IF(doc_id IS NULL, NULL, digest)"))


def _members(texts: DataFrame, neighbours: DataFrame, shingler: Shingler) -> DataFrame:
    """Return the full shingle sets of documents with neighbours, using the neighbourhood as the initial region."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingler.sets(batch["text"])
            batch_with_digest = batch.drop_columns("text").append_column(
                "own", _compute_digests(sets)
            )
            yield batch_with_digest.append_column("shingles", sets.to_arrow())

    # Two non-anchor sets cannot link, so set the first bit of their exclusion mask to skip the comparison.
    candidates = neighbours.selectExpr(
        "doc_id",
        "neighbourhood",
        "copies",
        "digest",
        "bigint(NOT is_anchor) AS windows",
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidates, "neighbours")), "doc_id"
    )
    sets = map_text_batches(
        candidate_texts,
        shingle_batches,
        f"{candidates.schema.toNullable().toDDL()}, own binary, shingles array<bigint>",
    )
    # An id can have multiple texts, so keep only those matching the candidate's digest.
    return sets.where("own = digest").selectExpr(
        "*", "string(neighbourhood) AS region", "size(shingles) AS size"
    )
