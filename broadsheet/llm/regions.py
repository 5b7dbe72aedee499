"""Recursively partition regions of sets around pivots until each fits in one task, then join each region locally.

Members are rows with the columns ``region``, ``doc_id``, ``copies``, ``size``, ``shingles`` and ``windows`` (the
bitmask described in ``voronoi``).

A dense cluster of near-duplicates falls within every pivot's window, so it cannot be split. Its core (the members
within half a radius of the pivot) forms a clique, so those links are counted without comparisons. Its fringe (the
non-anchor members) cannot link with each other. All other pairs are compared in tiles of bounded size.

When link counts are not needed, comparisons between members already known to be connected are skipped too. The core
is then every member connected to the cluster's most central member by links within its own chunk, which also handles
loosely connected clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.ragged import Ragged
from broadsheet.llm.voronoi import MAX_REGION_SHARE, MAX_REPLICATION, JaccardSpace
from broadsheet.operators.joins import skew_join
from broadsheet.session import shuffle_partitions
from broadsheet.sources.scratch import materialize

_MEMBER_COLUMNS = ("doc_id", "copies", "size", "shingles")
_MAX_LEVELS = 16
# Add a fixed overhead to each member's shingle count, so that the number of pairs per task is bounded too.
_LOAD_EXPR = "size + 64"
_IN_FRINGE = "windows & 1 = 1"


@dataclass(frozen=True)
class TaskSize:
    """The target task size in shingles: an even share of the total load, clamped between ``least`` and ``most``."""

    least: int
    most: int

    def among(self, members: DataFrame) -> int:
        total_load = members.selectExpr(f"coalesce(sum({_LOAD_EXPR}), 0)").first()[0]
        return min(
            max(total_load // shuffle_partitions(members.sparkSession), self.least),
            self.most,
        )


def join_regions(
    members: DataFrame, space: JaccardSpace, task_size: TaskSize, count_links: bool
) -> DataFrame:
    """Return each linked member's ``doc_id``, smallest reachable ID (``root``) and number of ``links``, per region.

    If ``count_links`` is false, the roots yield the same components, but ``links`` is an arbitrary positive number.
    """
    members = _materialize_members(members)
    leaves = []
    cores = []
    task_shingles = task_size.among(members)
    for level in count(1):
        oversized = materialize(
            _find_oversized_regions(members, task_shingles), "crowded"
        )
        if oversized.isEmpty():
            leaves.append(members)
            break
        leaves.append(skew_join(members, oversized, ["region"], "anti"))
        chunk_id = F.expr(f"pmod(xxhash64(doc_id, {level}), chunks)")
        chunked = skew_join(members, oversized, ["region"]).withColumn(
            "chunk", chunk_id
        )
        placed = _add_region_stats(_assign_to_pivots(chunked, space, level), level)
        dense = placed.where("NOT splits")
        dense = (
            dense
            if count_links
            else _add_region_stats(_reassign_to_hubs(dense, space), level)
        )
        dense = dense.withColumn("in_core", F.expr("in_core AND home = core.pivot"))
        core_members = dense.where("in_core AND core.copies > copies")
        cores.append(
            core_members.selectExpr("doc_id", "core.root", "core.copies - copies")
        )
        leaves.append(_tiles(dense, level))
        members = _materialize_members(_subregions(placed.where("splits"), level))

    def join_leaf(region: pa.Table) -> pa.Table:
        region = region.sort_by("doc_id")
        ids = region["doc_id"].to_numpy()
        sets = Ragged.from_arrow(region["shingles"])
        root, links = space.join(
            sets, region["windows"].to_numpy(), region["copies"].to_numpy()
        )
        has_links = links > 0
        return pa.table(
            {
                "doc_id": ids[has_links],
                "root": ids[root[has_links]],
                "links": links[has_links],
            }
        )

    regions = reduce(DataFrame.unionByName, leaves).groupBy("region")
    return reduce(
        DataFrame.union,
        cores,
        regions.applyInArrow(join_leaf, "doc_id bigint, root bigint, links bigint"),
    )


def _materialize_members(members: DataFrame) -> DataFrame:
    return materialize(members.select("region", "windows", *_MEMBER_COLUMNS), "regions")


def _find_oversized_regions(members: DataFrame, task_shingles: int) -> DataFrame:
    """Return the regions too large for one task, with the number of half-task ``chunks`` each needs."""
    sizes = members.groupBy("region").agg(
        F.expr(f"sum({_LOAD_EXPR}) AS load"), F.expr("count(*) AS members")
    )
    chunks_expr = f"least(ceil(2 * load / {task_shingles}), members) AS chunks"
    return sizes.selectExpr("region", "load", chunks_expr).where("chunks > 2")


def _assign_to_pivots(chunked: DataFrame, space: JaccardSpace, level: int) -> DataFrame:
    """Add each member's ``home`` pivot, ``distance`` to it, ``in_core`` flag and replication ``targets``."""
    candidates = (
        chunked.groupBy(
            "region",
            "chunks",
            F.expr(f"pmod(xxhash64({level}, doc_id), {space.pivots}) AS slot"),
        )
        .agg(F.expr(f"min_by(shingles, xxhash64(shingles, {level})) AS pivot"))
        .selectExpr(
            "region AS pivot_region",
            "explode(sequence(0L, chunks - 1)) AS pivot_chunk",
            "slot",
            "pivot",
        )
    )

    def assign_members(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        sets = Ragged.from_arrow(chunk["shingles"])
        distances = space.pivot_distances(
            sets, Ragged.from_arrow(pivots.sort_by("slot")["pivot"])
        )
        home, is_target = space.place(distances)
        distance = distances.min(axis=1)
        in_core = space.in_core(distance) & (chunk["windows"].to_numpy() == 0)
        targets = Ragged.of_sizes(
            np.nonzero(is_target)[1], is_target.sum(axis=1)
        ).to_arrow()
        new_columns = {
            "home": home,
            "distance": distance,
            "in_core": in_core,
            "targets": targets,
        }
        return pa.table(
            [*chunk.columns, *new_columns.values()], [*chunk.column_names, *new_columns]
        )

    pivots_by_chunk = materialize(candidates, "pivots").groupBy(
        "pivot_region", "pivot_chunk"
    )
    assignment_schema = (
        "home bigint, distance double, in_core boolean, targets array<bigint>"
    )
    schema = f"{chunked.schema.toNullable().toDDL()}, {assignment_schema}"
    return (
        chunked.groupBy("region", "chunk")
        .cogroup(pivots_by_chunk)
        .applyInArrow(assign_members, schema)
    )


def _reassign_to_hubs(dense: DataFrame, space: JaccardSpace) -> DataFrame:
    """Reassign each region's members to a single hub: the member closest to the pivot with the most members.

    A member is ``in_core`` if links within its chunk connect it to the hub, so comparisons stay within one chunk.
    """
    hubs = (
        dense.groupBy("region", "chunks", "home")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("min_by(shingles, struct(distance, doc_id)) AS hub"),
        )
        .groupBy("region", "chunks")
        .agg(F.expr("max_by(hub, struct(members, home)) AS hub"))
        .selectExpr(
            "region AS hub_region",
            "explode(sequence(0L, chunks - 1)) AS hub_chunk",
            "hub",
        )
    )

    def flag_core_members(chunk: pa.Table, hub: pa.Table) -> pa.Table:
        sets = Ragged.from_arrow(hub["hub"]).followed_by(
            Ragged.from_arrow(chunk["shingles"])
        )
        root, _ = space.join(
            sets,
            np.append(0, chunk["windows"].to_numpy()),
            np.ones(len(sets), np.int64),
        )
        return chunk.append_column("in_core", pa.array(root[1:] == 0))

    members = dense.select(
        "region", "load", "chunks", "chunk", "windows", *_MEMBER_COLUMNS
    )
    hubs_by_chunk = materialize(hubs, "hubs").groupBy("hub_region", "hub_chunk")
    schema = f"{members.schema.toNullable().toDDL()}, in_core boolean"
    flagged = (
        members.groupBy("region", "chunk")
        .cogroup(hubs_by_chunk)
        .applyInArrow(flag_core_members, schema)
    )
    # Remove core members from the fringe. Clearing their bitmask is safe because it can only add comparisons.
    assignment_exprs = {
        "home": "0L",
        "targets": "array(0L)",
        "windows": "IF(in_core, 0L, windows)",
    }
    return flagged.withColumns(
        {name: F.expr(expr) for name, expr in assignment_exprs.items()}
    )


def _add_region_stats(placed: DataFrame, level: int) -> DataFrame:
    """Materialize the members and add whether their region ``splits`` well, its largest ``core`` and ``fringe_load``."""
    placed = materialize(placed, "placed")
    pivot_stats = (
        placed.withColumn("pivot", F.explode("targets"))
        .withColumn("in_core", F.expr("in_core AND pivot = home"))
        .groupBy("region", "load", "pivot")
        .agg(
            F.expr(f"sum({_LOAD_EXPR}) / load AS share"),
            F.expr(f"sum(IF(in_core, {_LOAD_EXPR}, 0)) AS core_load"),
            F.expr(
                f"sum(IF({_IN_FRINGE} AND pivot = home, {_LOAD_EXPR}, 0)) AS fringe_load"
            ),
            F.expr("sum(copies) FILTER (WHERE in_core) AS copies"),
            F.expr("min(doc_id) FILTER (WHERE in_core) AS root"),
        )
    )
    can_split = f"max(share) <= {MAX_REGION_SHARE} AND sum(share) <= {MAX_REPLICATION} AND {level} < {_MAX_LEVELS}"
    region_stats = pivot_stats.groupBy("region").agg(
        F.expr(f"{can_split} AS splits"),
        F.expr("max(struct(core_load AS load, pivot, copies, root)) AS core"),
        F.expr("sum(fringe_load) AS fringe_load"),
    )
    return skew_join(placed, materialize(region_stats, "summaries"), ["region"])


def _subregions(placed: DataFrame, level: int) -> DataFrame:
    return placed.withColumn("target", F.explode("targets")).selectExpr(
        "concat(region, '/', target) AS region",
        f"windows | IF(target = home, 0L, {1 << level}L) AS windows",
        *_MEMBER_COLUMNS,
    )


def _tiles(dense: DataFrame, level: int) -> DataFrame:
    """Build one tile per pair of chunks, skipping core-core and fringe-fringe pairs.

    In a tile of two different chunks, only cross-chunk pairs count. Chunk IDs start at 0 for the core, at ``middle``
    for regular members and at ``fringe`` for the fringe. A fringe smaller than one chunk is merged into the regular
    chunks, since each extra chunk replicates the core.
    """
    hash_expr = f"xxhash64(doc_id, {level})"
    chunk_expr = f"""CASE WHEN in_core THEN pmod({hash_expr}, middle)
        WHEN in_fringe THEN fringe + pmod({hash_expr}, total - fringe) ELSE middle + pmod({hash_expr}, fringe - middle) END"""
    side_expr = f"CASE WHEN chunk < other THEN {1 << level}L WHEN chunk > other THEN {2 << level}L ELSE 0L END"
    return (
        dense.withColumn(
            "fringe_load", F.expr("IF(fringe_load / load * chunks < 1, 0, fringe_load)")
        )
        .selectExpr(
            "*",
            f"{_IN_FRINGE} AND fringe_load > 0 AS in_fringe",
            "ceil(core.load / load * chunks) AS middle",
            "middle + ceil((load - core.load - fringe_load) / load * chunks) AS fringe",
            "fringe + ceil(fringe_load / load * chunks) AS total",
            "IF(in_core, middle, 0) AS first_other",
            "IF(in_fringe, fringe, total) - 1 AS last_other",
        )
        .where("first_other <= last_other")
        .withColumns(
            {
                "chunk": F.expr(chunk_expr),
                "other": F.expr("explode(sequence(first_other, last_other))"),
            }
        )
        .selectExpr(
            "concat(region, '/', least(chunk, other), 'x', greatest(chunk, other)) AS region",
            f"windows | {side_expr} AS windows",
            *_MEMBER_COLUMNS,
        )
    )
