"""Graph traversal to arbitrary depth.

The number of iterations is at most logarithmic in the longest path length. Each iteration is materialized to
shared scratch storage, so query plans stay short and losing an executor only reruns its own tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators import kernels
from broadsheet.operators.joins import skew_join
from broadsheet.operators.skew import find_hot_keys, with_salt
from broadsheet.sources.scratch import materialize

FOUND = "found"
DEAD_END = "dead_end"
CYCLE = "cycle"

# Each iteration chains this many materialized paths, multiplying the depth covered by the same factor.
_REACH_FACTOR = 4


def _partition_edges_by_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Repartition edges by one endpoint, chosen per ``seed``, to co-locate adjacent edges."""
    keyed_edges = edges.selectExpr(
        "*", f"least(xxhash64(src, {seed}), xxhash64(dst, {seed})) AS meeting"
    )
    hot_keys = find_hot_keys(keyed_edges, ["meeting"])
    return (
        with_salt(keyed_edges)
        .repartition("meeting", F.expr(hot_keys.salt_sql(["meeting"])))
        .select("src", "dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its connected component.

    ``edges`` holds undirected, non-null bigint pairs ``(src, dst)``. Each task contracts its own edges. Nodes seen
    by several tasks form the edges of a smaller graph between those tasks' results, and this repeats until no
    edges remain. A node yields one row per task regardless of its degree, so high-degree nodes cause no skew.
    """
    levels = []
    for seed in count():
        # Sort so that a retried task splits its edges into the same blocks.
        sorted_edges = edges.sortWithinPartitions("src", "dst")
        local_roots = sorted_edges.mapInArrow(
            kernels.local_components, "node bigint, root bigint"
        )
        level = materialize(
            local_roots.selectExpr(
                "*", "min(root) OVER (PARTITION BY node) AS component"
            ),
            "components",
        )
        levels.append(level.select("node", "component").distinct())
        remaining_edges = level.where("root != component").selectExpr(
            "root AS src", "component AS dst"
        )
        if remaining_edges.isEmpty():
            break
        edges = _partition_edges_by_endpoint(remaining_edges.distinct(), seed)

    labels = levels.pop()
    for level in reversed(levels):
        merged_df = skew_join(
            level, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = materialize(
            merged_df.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            ),
            "components",
        )
    return labels


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` from every ``node``, which must be unique, to the first terminal node (``is_end``).

    The result has ``node``, ``outcome`` (``FOUND``, ``DEAD_END`` at a null or dangling link, or ``CYCLE``)
    and, if a terminal node was found, its id as ``end`` and the number of ``hops`` to it.
    """
    targets = nodes.selectExpr("node AS end", "is_end AS arrived")
    first_hop = (
        nodes.where("NOT is_end")
        .selectExpr("node", "next AS end")
        .join(targets, "end", "left")
    )
    outcome_expr = f"CASE WHEN arrived THEN '{FOUND}' WHEN arrived IS NULL THEN '{DEAD_END}' END AS outcome"
    paths = materialize(
        first_hop.selectExpr("node", outcome_expr, "end", "1L AS hops"), "chains"
    )
    depth = 1

    # A longer chain must contain a node exactly `depth` hops from its end. Without one, unresolved paths are cycles.
    while paths.selectExpr(
        f"any(outcome IS NULL) AND any(outcome IS NOT NULL AND hops = {depth})"
    ).first()[0]:
        next_paths = paths.toDF("via", "onward_outcome", "onward_end", "onward_hops")
        for _ in range(_REACH_FACTOR - 1):
            paths = (
                paths.selectExpr("*", "IF(outcome IS NULL, end, node) AS via")
                .join(next_paths, "via")
                .selectExpr(
                    "node",
                    "coalesce(outcome, onward_outcome) AS outcome",
                    "IF(outcome IS NULL, onward_end, end) AS end",
                    "IF(outcome IS NULL, hops + onward_hops, hops) AS hops",
                )
            )
        paths = materialize(paths, "chains")
        depth = depth * _REACH_FACTOR

    resolved_paths = paths.selectExpr(
        "node",
        f"coalesce(outcome, '{CYCLE}') AS outcome",
        f"IF(outcome = '{FOUND}', end, NULL) AS end",
        f"IF(outcome = '{FOUND}', hops, NULL) AS hops",
    )
    return resolved_paths.union(
        nodes.where("is_end").selectExpr("node", f"'{FOUND}'", "node", "0L")
    )


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Build a closure table pairing each unique ``node`` with itself and every ``ancestor``, with minimum ``steps``.

    A ``parent`` missing from ``nodes`` is not an ancestor. Nodes in a cycle appear once as each other's ancestors.
    """
    parents = nodes.join(
        nodes.selectExpr("node AS parent"), "parent", "semi"
    ).selectExpr("node", "parent", "1")
    pairs = nodes.selectExpr("node", "node AS ancestor", "0 AS steps").union(parents)
    depth = 1
    while True:
        next_paths = pairs.where("steps > 0").toDF(
            "ancestor", "onward_ancestor", "onward_steps"
        )
        all_pairs = new_pairs = pairs
        for multiplier in range(1, _REACH_FACTOR):
            frontier = new_pairs.where(f"steps = {multiplier * depth}").join(
                next_paths, "ancestor"
            )
            new_pairs = frontier.selectExpr(
                "node", "onward_ancestor AS ancestor", "steps + onward_steps AS steps"
            )
            all_pairs = all_pairs.union(new_pairs)
        pairs = materialize(
            all_pairs.groupBy("node", "ancestor").agg(F.expr("min(steps) AS steps")),
            "ancestors",
        )
        depth *= _REACH_FACTOR
        if pairs.where(f"steps = {depth}").isEmpty():
            return pairs
