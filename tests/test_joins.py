"""Tests for hot key detection, salted joins, lookups and per-key limits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from broadsheet.errors import SchemaError
from broadsheet.operators.joins import CELL, JoinGrid, enrich, fanout_join, skew_join
from broadsheet.operators.limits import limit_per_key
from broadsheet.operators.lookups import lookup_first, lookup_scalar
from broadsheet.operators.sizing import estimated_bytes, fits_broadcast, is_small
from broadsheet.operators.skew import SALT, HotKeys, find_hot_keys, with_salt
from broadsheet.plans.teams import team_links
from broadsheet.session import session_settings
from broadsheet.sources.scratch import materialize
from tests.support import to_multiset, make_df, physical_plan


def skewed(spark, column, hot_keys, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice([*hot_keys, rng.randrange(200)]), rng.randrange(3))
        for _ in range(200)
    ]
    return materialize(make_df(spark, rows, f"k bigint, {column} int"), "skewed")


def test_only_frequent_keys_are_hot(at_scale):
    df = at_scale.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN NULL ELSE id END AS k"
    )
    salt_count_sql = find_hot_keys(df, ["k"]).pieces_sql(["k"])
    salt_counts = dict(
        df.selectExpr("k", f"{salt_count_sql} AS pieces")
        .where("pieces > 1")
        .distinct()
        .collect()
    )
    assert salt_counts.keys() == {-1, None} and salt_counts[-1] > salt_counts[None]


def test_salts_are_unique_for_duplicate_rows_and_independent_of_input_splits(spark):
    duplicates_df = materialize(spark.range(500).selectExpr("1 AS k"), "copies")
    salts = to_multiset(with_salt(duplicates_df).select(SALT))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert to_multiset(with_salt(duplicates_df).select(SALT)) == salts
    assert len(salts) == 500


def test_join_grid_distributes_heavily_duplicated_rows_evenly(at_scale):
    df = materialize(
        at_scale.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS k"), "copies"
    )
    salted_df, _ = JoinGrid(["k"], find_hot_keys(df, ["k"])).place(df, df.distinct())
    assert salted_df.groupBy("k", CELL).count().agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_matches_plain_join_with_hot_keys_on_both_sides(at_scale, how):
    left_df = skewed(at_scale, "a", [1, 2, 900, None], 1)
    right_df = skewed(at_scale, "b", [1, 3, 901, None], 2)
    assert find_hot_keys(left_df, ["k"]) and find_hot_keys(right_df, ["k"])
    assert to_multiset(fanout_join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


def test_join_grid_limits_cell_count_for_key_hot_on_both_sides():
    grid = JoinGrid(["k"], HotKeys({1: 250_000, 2: 900}), HotKeys({1: 250_000, 3: 40}))
    assert grid.left_hot.pieces == {1: 500, 2: 900} and grid.right_hot.pieces == {
        1: 500,
        3: 40,
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(at_scale, how):
    large_df = skewed(at_scale, "a", [1, 900, None], 3)
    lookup_df = skewed(at_scale, "b", [], 4)
    joined_df = skew_join(large_df, lookup_df, ["k"], how)
    assert CELL in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(large_df.join(lookup_df, "k", how))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = physical_plan(
        skew_join(spark.range(10**9).toDF("k"), spark.range(10).toDF("k"), ["k"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (500, False)])
def test_materialized_lookup_broadcast_depends_on_memory_size_not_disk_size(
    spark, width, is_broadcast
):
    lookup_df = materialize(
        spark.range(2000).selectExpr("xxhash64(id) AS k", f"repeat('x', {width}) AS v"),
        "lookup",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15000"}):
        assert not fits_broadcast(lookup_df)
        plan = physical_plan(
            skew_join(spark.range(100_000).toDF("k"), lookup_df, ["k"])
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_salting_rejects_mismatched_join_key_types(at_scale):
    with pytest.raises(SchemaError, match="equal types"):
        skew_join(
            skewed(at_scale, "a", [1], 5), make_df(at_scale, [(1,)], "k int"), ["k"]
        )


def test_enrich_preserves_column_order_and_allows_reusing_lookup_column(spark):
    df = make_df(spark, [("x", 1), ("y", 2), ("z", None)], "name string, branch int")
    branches_df = make_df(
        spark, [(1, "North"), (None, "Nowhere")], "id int, name string"
    )
    enriched_df = enrich(df, branches_df, {"branch": "id"}, {"a": "name", "b": "name"})
    assert enriched_df.columns == ["name", "branch", "a", "b"]
    assert to_multiset(enriched_df) == to_multiset([("x", 1, "North", "North")])


def run_scalar_lookup(spark, lookup_rows):
    target_df = make_df(
        spark, [("old", 1), ("old", 1), ("old", 3), ("old", None)], "v string, k int"
    )
    lookup_dfs = make_df(spark, lookup_rows, "k int, v string"), make_df(
        spark, [(3, 8)], "k int, w int"
    )
    return lookup_scalar(target_df, ["k"], *lookup_dfs)


def test_lookup_scalar_returns_null_when_unmatched_and_ignores_unused_duplicate_keys(
    spark,
):
    result_df = run_scalar_lookup(
        spark, [(1, ""), (9, "y"), (9, "z"), (None, "n"), (None, "n")]
    )
    assert to_multiset(result_df) == to_multiset(
        [("", 1, None), ("", 1, None), (None, 3, 8), (None, None, None)]
    )


@pytest.mark.parametrize("second", ["y", "z", None])
def test_lookup_scalar_raises_on_multiple_matches(spark, second):
    with pytest.raises(Exception, match="several rows supply v"):
        run_scalar_lookup(spark, [(3, "y"), (3, second)]).collect()


def test_lookup_first_takes_all_columns_from_first_match_including_nulls(spark):
    target_df = make_df(spark, [(1, "old"), (2, "old")], "k int, a string")
    lookup_df = make_df(
        spark,
        [(1, 2, "later", "later"), (1, 1, None, "first")],
        "k int, n int, a string, b string",
    )
    result_df = lookup_first(target_df, ["k"], lookup_df, ["a", "b"], ["n"])
    assert to_multiset(result_df) == to_multiset([(1, None, "first"), (2, None, None)])


def test_limit_per_key_caps_tied_rows_and_applies_before_shuffle(spark):
    df = make_df(
        spark,
        [(1, 5), (1, 5), (1, 5), (None, 1), (None, None), (None, 2), (2, 0)],
        "k int, v int",
    )
    top_df = limit_per_key(df, ["k"], ["v DESC NULLS LAST"], 2)
    assert "Partial" in physical_plan(top_df)
    assert to_multiset(top_df) == to_multiset(
        [(1, 5, 1), (1, 5, 2), (None, 2, 1), (None, 1, 2), (2, 0, 1)]
    )


def test_large_limit_is_exact_on_hot_key(at_scale):
    top_df = limit_per_key(
        at_scale.range(200_000).selectExpr("1 AS k", "id"), ["k"], ["id"], 1500
    )
    assert to_multiset(top_df) == to_multiset((1, n, n + 1) for n in range(1500))


def test_hot_keys_are_detected_in_highly_compressed_files(spark):
    duplicates_df = materialize(spark.range(3_000_000).selectExpr("7L AS k"), "copies")
    assert estimated_bytes(duplicates_df) < 100_000 and find_hot_keys(
        duplicates_df, ["k"]
    )
    assert is_small(materialize(duplicates_df.limit(1000), "few"))


def test_team_links_uses_aqe_skew_join_for_hot_user_id(at_scale):
    user_id_sql = "IF(id % 3 = 0, 7, id % 5000) AS user_id"
    links_df = at_scale.range(60_000, numPartitions=8).selectExpr(
        "id AS client_id", user_id_sql, "'2' AS user_relatype"
    )
    staff_df = at_scale.range(5000).selectExpr(
        "id AS user_id", "'a' AS login_id", "'b' AS user_name", "'1' AS rec_status"
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(at_scale, scaled_down_conf):
        joined_df = team_links(links_df, staff_df)
        assert len(joined_df.collect()) == 60_000 and "skew=true" in physical_plan(
            joined_df
        )
