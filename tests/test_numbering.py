"""Tests for range-partitioned windows and gap-free ID assignment."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from broadsheet.operators.joins import JoinGrid
from broadsheet.operators.numbering import (
    assign_batches_by_group,
    dense_id,
    join_with_row_ids,
    sequential_id,
)
from broadsheet.operators.ordered import Lead, OrderedGroups, Lag, RunningSum
from broadsheet.operators.skew import find_hot_keys
from broadsheet.session import session_settings
from broadsheet.sources.scratch import materialize
from tests.support import to_multiset, make_df


def largest_task_share(df, computed_column):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(computed_column), F.max(computed_column))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_range_partitioned_windows_match_native_windows(at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice([7, None, rng.randrange(300)]), n, rng.choice([None, 1, 5]))
        for n in range(3000)
    ]
    df = make_df(at_scale, rows, "k int, n int, v int")
    result_df = OrderedGroups(df, ["k"], ["n"]).annotate(
        df, total=RunningSum("coalesce(v, 0)"), before=Lag("v"), after=Lead("v")
    )
    window = "OVER (PARTITION BY k ORDER BY n)"
    expected_df = df.selectExpr(
        "*", f"sum(coalesce(v, 0)) {window}", f"lag(v) {window}", f"lead(v) {window}"
    )
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_unrepresentative_profile_does_not_change_result(at_scale):
    profile_df = at_scale.range(500).selectExpr("1 AS k", "id * 2 + 300 AS n")
    df = at_scale.range(400).selectExpr("int(id % 2) AS k", "id AS n")
    numbered_df = OrderedGroups(profile_df, ["k"], ["n"]).annotate(
        df, place=RunningSum()
    )
    assert to_multiset(numbered_df) == to_multiset(
        (n % 2, n, n // 2 + 1) for n in range(400)
    )


def test_sequential_ids_follow_sort_order_across_data_types(spark):
    rng = random.Random(2)
    strings = [None, "", " ", "a", "B", "\uffff", "\U00020bb7"]
    timestamps = [None, datetime(1960, 1, 1), datetime(2025, 1, 1, 0, 0, 0, 1)]
    amounts = [None, Decimal("-0.01"), Decimal("99999999999999999.99")]
    rows = [
        (rng.choice(strings), rng.choice(timestamps), rng.choice(amounts))
        for _ in range(600)
    ]
    repartitioned_df = make_df(
        spark, rows, "s string, t timestamp_ntz, d decimal(19,2)"
    ).repartition(5)
    numbered_df = sequential_id(repartitioned_df, ["s", "t"])
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    assert to_multiset(numbered_df) == to_multiset(
        (*row, row_id) for row_id, row in enumerate(sorted_rows, 1)
    )


def test_sequential_id_distributes_duplicate_rows_across_tasks(at_scale):
    numbered_df = sequential_id(at_scale.range(20_000).selectExpr("'same' AS v"), ["v"])
    assert to_multiset(numbered_df) == to_multiset(
        ("same", row_id) for row_id in range(1, 20_001)
    )
    assert largest_task_share(numbered_df, "row_id") < 0.45


@pytest.mark.parametrize("size", [0, 1, 17])
def test_sequential_id_handles_empty_and_small_inputs(spark, size):
    assert to_multiset(sequential_id(spark.range(size), ["id"])) == to_multiset(
        (n, n + 1) for n in range(size)
    )


def test_dense_ids_are_gap_free_and_independent_of_partitioning(spark):
    numbered_rows = to_multiset(dense_id(spark.range(1000), ["id"]))
    assert sorted(row_id for _, row_id in numbered_rows) == list(range(1, 1001))
    assert (
        to_multiset(dense_id(spark.range(1000).repartition(7), ["id"])) == numbered_rows
    )


def test_join_with_row_ids_matches_plain_join_with_deterministic_gap_free_ids(at_scale):
    rng = random.Random(3)

    def make_skewed_df(column, row_count):
        rows = [
            (rng.choice([1, None, rng.randrange(60)]), rng.randrange(4))
            for _ in range(row_count)
        ]
        return materialize(make_df(at_scale, rows, f"k bigint, {column} int"), "side")

    left_df = make_skewed_df("a", 90)
    right_df = make_skewed_df("b", 300)
    grid = JoinGrid(
        ["k"], find_hot_keys(left_df, ["k"]), find_hot_keys(right_df, ["k"])
    )
    assert grid.left_hot and grid.right_hot
    numbered_df = join_with_row_ids(grid, left_df, right_df)
    rows = numbered_df.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        left_df.join(right_df, "k")
    )
    assert sorted(row.row_id for row in rows) == list(range(1, len(rows) + 1))
    assert largest_task_share(numbered_df, "row_id") < 0.45
    with session_settings(at_scale, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(numbered_df.select("*")) == to_multiset(rows)


def test_entire_group_is_assigned_to_chunk_of_its_first_id(spark):
    df = make_df(spark, [(None,), *[(1,)] * 6, (2,), (3,)], "k int")
    batches_df = assign_batches_by_group(df, ["k"], chunk_size=2, batch_count=3)
    assert to_multiset(batches_df) == to_multiset(
        [
            (None, 1, 1, 1, 1, 2),
            (1, 6, 2, 7, 1, 2),
            (2, 1, 8, 8, 4, 2),
            (3, 1, 9, 9, 5, 3),
        ]
    )
