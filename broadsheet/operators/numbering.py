"""Assign gapless row IDs from 1 to N and map them to chunks and batches.

ID assignment never moves all rows to a single task or depends on input partitioning, so a retried
task produces the same IDs. Inputs are read more than once and must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import format_column_list, quoted
from broadsheet.functions.numbers import (
    BATCH_COUNT,
    CHUNK_SIZE,
    get_batch_id,
    get_chunk_id,
)
from broadsheet.operators.joins import CELL, JoinGrid
from broadsheet.operators.ordered import (
    SLICE,
    OrderedGroups,
    RunningSum,
    slice_count,
    apply_sliced_window,
)
from broadsheet.operators.sizing import is_file_scan
from broadsheet.session import shuffle_partitions
from broadsheet.sources.scratch import materialize


def sequential_id(
    df: DataFrame, order_by: Sequence[str], id_column: str = "row_id", weight: str = "1"
) -> DataFrame:
    """Assign sequential IDs in ascending order of the SQL expressions ``order_by``, nulls first.

    Ties are broken by the remaining fixed-width columns, then by a hash of the variable-width columns, whose
    values are never sampled. Each row reserves ``weight`` IDs and is assigned the last one. Unless it is a
    file scan, ``df`` is materialized first because it is read several times.
    """
    source_df = df if is_file_scan(df) else materialize(df, "unnumbered")
    tie_breaker_types = {
        quoted(column): dtype
        for column, dtype in source_df.dtypes
        if column not in order_by and "map<" not in dtype
    }
    variable_width_columns = [
        column
        for column, dtype in tie_breaker_types.items()
        if dtype.startswith(("string", "binary", "array", "struct"))
    ]
    fixed_width_columns = [
        column for column in tie_breaker_types if column not in variable_width_columns
    ]
    return OrderedGroups(
        source_df, [], [*order_by, *fixed_width_columns], variable_width_columns
    ).annotate(source_df, **{id_column: RunningSum(weight)})


def dense_id(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str = "row_id",
    weight: str = "1",
    slices: int | None = None,
) -> DataFrame:
    """Assign IDs like ``sequential_id``, but in an arbitrary deterministic order that needs no sampling.

    Rows are hash-partitioned into ``slices`` and sorted within each by ``keys``, which must form a unique key.
    """
    sliced_df = df.selectExpr(
        "*",
        f"pmod(hash({format_column_list(keys)}), {slices or slice_count(df)}) AS {SLICE}",
    )
    return apply_sliced_window(
        sliced_df, [], list(map(quoted, keys)), {id_column: RunningSum(weight)}
    )


def join_with_row_ids(
    grid: JoinGrid,
    left: DataFrame,
    right: DataFrame,
    id_column: str = "row_id",
    keep_cell: bool = False,
) -> DataFrame:
    """Inner join ``left`` and ``right``, assigning row IDs in an arbitrary but deterministic order.

    The output, which may be far larger and wider than either input, is never sorted, counted or
    shuffled. A grid cell with ``l`` left and ``r`` right rows is preallocated ``l * r`` consecutive
    IDs, and each pair's ID is computed from the ranks of its two rows within the cell.
    The output is partitioned by the grid's ``cell_keys``; set ``keep_cell`` to retain all of those columns.
    """
    left, right = grid.place(left, right)
    cell_keys = grid.cell_keys

    def count_per_cell(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*cell_keys).agg(F.expr(f"count(*) AS {count_column}"))

    def rank_within_cell(df: DataFrame, rank_column: str) -> DataFrame:
        order_by = format_column_list(
            [column for column in df.columns if column not in cell_keys] or cell_keys
        )
        return df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {format_column_list(cell_keys)} ORDER BY {order_by}) AS {rank_column}",
        )

    cell_counts_df = count_per_cell(left, "_lefts").join(
        count_per_cell(right, "_rights"), cell_keys
    )
    # Align slices with the join's partitions so each task, and thus each file, gets a contiguous ID range.
    id_ranges_df = dense_id(
        cell_counts_df,
        cell_keys,
        "_last_id",
        "_lefts * _rights",
        slices=shuffle_partitions(cell_counts_df.sparkSession),
    )
    joined_df = (
        rank_within_cell(left, "_left_rank")
        .join(id_ranges_df, cell_keys)
        .join(rank_within_cell(right, "_right_rank").hint("merge"), cell_keys)
    )
    columns = [
        column
        for column in dict.fromkeys([*left.columns, *right.columns])
        if keep_cell or column != CELL
    ]
    row_id_expr = "_last_id - (_lefts - _left_rank + 1) * _rights + _right_rank"
    return joined_df.selectExpr(
        *map(quoted, columns), f"{row_id_expr} AS {quoted(id_column)}"
    )


def assign_batches(
    df: DataFrame,
    id_column: str,
    chunk_size: int = CHUNK_SIZE,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Set ``batch_sub_id`` to each ID's chunk and ``batch_id`` to the loader assigned to that chunk."""
    chunk_id = get_chunk_id(id_column, chunk_size)
    return df.withColumns(
        {"batch_sub_id": chunk_id, "batch_id": get_batch_id(chunk_id, batch_count)}
    )


def assign_batches_by_group(
    df: DataFrame,
    keys: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Return one row per key with a contiguous ID range and a single chunk and batch for all of its rows.

    Each group is assigned the chunk of its ``first_id``, so chunks may exceed ``chunk_size`` and chunk IDs
    may have gaps.
    """
    group_counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS row_count"))
    id_ranges_df = sequential_id(
        group_counts_df, list(map(quoted, keys)), "last_id", weight="row_count"
    ).selectExpr(
        *map(quoted, keys),
        "row_count",
        "last_id - row_count + 1 AS first_id",
        "last_id",
    )
    return assign_batches(id_ranges_df, "first_id", chunk_size, batch_count)
