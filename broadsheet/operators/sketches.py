"""Single-pass estimates using Spark's mergeable sketches. Every row is read, but only sketches are shuffled.

Table-wide sketches are merged in two stages, so no single task has to merge a sketch from every input split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted
from broadsheet.session import shuffle_partitions

# A frequent items sketch tracking n items over N rows has a count error of at most this constant times N / n.
_FREQUENT_ITEMS_ERROR = 2.625
# A KLL sketch of this size has a rank error of about 0.04%.
_BOUNDS_SKETCH_SIZE = 8192


def _build_sketch(
    df: DataFrame, column: str, build_expr: str, merge_expr: str
) -> DataFrame:
    """Aggregate non-null values into one row of ``sketch`` and ``row_count``, or no rows if there are none."""
    values_df = df.where(f"{quoted(column)} IS NOT NULL").selectExpr(
        f"{quoted(column)} AS value",
        f"spark_partition_id() % {shuffle_partitions(df.sparkSession)} AS part",
    )
    partial_sketches_df = values_df.groupBy("part").agg(
        F.expr(f"{build_expr} AS sketch"), F.expr("count(*) AS row_count")
    )
    return partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"{merge_expr} AS sketch"), F.expr("sum(row_count) AS row_count")
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return values that make up at least ``share`` of the non-null rows, as ``value`` and ``estimated_rows``.

    The frequency error is below ``share / 4``, so there are no false negatives and no value with a frequency
    below ``share / 2`` is returned.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    max_error = share / 4
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(2 / share)
    sketch_df = _build_sketch(
        df,
        column,
        f"approx_top_k_accumulate(value, {max_items_tracked})",
        f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    estimates_df = sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "row_count"
    )
    return estimates_df.where(f"count >= {share - max_error} * row_count").selectExpr(
        "item AS value", "count AS estimated_rows"
    )


def range_bounds(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Return ``num_ranges - 1`` boundaries that split an integer column's non-null rows into nearly equal ranges.

    The sketch preserves 64-bit values exactly, whereas ``percentile_approx`` would convert them to doubles.
    """
    if num_ranges < 2:
        raise ValueError("there must be at least two ranges")
    ranks = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    sketch_size = _BOUNDS_SKETCH_SIZE
    sketch_df = _build_sketch(
        df,
        column,
        f"kll_sketch_agg_bigint(value, {sketch_size})",
        f"kll_merge_agg_bigint(sketch, {sketch_size})",
    )
    bounds_df = sketch_df.selectExpr(
        f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks})))"
    )
    return bounds_df.selectExpr("pos + 1 AS cut_no", f"col AS {quoted(column)}")
