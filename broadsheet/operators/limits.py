"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from broadsheet.functions.fragments import format_column_list, quoted
from broadsheet.operators.skew import SALT, find_hot_keys, with_salt


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: Sequence[str], n: int, place: str
) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}) AS {quoted(place)}"
    return df.selectExpr("*", row_number_expr).where(f"{quoted(place)} <= {n}")


def limit_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in the column ``place``.

    ``order_by`` holds SQL sort expressions such as ``"market_value DESC NULLS LAST"``. Null keys form one
    group, and at most ``n`` rows are returned per key, even with ties.

    Spark applies a small limit in each task before the shuffle, so each task shuffles only ``n`` rows
    of a hot key. For larger limits, hot keys are salted and limited per salt bucket first.
    """
    if n < 1 or not keys or not order_by:
        raise ValueError("limit_per_key needs keys, an order and a positive n")
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hot_keys = find_hot_keys(df, keys)
        if hot_keys:
            salted_keys = f"{format_column_list(keys)}, {hot_keys.salt_sql(keys)}"
            df = _top_n_per_group(with_salt(df), salted_keys, order_by, n, place).drop(
                SALT, place
            )
    return _top_n_per_group(df, format_column_list(keys), order_by, n, place)
