"""Reconcile two tables that have no primary key and may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted
from broadsheet.sources.schemas import require_columns

# These types have a canonical string representation that is never empty and contains no comma.
_STRING_CASTABLE_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "decimal",
    "date",
    "timestamp_ntz",
)


def _encode_column_expr(column: str, dtype: str) -> str | None:
    """Return comma-separated SQL expressions that encode a value unambiguously, or None for unsupported types."""
    if dtype in ("string", "binary"):
        return f"string(coalesce(octet_length({column}), -1)), string({column})"
    return (
        f"coalesce(string({column}), '')"
        if dtype.split("(")[0] in _STRING_CASTABLE_TYPES
        else None
    )


def _hash_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace string, binary and ``_STRING_CASTABLE_TYPES`` columns not in ``keep`` with a single ``_digest``."""
    keep = [name.lower() for name in keep]
    encoded_exprs = {
        name: None if name.lower() in keep else _encode_column_expr(quoted(name), dtype)
        for name, dtype in df.dtypes
    }
    concat_args = ", ".join(["''", *filter(None, encoded_exprs.values())])
    unhashed_cols = (
        quoted(name) for name, expr in encoded_exprs.items() if expr is None
    )
    return df.selectExpr(
        *unhashed_cols, f"unhex(sha2(concat_ws(',', {concat_args}), 256)) AS _digest"
    )


def reconcile(
    source_df: DataFrame, target_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Match equal rows one to one, and report the ``group_cols`` groups that have unmatched rows.

    Rows are compared on all columns of ``source_df`` using null-safe equality. ``missing_rows`` counts unmatched
    rows in ``source_df``, and ``extra_rows`` counts those in ``target_df``.

    Wide rows are never shuffled. Strings (byte for byte), exact numerics and timezone-naive dates and timestamps
    are compared as one full SHA-256 digest; unsupported types are compared directly. Duplicates are counted before
    the shuffle, which partitions on all of these values, so a large group does not overload a single task.
    """
    require_columns("the stored table", target_df.schema, source_df.schema)
    columns = list(map(quoted, source_df.columns))
    combined_df = source_df.selectExpr(*columns, "true AS _is_fresh").union(
        target_df.selectExpr(*columns, "false")
    )
    hashed_df = _hash_columns(
        combined_df, [*source_df.select(*group_cols).columns, "_is_fresh"]
    )
    row_counts = hashed_df.groupBy(
        *map(quoted, hashed_df.drop("_is_fresh").columns)
    ).agg(
        F.expr("count_if(_is_fresh) AS _fresh"),
        F.expr("count_if(NOT _is_fresh) AS _stored"),
    )
    return (
        row_counts.groupBy(*group_cols)
        .agg(
            F.expr("sum(_fresh) AS fresh_rows"),
            F.expr("sum(_stored) AS stored_rows"),
            F.expr("sum(greatest(_fresh - _stored, 0)) AS missing_rows"),
            F.expr("sum(greatest(_stored - _fresh, 0)) AS extra_rows"),
        )
        .where("missing_rows + extra_rows > 0")
    )
