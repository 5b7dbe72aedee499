"""Add, update and validate columns. Each operator is a single projection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.errors import SchemaError
from broadsheet.functions.fragments import quoted, text_literal, time_literal
from broadsheet.functions.text import WIDTH_FUNCTIONS, WidthUnit

# Operation codes in the operate_type column, which tell a loader how to apply each row.
INSERT, UPDATE, DELETE = "1", "2", "3"


@dataclass(frozen=True)
class Field:
    """A column definition: name, SQL type and, for strings, the maximum width."""

    name: str
    type: str
    width: int | None = None


def fields_from_schema(schema: StructType) -> list[Field]:
    """Convert ``schema`` to field definitions without width limits."""
    return [Field(field.name, field.dataType.simpleString()) for field in schema]


def require_unique_names(
    existing_names: Sequence[str], fields: Sequence[Field]
) -> None:
    """Raise ``SchemaError`` if a field name already exists or is duplicated, ignoring case."""
    name_counts = Counter(
        name.lower() for name in [*existing_names, *(field.name for field in fields)]
    )
    duplicates = [field.name for field in fields if name_counts[field.name.lower()] > 1]
    if duplicates:
        raise SchemaError(f"columns exist already: {', '.join(duplicates)}")


def add_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Append typed columns that are null in every row."""
    require_unique_names(df.columns, fields)
    return df.selectExpr(
        "*",
        *(f"CAST(NULL AS {field.type}) AS {quoted(field.name)}" for field in fields),
    )


def _conform_field_expr(field: Field, source_type: str | None, unit: WidthUnit) -> str:
    if source_type is None:
        return f"CAST(NULL AS {field.type})"
    expr = quoted(field.name)
    if source_type != field.type:
        error_expr = f"raise_error({text_literal(f'a value of {field.name} does not fit {field.type}')})"
        expr = f"coalesce(try_cast({expr} AS {field.type}), IF({expr} IS NULL, NULL, {error_expr}))"
    if field.width is not None:
        error_expr = f"raise_error({text_literal(f'a value of {field.name} is wider than {field.width} {unit}')})"
        # Check the byte length first: it needs no scan of the string and rules out most values.
        exceeds_width = f"octet_length({expr}) > {field.width} AND {WIDTH_FUNCTIONS[unit]}({expr}) > {field.width}"
        expr = f"IF({exceeds_width}, {error_expr}, {expr})"
    return expr


def conform_schema(
    df: DataFrame,
    fields: Sequence[Field],
    unit: WidthUnit = "chars",
    fill_missing: bool = False,
) -> DataFrame:
    """Select exactly the columns in ``fields``, in order, cast to their declared types.

    A value that cannot be cast or is too wide fails the job that computes it, regardless of the session's
    ANSI mode; nothing is truncated to fit. A missing column is an error, or null if ``fill_missing`` is set.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [field.name for field in fields if field.name.lower() not in source_types]
    if missing and not fill_missing:
        raise SchemaError(f"columns are missing: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{_conform_field_expr(field, source_types.get(field.name.lower()), unit)} AS {quoted(field.name)}"
            for field in fields
        )
    )


def update_columns(df: DataFrame, assignments: Mapping[str, Column | str]) -> DataFrame:
    """Assign columns or SQL expressions to existing columns, like a single SQL UPDATE.

    Every expression is evaluated against the original row, and column types are preserved.
    """
    existing_names = {name.lower() for name in df.columns}
    unknown = [name for name in assignments if name.lower() not in existing_names]
    if unknown:
        raise SchemaError(f"cannot assign to unknown columns: {', '.join(unknown)}")
    updates = {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in assignments.items()
    }
    return conform_schema(df.withColumns(updates), fields_from_schema(df.schema))


def add_audit_columns(
    df: DataFrame, run_time: datetime, operate_type: str = INSERT
) -> DataFrame:
    """Set ``operate_type``, and set ``create_time`` and ``update_time`` to ``run_time`` truncated to seconds."""
    timestamp = F.expr(time_literal(run_time.replace(microsecond=0)))
    return df.withColumns(
        {
            "operate_type": F.lit(operate_type),
            "create_time": timestamp,
            "update_time": timestamp,
        }
    )
