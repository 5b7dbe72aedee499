"""Exact audits of the source tables. Each pre-aggregates before shuffling, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import EXPORT_TABLES

# The columns that the export assumes to be the unique key of each source.
ASSUMED_KEYS = {
    "counter_client": ["client_id"],
    "client_account": ["fund_account"],
    "client_info": ["client_id"],
    "org_unit": ["organization_id"],
    "client_advisor": ["client_id"],
    "staff": ["user_id"],
    "client_status": ["client_id"],
    "holding": ["client_id", "stock_code"],
    "stock": ["stock_code"],
    "service_rel": ["client_id", "user_id"],
}

# The foreign keys that the export joins on, as (table, column, referenced table).
FOREIGN_KEYS = (
    ("client_account", "client_id", "counter_client"),
    ("client_info", "client_id", "counter_client"),
    ("client_advisor", "client_id", "counter_client"),
    ("client_status", "client_id", "counter_client"),
    ("holding", "client_id", "counter_client"),
    ("service_rel", "client_id", "counter_client"),
    ("client_account", "branch_no", "org_unit"),
    ("client_advisor", "main_servuserid", "staff"),
    ("service_rel", "user_id", "staff"),
    ("holding", "stock_code", "stock"),
)

# The source text columns that are copied into the export.
TEXT_COLUMNS = {
    "client_info": ["client_name", "phonecode", "email"],
    "staff": ["login_id", "user_name", "phonecode"],
    "org_unit": ["organization_name"],
    "client_status": ["valid_client"],
    "holding": ["stock_code"],
    "stock": ["stock_name"],
    "client_fact": ["fact_name", "fact_value"],
}


def key_audit(df: DataFrame, table_name: str, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the null keys, duplicate keys and duplicate rows in ``df``."""
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    row_counts = df.groupBy(*df.columns).count()
    key_counts = row_counts.groupBy(*key_columns).agg(
        F.expr("sum(count) AS key_rows"), F.expr("sum(count - 1) AS copies")
    )
    return key_counts.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(key_rows), 0) AS row_count",
        f"coalesce(sum(IF({has_key}, 0, key_rows)), 0) AS null_key_rows",
        f"count_if({has_key}) AS distinct_keys",
        f"count_if({has_key} AND key_rows > 1) AS repeated_keys",
        f"coalesce(max(IF({has_key}, key_rows, 0)), 0) AS max_rows_per_key",
        "coalesce(sum(copies), 0) AS surplus_copies",
    )


def audit_keys(sources: Sources) -> DataFrame:
    """Run ``key_audit`` on each source of the export. A duplicate key silently multiplies export rows."""
    sources.open(*ASSUMED_KEYS)
    return reduce(
        DataFrame.union,
        (key_audit(sources[name], name, key) for name, key in ASSUMED_KEYS.items()),
    )


def _count_orphans(
    sources: Sources, table: str, column: str, parent_table: str
) -> DataFrame:
    value_counts = (
        sources[table].selectExpr(f"{column} AS value").groupBy("value").count()
    )
    parent_keys = (
        sources[parent_table]
        .selectExpr(f"{ASSUMED_KEYS[parent_table][0]} AS value", "true AS known")
        .distinct()
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return value_counts.join(parent_keys, "value", "left").selectExpr(
        f"'{table}.{column}' AS link",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(IF(value IS NULL, count, 0)), 0) AS null_rows",
        f"coalesce(sum(IF({is_orphan}, count, 0)), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """Count the null and orphaned references for each foreign key that the export joins on."""
    sources.open(*EXPORT_TABLES)
    return reduce(
        DataFrame.union,
        (_count_orphans(sources, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def width_profile(
    df: DataFrame, table_name: str, columns: Sequence[str], width: int
) -> DataFrame:
    """Profile text lengths in code points and bytes against ``width`` in a single scan, one row per column."""
    profiles = (
        f"""struct('{table_name}.{column}' AS column_name,
                   count_if({column} IS NULL) AS null_rows,
                   count_if({column} = '') AS empty_rows,
                   max(char_length({column})) AS max_chars,
                   max(octet_length({column})) AS max_bytes,
                   count_if(char_length({column}) > {width}) AS over_chars,
                   count_if(octet_length({column}) > {width}) AS over_bytes)"""
        for column in columns
    )
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def audit_widths(sources: Sources, width: int) -> DataFrame:
    """Run ``width_profile`` on all text columns that the export copies from the sources."""
    sources.open(*TEXT_COLUMNS)
    profiles = (
        width_profile(sources[name], name, columns, width)
        for name, columns in TEXT_COLUMNS.items()
    )
    return reduce(DataFrame.union, profiles)
