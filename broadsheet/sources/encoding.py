"""Parquet encoding options for wide tables, where the write dominates job runtime."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructType

_WIDE_COLUMN_THRESHOLD = 16


def is_wide(schema: StructType) -> bool:
    """Return whether ``schema`` has enough columns that cost scales with value count rather than rows or file size."""
    return len(schema) >= _WIDE_COLUMN_THRESHOLD


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return Parquet writer options for ``schema``. Narrow tables use the session defaults.

    Parquet hashes every value for dictionary encoding and compares it for column statistics. Adjacent rows in join
    output repeat values, which zstd compresses more cheaply. Numeric and temporal columns keep their statistics,
    so filters on them can still skip row groups.
    """
    if not is_wide(schema):
        return {}
    string_columns = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        "parquet.size.statistics.enabled": "false",
        **{
            f"parquet.column.statistics.enabled#{name}": "false"
            for name in string_columns
        },
    }
