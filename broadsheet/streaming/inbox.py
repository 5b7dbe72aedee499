"""Read a source table's incoming files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.sources.schemas import SCHEMAS


def read_inbox(
    spark: SparkSession,
    table_name: str,
    inbox_path: str,
    files_per_increment: int = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_path``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_increment, recursiveFileLookup=True
    ).parquet(inbox_path)
