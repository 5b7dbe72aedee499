"""Resolve source tables by name and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import map_concurrently
from broadsheet.sources.schemas import SCHEMAS, require_columns
from broadsheet.sources.stored import find_stored_table


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table such as ``client.holding``, or a path if ``location`` contains a ``/``.

    A path ending in ``.parquet`` is read as plain Parquet. Other paths may also hold a table published or loaded
    by this library, in which case only current rows are read, never a superseded or uncommitted version.
    """
    if "/" not in location:
        return spark.table(location)
    stored_table = (
        None if location.endswith(".parquet") else find_stored_table(spark, location)
    )
    return stored_table.read() if stored_table else spark.read.parquet(location)


class Sources:
    """The source tables for one run, each given as a location or a DataFrame.

    ``sources["holding"]`` returns exactly the declared columns. The stored schema is validated against the
    declared one rather than overridden by it, since Spark would fill a missing column with nulls.
    A table's files are listed once, so every scan within a run sees the same rows.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, str | DataFrame]):
        unknown_tables = sorted(set(locations) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown source tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._locations = dict(locations)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources for tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in SCHEMAS})

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources for tables registered in the catalog as ``<database>.<name>``."""
        return cls(spark, {name: f"{database}.{name}" for name in SCHEMAS})

    def replacing(self, **overrides: str | DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        sources = Sources(self.spark, {**self._locations, **overrides})
        sources._opened = {
            name: df for name, df in self._opened.items() if name not in overrides
        }
        return sources

    def locations(self) -> dict[str, str]:
        """Return each table's location. A DataFrame is identified by a hash of its input file paths."""
        return {
            name: (
                source
                if isinstance(source, str)
                else sha256(str(sorted(source.inputFiles())).encode()).hexdigest()
            )
            for name, source in self._locations.items()
        }

    def open(self, *names: str) -> Sources:
        """Open and validate the named tables concurrently, failing fast before any processing starts."""
        map_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            location = self._locations[name]
            expected_schema = SCHEMAS[name]
            df = (
                scan_table(self.spark, location)
                if isinstance(location, str)
                else location
            )
            require_columns(name, df.schema, expected_schema)
            self._opened[name] = (
                df
                if df.columns == expected_schema.names
                else df.selectExpr(*expected_schema.names)
            )
        return self._opened[name]
