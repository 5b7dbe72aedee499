"""Session catalog table operations: create, add columns, append, stage and drop."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from broadsheet.errors import RunConflictError, SchemaError
from broadsheet.functions.fragments import quoted
from broadsheet.operators.columns import (
    Field,
    conform_schema,
    fields_from_schema,
    require_unique_names,
)
from broadsheet.sources import files
from broadsheet.sources.scratch import scratch_folder


class CatalogTable:
    """A Parquet table registered as ``name`` or ``database.name``, with its files in ``folder``.

    Without a folder it is a managed table: the catalog chooses its location and deletes the files on drop.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = folder
        self._created = False

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> CatalogTable:
        """Return a uniquely named scratch table whose files are kept until this process exits."""
        folder = scratch_folder(spark, label)
        return cls(spark, posixpath.basename(folder).replace("-", "_"), folder)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def create(self, writer: DataFrameWriter) -> None:
        """Create the table from a configured writer. Fails if the name or the folder is in use."""
        path_options = (
            {"path": files.qualify_path(self.spark, self.folder)} if self.folder else {}
        )
        is_new_folder = self.folder and not files.exists(self.spark, self.folder)
        try:
            writer.saveAsTable(
                self.name, format="parquet", mode="errorifexists", **path_options
            )
        except Exception:
            if is_new_folder:
                files.delete_if_owned(self.spark, self.folder)
            raise
        self._created = True

    def create_as(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and read it back. Never overwrites an existing table."""
        self.create(df.write)
        return self.read()

    def add_columns(self, fields: Sequence[Field]) -> None:
        """Add columns without rewriting the table. The new columns are null for existing rows."""
        require_unique_names(self.read().columns, fields)
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.type}" for field in fields
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
            args={"name": self.name},
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Columns missing from ``df`` are filled with null."""
        fields = fields_from_schema(self.read().schema)
        unknown_columns = {name.lower() for name in df.columns} - {
            field.name.lower() for field in fields
        }
        if unknown_columns:
            raise SchemaError(
                f"{self.name} has no columns named {', '.join(sorted(unknown_columns))}"
            )
        conform_schema(df, fields, fill_missing=True).write.insertInto(self.name)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` under this table's name and location, and clean up both on exit, even on failure.

        With a user-specified folder, data goes to a dedicated subfolder and only that is deleted. An existing table
        or files at the location, such as staging data from a killed run, raise an error and are never deleted.
        """
        if self.spark.catalog.tableExists(self.name):
            raise self._occupied(f"the table {self.name} exists")
        if self.folder and (existing_paths := files.find(self.spark, self.folder, "*")):
            raise self._occupied(
                f"{self.folder} holds {len(existing_paths)} entries, from {existing_paths[0]}"
            )
        is_user_folder = self.folder and not files.is_owned_folder(self.folder)
        table = (
            CatalogTable(
                self.spark, self.name, files.allocate_folder(self.folder, "stage")
            )
            if is_user_folder
            else self
        )
        try:
            staged_df = table.create_as(df)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            raise self._occupied(
                f"{error.getMessageParameters()['location']} holds files"
            ) from error
        try:
            yield staged_df
        finally:
            table.drop()

    def drop(self) -> None:
        """Drop the table if it exists. Managed and scratch files are deleted; a user-specified folder is kept.

        Dropping a managed table deletes data, so it raises ``PermissionError`` unless this instance created the table.
        """
        if not self._created and self._is_managed():
            raise PermissionError(
                f"{self.name} is a managed table that this run did not create"
            )
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": self.name}
        )
        self._created = False
        if self.folder:
            files.delete_if_owned(self.spark, self.folder)

    def _occupied(self, reason: str) -> RunConflictError:
        hint = "remove what an earlier run left, or stage elsewhere"
        return RunConflictError(f"cannot stage {self.name}: {reason}; {hint}")

    def _is_managed(self) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "MANAGED"
        )
