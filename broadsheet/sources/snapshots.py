"""Versioned snapshot tables that are replaced atomically.

Overwriting Parquet deletes the old rows before the new ones exist. Instead, each run writes to its own
folder and adds a commit marker last; readers use the highest committed version::

    export/v00000001-<random>/rows/*.parquet
    export/v00000001-<random>/_COMPLETE

A version may contain several parts, such as valid and quarantined rows, which are committed together.
A single writer per table is assumed. Older versions are retained for active readers; ``superseded``
lists them for an external retention job.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.errors import NotPublishedError
from broadsheet.functions.fragments import format_column_list, quoted, text_literal
from broadsheet.operators.joins import CELL
from broadsheet.operators.skew import NO_HOT_KEYS, find_hot_keys
from broadsheet.session import map_concurrently
from broadsheet.sources import files
from broadsheet.sources.buckets import Buckets, bucket_count
from broadsheet.sources.scratch import scratch_folder

ROWS = "rows"
QUARANTINE = "quarantine"

_COMPLETE = "_COMPLETE"
_DROPPED = "_DROPPED"
_log = logging.getLogger(__name__)


class Version:
    """A numbered table version, stored in its own folder."""

    def __init__(self, spark: SparkSession, number: int, path: str):
        self.spark = spark
        self.number = number
        self.path = path

    @cached_property
    def _record(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self.folder(_COMPLETE)))

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values that the writer stored with this version."""
        return self._record["notes"]

    @property
    def parts(self) -> list[str]:
        """The names of the tables stored in this version."""
        return list(self._record["schemas"])

    @property
    def buckets(self) -> Buckets | None:
        """The bucketing spec, or None if this version is not bucketed."""
        return (
            Buckets.from_json(self._record["buckets"])
            if "buckets" in self._record
            else None
        )

    def partition_columns(self, part: str = ROWS) -> list[str]:
        """Return the columns that ``part`` is partitioned by."""
        return self._record.get("partitions", {}).get(part, [])

    def folder(self, part: str = ROWS) -> str:
        """Return the storage path of ``part``."""
        return f"{self.path}/{part}"

    def schema(self, part: str = ROWS) -> StructType:
        """Return the schema that ``part`` was written with, even if it has no data files."""
        return StructType.fromJson(self._record["schemas"][part])

    def read(self, part: str = ROWS) -> DataFrame:
        """Read ``part``, restoring partition columns to their original positions."""
        schema = self.schema(part)
        df = self.spark.read.schema(schema).parquet(self.folder(part))
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def in_buckets(
        self, keys: Sequence[str], unique: bool = False
    ) -> tuple[Buckets, DataFrame]:
        """Return the bucketing spec and rows for an update by ``keys``, shuffling only if not bucketed by them."""
        buckets = self.buckets
        if buckets is None or buckets.keys != list(keys):
            return _arrange_in_buckets(
                self.read(), keys, None if unique else self.read()
            )
        return buckets, buckets.read(self.spark, self.schema(), self.folder())


def _arrange_in_buckets(
    df: DataFrame, keys: Sequence[str], profile_df: DataFrame | None
) -> tuple[Buckets, DataFrame]:
    hot_keys = NO_HOT_KEYS if profile_df is None else find_hot_keys(profile_df, keys)
    buckets = Buckets(
        keys, bucket_count(df if profile_df is None else profile_df), hot_keys
    )
    return buckets, buckets.arrange(df)


class Draft(Version):
    """An uncommitted version that is not yet visible to readers."""

    def __init__(self, spark: SparkSession, number: int, path: str):
        super().__init__(spark, number, path)
        self._record = {"notes": {}, "schemas": {}, "partitions": {}}
        self.warning: str | None = None

    def write(
        self, df: DataFrame, part: str = ROWS, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as ``part``."""
        df.write.parquet(self.folder(part), partitionBy=list(partition_by) or None)
        self._record["schemas"][part] = df.schema.jsonValue()
        self._record["partitions"][part] = list(partition_by)

    def write_in_buckets(self, bucketed_df: DataFrame, buckets: Buckets) -> None:
        """Write or append ``bucketed_df``, which must already be bucketed according to ``buckets``."""
        buckets.append(bucketed_df, self.folder())
        self._record["schemas"][ROWS] = bucketed_df.drop(CELL).schema.jsonValue()
        self._record["buckets"] = buckets.to_json()

    def write_all(self, parts: Mapping[str, DataFrame]) -> None:
        """Write several parts concurrently."""
        map_concurrently(self.spark, lambda part: self.write(parts[part], part), parts)

    def write_split(
        self,
        df: DataFrame,
        condition: str,
        part: str,
        rest: str = ROWS,
        buckets: Buckets | None = None,
    ) -> None:
        """Write rows matching the SQL ``condition`` to ``part`` and all others to ``rest``, in a single pass.

        If ``buckets`` is given, the existing bucketing of ``df`` is preserved.
        """
        staging_path = self.folder("split")
        tagged_df = df.selectExpr("*", f"IF({condition}, '{part}', '{rest}') AS _part")
        if buckets:
            buckets.append(tagged_df, staging_path, partition_by="_part")
            self._record["buckets"] = buckets.to_json()
        else:
            tagged_df.write.parquet(staging_path, partitionBy="_part")
        written_partitions = files.find(self.spark, staging_path, "_part=*")
        for name in (part, rest):
            if f"_part={name}" in written_partitions:
                files.move(
                    self.spark, f"{staging_path}/_part={name}", self.folder(name)
                )
            else:
                files.make_folder(self.spark, self.folder(name))
            self._record["schemas"][name] = df.drop(CELL).schema.jsonValue()

    def complete(self) -> None:
        """Write the commit marker, making this version visible to readers."""
        files.write_text(self.spark, self.folder(_COMPLETE), json.dumps(self._record))


def _number(folder: str) -> int:
    return int(posixpath.basename(folder)[1:].split("-")[0])


def list_complete_versions(
    spark: SparkSession, location: str, subfolder_glob: str = ""
) -> list[Version]:
    """List the committed versions in ``location``, or in subfolders matching ``subfolder_glob``, oldest first."""
    markers = [
        path.rsplit("/", 1)
        for path in files.find(spark, location, f"{subfolder_glob}v[0-9]*/_*")
    ]
    dropped_folders = {folder for folder, marker in markers if marker == _DROPPED}
    return [
        Version(spark, _number(folder), f"{location}/{folder}")
        for folder, marker in markers
        if marker == _COMPLETE and folder not in dropped_folders
    ]


class SnapshotTable:
    """A versioned table at ``location`` that exposes its latest committed version.

    If ``view`` is given, a catalog view of that name is updated to point at each new version, for SQL consumers.
    """

    def __init__(self, spark: SparkSession, location: str, view: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.view = view

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> SnapshotTable:
        """Create an empty temporary table that is deleted when this process exits."""
        return cls(spark, scratch_folder(spark, label))

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return list_complete_versions(self.spark, self.location)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``NotPublishedError`` if there is none."""
        version = self.latest()
        if version is None:
            raise NotPublishedError(f"nothing is published at {self.location}")
        return version

    def read(self, part: str = ROWS) -> DataFrame:
        """Read ``part`` from the current version. Later commits do not affect the returned DataFrame."""
        return self.current().read(part)

    @contextmanager
    def draft(self, number: int | None = None) -> Iterator[Draft]:
        """Yield a draft version that is committed when the block exits and discarded if it raises.

        If an error is raised, readers still see the previous version. Failure to create the view aborts the draft
        before anything is written; failure to update it after the commit sets the draft's ``warning`` instead.
        """
        latest = self.latest()
        if self.view:
            self._point_view(latest)
        if number is None:
            number = latest.number + 1 if latest else 1
        draft = Draft(
            self.spark, number, files.allocate_folder(self.location, f"v{number:08d}")
        )
        try:
            yield draft
        except Exception:
            files.delete_if_owned(self.spark, draft.path)
            raise
        draft.complete()
        try:
            if self.view:
                self._point_view(draft)
        except (PySparkException, Py4JError):
            draft.warning = f"the view {self.view} was not moved to it"
            _log.exception("published %s, but %s", draft.path, draft.warning)

    def _point_view(self, version: Version | None) -> None:
        """Create or replace the view over ``version``. If it is None, querying the view fails as ``read`` does."""
        if version is None:
            query = f"SELECT string(raise_error({text_literal(f'nothing is published at {self.location}')})) AS error"
        elif not version.read().inputFiles():
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {quoted(name)}"
                for name, dtype in version.read().dtypes
            )
            query = f"SELECT {', '.join(null_columns)} LIMIT 0"
        else:
            folder = quoted(files.qualify_path(self.spark, version.folder()))
            query = f"SELECT {format_column_list(version.schema().names)} FROM parquet.{folder}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({text_literal(self.view)}) AS {query}"
        )

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Atomically replace the table's contents with ``df``, which may itself read from the table."""
        with self.draft() as draft:
            draft.write(df, partition_by=partition_by)
        return draft

    def publish_by(
        self, df: DataFrame, keys: Sequence[str], profile_df: DataFrame | None = None
    ) -> Version:
        """Publish ``df`` as a new version bucketed by ``keys``.

        Unless the keys are unique, pass a ``profile_df`` that is cheap to scan and has the same hot keys.
        """
        buckets, bucketed_df = _arrange_in_buckets(df, keys, profile_df)
        with self.draft() as draft:
            draft.write_in_buckets(bucketed_df, buckets)
        return draft

    def drop(self, version: Version) -> None:
        """Mark a version as dropped. Its files are deleted only if this process wrote them."""
        files.write_text(self.spark, version.folder(_DROPPED), "")
        if not files.delete_if_owned(self.spark, version.path):
            _log.info(
                "dropped %s; an earlier run wrote it, so its files are left to retention",
                version.path,
            )

    def folders(self) -> list[str]:
        """List all version folders, committed or not, oldest first."""
        return [
            f"{self.location}/{name}"
            for name in files.find(self.spark, self.location, "v[0-9]*")
        ]

    def superseded(self) -> list[str]:
        """List replaced, dropped or aborted folders before the current version, including any sharing its number."""
        latest = self.latest()
        other_folders = [
            folder for folder in self.folders() if latest and folder != latest.path
        ]
        return [folder for folder in other_folders if _number(folder) <= latest.number]
