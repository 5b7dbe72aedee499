"""Open a table written by this library from its path alone, so one job's output can be another's input."""

from __future__ import annotations

from pyspark.sql import SparkSession

from broadsheet.errors import NotPublishedError
from broadsheet.sources import files
from broadsheet.sources.increments import INCREMENTS, SEGMENTS, IncrementLog, UpsertLog
from broadsheet.sources.snapshots import SnapshotTable

StoredTable = SnapshotTable | IncrementLog | UpsertLog

_VERSION_GLOB = "v" + "[0-9]" * 8 + "-" + "[0-9a-f]" * 16


def find_stored_table(spark: SparkSession, folder: str) -> StoredTable | None:
    """Return the snapshot table, increment log or upsert log in ``folder``, or None if there is none."""
    entries = files.find(spark, folder, f"{{{INCREMENTS},{SEGMENTS},{_VERSION_GLOB}}}")
    if INCREMENTS not in entries and SEGMENTS not in entries:
        return SnapshotTable(spark, folder) if entries else None
    log = IncrementLog(spark, folder)
    metadata = log.newest().notes
    return (
        UpsertLog(spark, folder, metadata.get("keys", {}))
        if "compacted" in metadata
        else log
    )


def open_stored_table(spark: SparkSession, folder: str) -> StoredTable:
    """Like ``find_stored_table``, but raise ``NotPublishedError`` if no table is found."""
    if table := find_stored_table(spark, folder):
        return table
    raise NotPublishedError(f"nothing is published at {folder}")
