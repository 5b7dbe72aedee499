"""Streaming sink tables that store each micro-batch exactly once, as an increment.

Structured Streaming replays the in-flight micro-batch after a restart. Each increment is a separate
version whose commit marker is written last, so a replay is either skipped or replaces only uncommitted data.

Increments are numbered consecutively from 0 by batch ID, and each is stored in a folder named after its number.
The stream looks them up by number, so the cost per batch does not grow with the table's history.

To save readers from opening one folder per increment, an append-only table can compact a range into a segment::

    holding/segments/v00000001-<random>/rows/*.parquet              increments 0 to 2879
    holding/increments/0000002880/v00002880-<random>/rows/*.parquet
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.errors import NotPublishedError
from broadsheet.operators.limits import limit_per_key
from broadsheet.session import session_settings
from broadsheet.sources import files
from broadsheet.sources.snapshots import (
    ROWS,
    Draft,
    SnapshotTable,
    Version,
    list_complete_versions,
)

INCREMENTS, SEGMENTS = "increments", "segments"

_INCREMENT = "_increment"

# State that never expires must be kept on disk, so default to RocksDB unless a state store is already configured.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Increments:
    """Base class for tables stored as increments at ``location``, which also holds the streaming checkpoint."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._increments = f"{location}/{INCREMENTS}"

    def _table(self, batch_id: int) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self._increments}/{batch_id:010d}")

    def increment(self, batch_id: int) -> Version | None:
        """Return the increment for ``batch_id``, or None if it is not committed."""
        return self._table(batch_id).latest()

    def draft(self, batch_id: int) -> AbstractContextManager[Draft]:
        """Open a draft increment for ``batch_id`` that is committed when the block exits successfully."""
        return self._table(batch_id).draft(batch_id)

    def numbers(self) -> list[int]:
        """Return the sorted batch IDs of all increments, including uncommitted ones."""
        return list(map(int, files.find(self.spark, self._increments, "[0-9]*")))

    def newest(self) -> Version:
        """Return the latest committed increment, or raise ``NotPublishedError`` if there is none."""
        if version := next(
            filter(None, map(self.increment, reversed(self.numbers()))), None
        ):
            return version
        raise NotPublishedError(f"nothing has arrived at {self.location}")

    def _read(
        self, schema: StructType, versions: Sequence[Version], part: str
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(version.folder(part) for version in versions)
        )


class _IncrementRange(NamedTuple):
    """An inclusive range of batch IDs and the segment or single increment that stores them."""

    first: int
    last: int
    version: Version


class IncrementLog(Increments):
    """An append-only table. One job at a time may ``compact`` or ``rewrite`` it, even while its stream runs."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._segments = SnapshotTable(spark, f"{location}/{SEGMENTS}")

    def increment(self, batch_id: int) -> Version | None:
        """Return the increment for ``batch_id`` if committed, even if it has since been compacted and deleted."""
        if committed := super().increment(batch_id):
            return committed
        is_merged = 0 <= batch_id <= self._last_merged()
        return (
            Version(self.spark, batch_id, self._segments.current().path)
            if is_merged
            else None
        )

    def numbers(self) -> list[int]:
        """Return the sorted batch IDs of all stored increments, committed or not, plus the last compacted one."""
        return sorted({*super().numbers(), self._last_merged()} - {-1})

    @property
    def parts(self) -> list[str]:
        """The names of the tables stored in the increments."""
        return self.newest().parts

    def schema(self, part: str = ROWS) -> StructType:
        """Return the latest schema of ``part``."""
        return StructType(
            [field for field in self.newest().schema(part) if field.name != _INCREMENT]
        )

    def read(self, part: str = ROWS, since: int = 0) -> DataFrame:
        """Read ``part`` from all committed increments with a batch ID of at least ``since``."""
        df = self._scan([span for span in self._ranges() if span.last >= since], part)
        return (
            df.where(f"{_INCREMENT} IS NULL OR {_INCREMENT} >= {since}")
            if since
            else df
        ).drop(_INCREMENT)

    def compact(self) -> Version | None:
        """Merge uncompacted increments into a new segment of large files. Return None if there are none.

        Existing segments are left unchanged, so each row is rewritten only once across repeated compactions.
        """
        last_merged = self._last_merged()
        uncompacted = [span for span in self._ranges() if span.first > last_merged]
        return (
            self._merge(uncompacted, lambda df: df.hint("rebalance", _INCREMENT))
            if uncompacted
            else None
        )

    def rewrite(self, keep: Callable[[DataFrame], DataFrame]) -> Version:
        """Rewrite all committed data as a single segment, filtering each part with ``keep``."""
        return self._merge(self._ranges(), keep)

    def superseded(self) -> list[str]:
        """List the folders replaced by a later segment and no longer needed by readers or the stream."""
        last_merged = self._last_merged()
        old_segments = self._segments.superseded()
        paths = files.find(self.spark, self._increments, "[0-9]*/v[0-9]*")
        increments = [
            f"{self._increments}/{path}"
            for path in paths
            if int(path.split("/")[0]) <= last_merged
        ]
        active_paths = {span.version.path for span in self._ranges()}
        return [
            folder
            for folder in [*old_segments, *increments]
            if folder not in active_paths
        ]

    def _last_merged(self) -> int:
        segment = self._segments.latest()
        return segment.notes["last"] if segment else -1

    def _ranges(self) -> list[_IncrementRange]:
        """Return the active ranges, oldest first: segments no later one overlaps, then uncompacted increments."""
        latest = self.newest()
        increments = list_complete_versions(self.spark, self._increments, "[0-9]*/")
        ranges: list[_IncrementRange] = []
        for segment in self._segments.versions():
            segment_range = _IncrementRange(
                segment.notes["first"], segment.notes["last"], segment
            )
            ranges = [
                *(span for span in ranges if span.last < segment_range.first),
                segment_range,
            ]
        uncompacted_ids = range(ranges[-1].last + 1 if ranges else 0, latest.number + 1)
        return ranges + [
            _IncrementRange(v.number, v.number, v)
            for v in increments
            if v.number in uncompacted_ids
        ]

    def _scan(self, ranges: Sequence[_IncrementRange], part: str) -> DataFrame:
        """Read ``ranges`` in a single scan. The ``_increment`` column is populated only for rows from segments."""
        return self._read(
            self.schema(part).add(_INCREMENT, "long"),
            [span.version for span in ranges],
            part,
        )

    def _merge(
        self,
        ranges: Sequence[_IncrementRange],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        if any(map(self.newest().partition_columns, self.parts)):
            raise ValueError(
                f"the increments of {self.location} are partitioned for delivery, and cannot be merged"
            )
        batch_id_from_path = F.regexp_extract(
            F.input_file_name(), rf".*/{INCREMENTS}/(\d+)/", 1
        ).cast("long")
        with self._segments.draft() as draft:
            draft.notes.update(first=ranges[0].first, last=ranges[-1].last)
            for part in self.parts:
                part_df = self._scan(ranges, part).withColumn(
                    _INCREMENT, F.coalesce(_INCREMENT, batch_id_from_path)
                )
                draft.write(transform(part_df), part)
        return draft


class UpsertLog(Increments):
    """Merge-on-read tables that expose the latest row per key. ``keys`` maps each part to its key columns.

    An increment stores only changed rows, so its cost does not grow with the table. Every ``compact_after``
    increments, a full snapshot is written to bound read cost. Each increment's metadata records the keys
    and the batch ID of the last compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Mapping[str, Sequence[str]],
        compact_after: int = 16,
    ):
        super().__init__(spark, location)
        self.keys = keys
        self.compact_after = compact_after

    def read(self, part: str = ROWS, since: int = 0) -> DataFrame:
        """Return the latest row for each key changed in or after batch ``since`` (all keys by default)."""
        return self.current(
            self.history(self.newest(), part).where(f"{_INCREMENT} >= {since}"), part
        )

    def history(self, end_version: Version, part: str = ROWS) -> DataFrame:
        """Read ``part`` from the last compaction through ``end_version``, including superseded rows."""
        prior_versions = map(
            self.increment, range(end_version.notes["compacted"], end_version.number)
        )
        return self._read(
            end_version.schema(part), [*prior_versions, end_version], part
        )

    def changed(self, increment: Version, part: str = ROWS) -> DataFrame:
        """Return the rows of ``part`` upserted by ``increment``."""
        return (
            increment.read(part)
            .where(f"{_INCREMENT} = {increment.number}")
            .drop(_INCREMENT)
        )

    def current(self, history_df: DataFrame, part: str = ROWS) -> DataFrame:
        """Deduplicate ``history_df``, keeping the latest row for each key."""
        return self._last_rows(history_df, part).drop(_INCREMENT)

    def upsert(self, updates_df: DataFrame, draft: Draft, part: str = ROWS) -> None:
        """Write ``updates_df``, which must have one row per key, as ``part`` of the increment ``draft``."""
        df = updates_df.selectExpr("*", f"{draft.number}L AS {_INCREMENT}")
        previous = self.increment(draft.number - 1)
        draft.notes.update(
            keys=dict(self.keys),
            compacted=previous.notes["compacted"] if previous else draft.number,
        )
        if draft.number - draft.notes["compacted"] >= self.compact_after:
            draft.notes["compacted"] = draft.number
            df = self._last_rows(df.union(self.history(previous, part)), part)
        draft.write(df, part)

    def superseded(self) -> list[str]:
        """List the increment folders made obsolete by compaction."""
        last_compacted = self.newest().notes["compacted"]
        return [
            self._table(batch_id).location
            for batch_id in self.numbers()
            if batch_id < last_compacted
        ]

    def _last_rows(self, df: DataFrame, part: str) -> DataFrame:
        return limit_per_key(
            df, self.keys[part], [f"{_INCREMENT} DESC"], place="_age"
        ).drop("_age")


def write_increment_once(
    log: Increments,
    write_batch: Callable[[DataFrame, Draft], None],
    df: DataFrame,
    batch_id: int,
) -> Version:
    """Write ``df`` as increment ``batch_id`` using ``write_batch``, unless an earlier attempt already committed it."""
    # Retention may have deleted the earliest increments, so a stream starting at batch 0 checks for any later one.
    if log.increment(batch_id + 1) or (batch_id == 0 and any(log.numbers())):
        raise RuntimeError(
            f"{log.location} is ahead of its stream; was its progress folder lost?"
        )
    if committed := log.increment(batch_id):
        # The rows are already committed, but the batch must be recomputed for Spark to commit its state store.
        df.write.format("noop").mode("append").save()
        return committed
    with log.draft(batch_id) as draft:
        write_batch(df, draft)
    return draft


def consume_stream(
    stream: DataFrame,
    log: Increments,
    write_batch: Callable[[DataFrame, Draft], None],
    after: Callable[[Version], None] | None = None,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Write each micro-batch available since the last checkpoint using ``write_batch``, then return.

    If ``every`` is set to a trigger interval such as ``"30 seconds"``, run until the stream is stopped.
    ``after`` is called with each committed increment, and again on restart if the stream stops before it returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = write_increment_once(log, write_batch, batch_df, batch_id)
        if after:
            after(version)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if log.spark.conf.get(key, None) is None
    }
    with session_settings(log.spark, defaults):
        query = writer.start(checkpointLocation=f"{log.location}/progress")
    query.awaitTermination()
