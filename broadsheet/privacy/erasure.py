"""Erase clients from the stored sources and export, and emit document delete messages for the loaders.

Each table that contains the clients gets a new version or segment without their rows. The export's version also
contains the delete messages, so they are committed atomically with the row deletions. An erasure interrupted at any
point can therefore be completed by rerunning it, and no message is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.fragments import quoted
from broadsheet.operators.columns import DELETE
from broadsheet.operators.joins import skew_join
from broadsheet.plans.layout import DOCUMENT_ID
from broadsheet.plans.wide import CLIENT
from broadsheet.session import map_concurrently
from broadsheet.sources import files
from broadsheet.sources.increments import IncrementLog
from broadsheet.sources.schemas import SCHEMAS, require_columns
from broadsheet.sources.scratch import materialize, scratch_scope
from broadsheet.sources.snapshots import ROWS, Draft, SnapshotTable, Version

EXPORT = "client_position"
# The export part that holds a delete message for every document erased since the last rebuild.
DELETIONS = "deletions"
CLIENT_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if "client_id" in schema.names
)


@dataclass(frozen=True)
class TableErasureReport:
    """Erased row and client counts for one table, and the folders ``left_behind`` that may still contain the clients."""

    table_name: str
    erased_rows: int
    erased_clients: int
    left_behind: list[str]


def _materialize_client_ids(
    spark: SparkSession, clients: DataFrame | Iterable[int | None]
) -> DataFrame:
    """Materialize the distinct non-null ids, since they may be read from a table that is about to be rewritten."""
    if not isinstance(clients, DataFrame):
        clients = spark.createDataFrame(
            pa.table({"client_id": pa.array(clients, pa.int64())})
        )
    return materialize(
        clients.selectExpr("bigint(client_id) AS client_id").dropna().distinct(),
        "erased_clients",
    )


def _matched(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with ``ids``. Quarantined records have string ids, which match only if numeric."""
    keyed = df.selectExpr("*", "try_cast(client_id AS bigint) AS _client")
    return skew_join(keyed, ids.toDF("_client"), ["_client"], how).selectExpr(
        *map(quoted, df.columns)
    )


def _traces(
    version: Version | IncrementLog, ids: DataFrame
) -> dict[str, tuple[int, int]]:
    """Count the matching rows and distinct clients in each part of ``version``, omitting parts with no matches."""
    match_counts = {}
    for part in (
        part for part in version.parts if "client_id" in version.schema(part).names
    ):
        per_client = (
            _matched(version.read(part).select(CLIENT), ids, "semi")
            .groupBy(CLIENT)
            .count()
        )
        row_count, client_count = per_client.selectExpr(
            "sum(count)", "count(*)"
        ).first()
        if client_count:
            match_counts[part] = row_count, client_count
    return match_counts


def _exclude_clients(df: DataFrame, ids: DataFrame) -> DataFrame:
    return _matched(df, ids, "anti") if "client_id" in df.columns else df


def _copy_retained_rows(
    stored: Version, draft: Draft, part: str, ids: DataFrame
) -> None:
    """Copy ``part`` without the erased clients, preserving its bucketing or partitioning."""
    buckets = stored.buckets if part == ROWS else None
    if buckets is None:
        draft.write(
            _exclude_clients(stored.read(part), ids),
            part,
            stored.partition_columns(part),
        )
    elif buckets.keys == CLIENT:
        _, rows = stored.in_buckets(CLIENT)
        retained_rows = buckets.join(
            rows, ids.selectExpr("*", "true AS _erased")
        ).where("_erased IS NULL")
        draft.write_in_buckets(
            retained_rows.selectExpr(*map(quoted, rows.columns)), buckets
        )
    else:
        draft.write_in_buckets(
            buckets.arrange(_exclude_clients(stored.read(), ids)), buckets
        )


def _build_delete_messages(stored: Version, ids: DataFrame) -> DataFrame:
    erased = skew_join(
        stored.read().select(*CLIENT, DOCUMENT_ID, "batch_id"), ids, CLIENT, "semi"
    )
    messages = erased.selectExpr(DOCUMENT_ID, "batch_id", f"'{DELETE}' AS operate_type")
    return (
        messages.union(stored.read(DELETIONS))
        if DELETIONS in stored.parts
        else messages
    )


def _rewrite_table(
    table: SnapshotTable,
    stored: Version,
    ids: DataFrame,
    new_parts: Mapping[str, DataFrame],
) -> None:
    with table.draft() as draft:
        draft.notes.update(stored.notes)
        draft.write_all(new_parts)
        for part in (part for part in stored.parts if part not in new_parts):
            _copy_retained_rows(stored, draft, part, ids)


def _purge_stale_folders(
    table: SnapshotTable | IncrementLog, ids: DataFrame, affected_paths: Collection[str]
) -> list[str]:
    """Delete stale folders that may contain the clients if this process wrote them, and return those it did not write.

    Only a complete version can be verified as clean. Dropped or incomplete versions are always candidates, as are
    compacted increments, which may be too many to scan individually. ``affected_paths`` are known to contain the clients.
    """
    if isinstance(table, IncrementLog):
        candidates = table.superseded()
    else:
        *earlier, current = table.versions()
        unchecked = (
            version for version in earlier if version.path not in affected_paths
        )
        clean_paths = {
            current.path,
            *(version.path for version in unchecked if not _traces(version, ids)),
        }
        candidates = [folder for folder in table.folders() if folder not in clean_paths]
    return [
        folder
        for folder in candidates
        if not files.delete_if_owned(table.spark, folder)
    ]


def read_delete_messages(export: SnapshotTable) -> DataFrame:
    """Return ``elasticsearch_id``, ``batch_id`` and ``operate_type`` for each document erased since the last rebuild.

    Updates preserve these messages. A rebuild reassigns all document ids, so it starts with none.
    """
    stored = export.current()
    if DELETIONS in stored.parts:
        return stored.read(DELETIONS)
    return stored.read().select(DOCUMENT_ID, "batch_id", "operate_type").limit(0)


def erase_clients(
    sources: Mapping[str, SnapshotTable | IncrementLog],
    export: SnapshotTable,
    clients: DataFrame | Iterable[int | None],
) -> list[TableErasureReport]:
    """Remove all rows of ``clients`` (ids or a DataFrame with ``client_id``) from every part of every table.

    Null, duplicate and unknown ids are ignored. All other rows are preserved, including duplicates and rows without
    a client, as are the export's ids, batches and timestamps. The sources are erased first, so a rebuild cannot
    reintroduce a client who was already erased from the export.

    For an incrementally loaded source, the clients are removed from all data ingested so far, and its stream resumes
    where it left off. A quarantined record is removed if its id can be parsed. Later arrivals need another erasure.

    Earlier versions that contain the clients are deleted if this process wrote them, even if they have active readers.
    The others are reported as ``left_behind``, and the erasure is not complete until they are removed.
    """
    if EXPORT in sources:
        raise ValueError(f"{EXPORT} is the name of the export, not of a source")
    spark = export.spark
    tables = {**sources, EXPORT: export}
    if unsupported := [
        name
        for name, table in sources.items()
        if not isinstance(table, SnapshotTable | IncrementLog)
    ]:
        raise ValueError(
            f"cannot erase from {', '.join(unsupported)}: a stream's state would bring the clients back"
        )
    stored = {
        name: table if isinstance(table, IncrementLog) else table.current()
        for name, table in tables.items()
    }
    for name, version in stored.items():
        require_columns(name, version.schema(), SCHEMAS["counter_client"])
    with scratch_scope(spark):
        ids = _materialize_client_ids(spark, clients)
        messages = {DELETIONS: _build_delete_messages(stored[EXPORT], ids)}
        match_counts = dict(
            zip(
                tables,
                map_concurrently(
                    spark, lambda version: _traces(version, ids), stored.values()
                ),
            )
        )
        for name in filter(match_counts.get, tables):
            if isinstance(tables[name], IncrementLog):
                tables[name].rewrite(lambda df: _exclude_clients(df, ids))
            else:
                _rewrite_table(
                    tables[name], stored[name], ids, messages if name == EXPORT else {}
                )
        affected_paths = {
            version.path
            for name, version in stored.items()
            if match_counts[name] and isinstance(version, Version)
        }
        left_behind = map_concurrently(
            spark,
            lambda table: _purge_stale_folders(table, ids, affected_paths),
            tables.values(),
        )
    return [
        TableErasureReport(name, *match_counts[name].get(ROWS, (0, 0)), folders)
        for name, folders in zip(tables, left_behind)
    ]
