"""Export jobs that run on a directory of source tables.

Jobs that persist their output write it to scratch storage and return the result read back from there.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict
from datetime import datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadsheet.period import PERIOD_END_RUN_TIME
from broadsheet.plans import slots
from broadsheet.plans.delivery import deliver_export, publish_documents, read_documents
from broadsheet.plans.export import (
    ExportOptions,
    build_export,
    publish_export,
    publish_with_quarantine,
)
from broadsheet.plans.layout import DOCUMENT_ID, TEAM_LISTS
from broadsheet.plans.nested import nested_clients
from broadsheet.plans.staged import build_stages
from broadsheet.plans.teams import team_links, explode_team_lists, team_lists
from broadsheet.plans.wide import wide_rows, wide_rows_outer
from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import scratch_folder, scratch_scope
from broadsheet.sources.snapshots import QUARANTINE, SnapshotTable


def _publish_and_read(
    spark: SparkSession, data_dir: str, options: ExportOptions
) -> DataFrame:
    target = SnapshotTable.scratch(spark, "client_position")
    return publish_export(Sources.in_folder(spark, data_dir), target, options).read()


def client_position(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END_RUN_TIME
) -> DataFrame:
    """Build the full 60-column export: accounts joined to holdings, with advisor, team, id, batch and audit columns."""
    return _publish_and_read(spark, data_dir, ExportOptions(run_time))


def client_position_filled(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END_RUN_TIME
) -> DataFrame:
    """Build the export with its slot columns populated from each client's latest metrics, attributes and tag."""
    return _publish_and_read(spark, data_dir, ExportOptions(run_time, fill_slots=True))


def client_position_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END_RUN_TIME
) -> DataFrame:
    """Publish with widths measured in bytes, and report whether each client was published or quarantined and why."""
    target = SnapshotTable.scratch(spark, "client_position")
    options = ExportOptions(run_time, width_unit="bytes")
    version = publish_with_quarantine(
        Sources.in_folder(spark, data_dir), target, options
    )
    width_expr = f"greatest({', '.join(f'octet_length({name})' for name in TEAM_LISTS)}) AS widest_bytes"
    published_df = version.read().selectExpr(
        "client_id", "'published' AS status", width_expr, "NULL AS bad_column"
    )
    quarantined_df = version.read(QUARANTINE).selectExpr(
        "client_id", "'quarantined' AS status", width_expr, "bad_column"
    )
    clients_df = (
        published_df.union(quarantined_df)
        .groupBy("client_id", "status", "widest_bytes", "bad_column")
        .count()
    )
    return clients_df.selectExpr(
        "client_id", "status", "count AS row_count", "widest_bytes", "bad_column"
    )


def position_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of the 17 joined columns, with one row per client, fund account and holding."""
    return CatalogTable.scratch(spark, "position_wide").create_as(
        wide_rows(Sources.in_folder(spark, data_dir))
    )


def position_wide_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outer-joined wide rows for all registered clients, flagging those included in the export."""
    return wide_rows_outer(Sources.in_folder(spark, data_dir))


def service_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of each client's active service team as delimited lists of ids, logins and names."""
    sources = Sources.in_folder(spark, data_dir).open("service_rel", "staff")
    teams_df = team_lists(team_links(sources["service_rel"], sources["staff"]))
    return CatalogTable.scratch(spark, "service_team").create_as(teams_df)


def split_team_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored team lists into rows, flagging clients whose lists are misaligned."""
    return explode_team_lists(service_team(spark, data_dir))


def staged_build_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = PERIOD_END_RUN_TIME,
    first_stages: int = 5,
) -> DataFrame:
    """Build the wide rows in two attempts that share only a directory, and report each stage and its ``attempt``."""
    folder = scratch_folder(spark, "stages")
    reports = []
    for attempt, stage_limit in enumerate((first_stages, None), 1):
        stage_iter = build_stages(
            Sources.in_folder(spark, data_dir), SnapshotTable(spark, folder), run_time
        )
        reports += [
            {**asdict(report), "attempt": attempt}
            for report in islice(stage_iter, stage_limit)
        ]
    schema = "stage_no int, joined_table string, row_count bigint, client_count bigint, attempt int"
    return spark.createDataFrame(pa.Table.from_pylist(reports), schema)


def export_batches(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = PERIOD_END_RUN_TIME,
    first_batches: Collection[int] = range(1, 5),
) -> DataFrame:
    """Deliver the export in two attempts that share only a directory, and return the chunk manifest."""
    folder = scratch_folder(spark, "delivery")
    for batch_ids in (first_batches, None):
        delivery = deliver_export(
            Sources.in_folder(spark, data_dir),
            folder,
            ExportOptions(run_time),
            batch_ids,
        )
    return delivery.manifest.read().drop("files")


def search_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END_RUN_TIME
) -> DataFrame:
    """Write the export as JSON documents for a search index, and read their main fields back."""
    with scratch_scope(spark):
        export_df = build_export(
            Sources.in_folder(spark, data_dir), ExportOptions(run_time)
        )
        documents_df = read_documents(
            publish_documents(
                export_df, SnapshotTable.scratch(spark, "search_documents")
            )
        )
    numeric_fields = (DOCUMENT_ID, "batch_id", "client_id", "fund_account")
    string_fields = ("open_date", "client_name", "product_code", "user_name_str")
    return documents_df.selectExpr(
        *(f"CAST(document['{name}'] AS BIGINT) AS {name}" for name in numeric_fields),
        *(f"document['{name}'] AS {name}" for name in string_fields),
        "size(document) AS field_count",
    )


def client_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per registered client, with accounts, positions and team as arrays."""
    return nested_clients(Sources.in_folder(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw metric records against the slot types, and return every record with its ``verdict``."""
    facts = Sources.in_folder(spark, data_dir)["client_fact"]
    version = slots.store_conformed_quotas(
        facts, SnapshotTable.scratch(spark, "quotas")
    )
    return version.read().union(version.read(QUARANTINE)).drop("recorded_at")


def fill_quota_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the ten metric slots with the latest values for every registered client."""
    sources = Sources.in_folder(spark, data_dir).open("counter_client", "client_fact")
    return slots.fill_missing_clients(
        sources["counter_client"], slots.quota_slots(sources["client_fact"])
    )


def fill_extension_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the six extension slots and the tag with the latest values for every registered client."""
    sources = Sources.in_folder(spark, data_dir).open("counter_client", "client_fact")
    return slots.fill_missing_clients(
        sources["counter_client"], slots.extension_slots(sources["client_fact"])
    )
