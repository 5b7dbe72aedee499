"""Build the 60-column client position export and publish it bucketed by client."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import BATCH_COUNT, CHUNK_SIZE
from broadsheet.functions.text import WidthUnit
from broadsheet.operators.columns import Field, add_audit_columns, conform_schema
from broadsheet.operators.joins import CELL, skew_join
from broadsheet.operators.numbering import assign_batches, join_with_row_ids
from broadsheet.plans.layout import DOCUMENT_ID, EXPORT_FIELDS, TEAM_LISTS, WIDE_COLUMNS
from broadsheet.plans.slots import extension_slots, quota_slots
from broadsheet.plans.teams import (
    validated_team_lists,
    require_fitting_lists,
    team_links,
    team_lists,
)
from broadsheet.plans.wide import CLIENT, WideJoinInputs
from broadsheet.session import min_shuffle_partitions
from broadsheet.sources.buckets import Buckets, bucket_count
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import EXPORT_TABLES
from broadsheet.sources.scratch import materialize, scratch_scope
from broadsheet.sources.snapshots import QUARANTINE, Draft, SnapshotTable, Version


@dataclass(frozen=True)
class ExportOptions:
    """Options for one export run.

    ``run_time`` populates both audit columns of every row. ``width_unit`` is the unit the target uses for
    column widths. ``fill_slots`` populates the metric, extension and tag slots from ``client_fact``.
    ``stale_batch_id`` leaves ``batch_id`` null, reproducing a SQL UPDATE that derives the batch from
    a chunk number assigned in the same statement and therefore reads its pre-update value.
    """

    run_time: datetime
    chunk_size: int = CHUNK_SIZE
    batch_count: int = BATCH_COUNT
    width_unit: WidthUnit = "chars"
    fill_slots: bool = False
    stale_batch_id: bool = False


def _find_duplicate_clients(sources: Sources) -> DataFrame:
    """Find clients duplicated in a table where they must be unique, with the table name in ``repeated_in``."""
    info_df = sources["client_info"].selectExpr("client_id", "true AS is_info")
    combined_df = info_df.union(
        sources["client_status"].selectExpr("client_id", "false")
    )
    table_expr = "CASE WHEN count_if(is_info) > 1 THEN 'client_info' WHEN count_if(NOT is_info) > 1 THEN 'client_status' END"
    return (
        combined_df.groupBy("client_id")
        .agg(F.expr(f"{table_expr} AS repeated_in"))
        .where("repeated_in IS NOT NULL")
    )


def _prepare_join_inputs(sources: Sources, options: ExportOptions) -> WideJoinInputs:
    """Prepare both sides of the export join. Accounts are enriched with all client-level data and materialized."""
    sources.open(*EXPORT_TABLES)
    per_client = [
        validated_team_lists(
            team_links(sources["service_rel"], sources["staff"]), options.width_unit
        ),
        _find_duplicate_clients(sources),
    ]
    if options.fill_slots:
        per_client += [
            slots_fn(sources["client_fact"]).drop("unplaced")
            for slots_fn in (quota_slots, extension_slots)
        ]
    inputs = WideJoinInputs.gather(sources, per_client=per_client)
    return replace(inputs, accounts=materialize(inputs.accounts, "export_accounts"))


def _build_export_rows(inputs: WideJoinInputs, options: ExportOptions) -> DataFrame:
    """Join the inputs and add ids, batches and audit columns. Checks run post-join, so only exported clients can fail."""
    df = join_with_row_ids(
        inputs.grid, inputs.accounts, inputs.lots, DOCUMENT_ID, keep_cell=True
    )
    df = add_audit_columns(
        assign_batches(df, DOCUMENT_ID, options.chunk_size, options.batch_count),
        options.run_time,
    )
    error_expr = "raise_error(concat('client ', client_id, ' has several rows in ', repeated_in))"
    df = df.withColumn(
        "is_available", F.expr(f"IF(repeated_in IS NULL, is_available, {error_expr})")
    )
    df = require_fitting_lists(df.drop("batch_id") if options.stale_batch_id else df)
    internal_fields = [Field(CELL, "int")] if inputs.grid.cells else []
    return conform_schema(
        df, [*EXPORT_FIELDS, *internal_fields], options.width_unit, fill_missing=True
    )


def _write_bucketed_export(
    draft: Draft, sources: Sources, inputs: WideJoinInputs, options: ExportOptions
) -> None:
    """Write the bucketed export, reusing the join's partitioning by client and cell to avoid another shuffle."""
    buckets = Buckets(CLIENT, bucket_count(sources["holding"]), inputs.grid.cells)
    draft.write_in_buckets(_build_export_rows(inputs, options), buckets)


def _scale_shuffle_partitions(sources: Sources) -> AbstractContextManager[None]:
    """Increase shuffle partitions for a large ``holding`` table. This applies to salting, id assignment and the write."""
    return min_shuffle_partitions(
        sources.spark, bucket_count(sources.open(*EXPORT_TABLES)["holding"])
    )


def build_export(sources: Sources, options: ExportOptions) -> DataFrame:
    """Build the export: the wide rows plus team lists, ids, batches, audit timestamps and slots.

    Evaluation fails if an exported client has an oversized team list or duplicate rows in
    ``client_info`` or ``client_status``.
    """
    return _build_export_rows(_prepare_join_inputs(sources, options), options).drop(
        CELL
    )


def publish_export(
    sources: Sources, target: SnapshotTable, options: ExportOptions
) -> Draft:
    """Replace ``target`` with a new export and clean up staging tables. On failure, the previous export is kept."""
    with scratch_scope(
        sources.spark
    ), target.draft() as draft, _scale_shuffle_partitions(sources):
        _write_bucketed_export(
            draft, sources, _prepare_join_inputs(sources, options), options
        )
    return draft


def _build_quarantine_rows(sources: Sources, inputs: WideJoinInputs) -> DataFrame:
    """Build wide rows for clients with a ``bad_column``. Untruncated lists are built only for clients with output rows."""
    accounts_df = inputs.accounts.where("bad_column IS NOT NULL").drop(*TEAM_LISTS)
    clients_df = materialize(accounts_df.select(CLIENT).distinct(), "oversized_teams")
    lots_df = inputs.lots.join(clients_df, CLIENT, "semi")
    links_df = team_links(
        sources["service_rel"].join(clients_df, CLIENT, "semi"), sources["staff"]
    )
    full_lists_df = team_lists(
        links_df.join(lots_df.select(CLIENT).distinct(), CLIENT, "semi")
    )
    wide_df = WideJoinInputs(
        skew_join(accounts_df, full_lists_df, CLIENT), lots_df, inputs.grid
    ).joined()
    return wide_df.selectExpr(*WIDE_COLUMNS, *TEAM_LISTS, "bad_column")


def publish_with_quarantine(
    sources: Sources, target: SnapshotTable, options: ExportOptions
) -> Version:
    """Publish like ``publish_export``, but quarantine clients with oversized team lists instead of failing.

    Their wide rows are written to the ``QUARANTINE`` part with untruncated lists and ``bad_column``. Only
    published rows are assigned ids. Both parts are replaced atomically.
    """
    with scratch_scope(
        sources.spark
    ), target.draft() as draft, _scale_shuffle_partitions(sources):
        inputs = _prepare_join_inputs(sources, options)
        valid_inputs = replace(
            inputs, accounts=inputs.accounts.where("bad_column IS NULL")
        )
        _write_bucketed_export(draft, sources, valid_inputs, options)
        draft.write(_build_quarantine_rows(sources, inputs), QUARANTINE)
    return draft
