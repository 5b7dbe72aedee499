"""Build the wide rows with a checkpoint after each join, so that an interrupted build can resume.

This writes far more data than ``wide_rows``, but is worthwhile when the cluster may be preempted mid-run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from broadsheet.operators.joins import enrich, fanout_join, select_join_columns
from broadsheet.plans.runs import record_run, require_same_run
from broadsheet.plans.wide import CLIENT, JOIN_SPECS, FANOUT_TABLES
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class StageReport:
    """Row and client counts for a completed stage."""

    stage_no: int
    joined_table: str
    row_count: int
    client_count: int


def _join_source_table(df: DataFrame, sources: Sources, table: str) -> DataFrame:
    join_keys = JOIN_SPECS[table].on
    columns = JOIN_SPECS[table].columns
    if table in FANOUT_TABLES:
        return fanout_join(
            df, select_join_columns(sources[table], join_keys, columns), CLIENT
        )
    return enrich(df, sources[table], join_keys, columns)


def build_stages(
    sources: Sources, checkpoint_table: SnapshotTable, run_time: datetime
) -> Iterator[StageReport]:
    """Write the remaining stages to ``checkpoint_table``, yielding a report for each; stop iterating to stop the build.

    Stage ``n`` is version ``n`` of the table, so the resume point comes from storage alone and a partially written
    stage is never treated as complete. Each stage is dropped once the next completes. After the last stage,
    ``checkpoint_table.read()`` returns the wide rows. Resuming requires the same ``run_time`` and sources.
    """
    run = {"run_time": run_time, **sources.locations()}
    completed = checkpoint_table.versions()
    if completed:
        require_same_run(completed[-1], run)
    last_stage_no = completed[-1].number if completed else 0
    remaining_tables = list(JOIN_SPECS)[last_stage_no:]
    sources.open(*remaining_tables)
    for stale_version in completed[:-1]:
        checkpoint_table.drop(stale_version)
    previous = completed[-1] if completed else None
    for stage_no, table in enumerate(remaining_tables, start=last_stage_no + 1):
        with checkpoint_table.draft(stage_no) as stage:
            record_run(stage, run)
            stage.write(
                _join_source_table(
                    previous.read() if previous else sources["counter_client"],
                    sources,
                    table,
                )
            )
        if previous:
            checkpoint_table.drop(previous)
        previous = stage
        yield StageReport(
            stage_no,
            table,
            *stage.read().selectExpr("count(*)", "count(DISTINCT client_id)").first(),
        )
