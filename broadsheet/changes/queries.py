"""Entry points that run the change feed jobs on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from broadsheet.changes.backfill import backfill
from broadsheet.changes.delta import (
    compute_export_delta,
    publish_initial_documents,
    upsert_documents,
)
from broadsheet.changes.history import audit_feed, build_position_history
from broadsheet.changes.merge import (
    merge_feed,
    get_open_positions,
    publish_opening_state,
)
from broadsheet.period import (
    PERIOD_END_DATE,
    PERIOD_END_RUN_TIME,
    PERIOD_START_DATE,
    PERIOD_START_RUN_TIME,
)
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable


def _load_holding_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources.in_folder(spark, data_dir).open("holding", "holding_feed")
    return sources["holding"], sources["holding_feed"]


def merge_holding_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the opening positions, merge the feed into them, and return the open positions."""
    holding, feed = _load_holding_and_feed(spark, data_dir)
    positions = SnapshotTable.scratch(spark, "positions")
    publish_opening_state(positions, holding)
    return get_open_positions(merge_feed(positions, feed).read())


def position_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's inserts, updates and deletes per account and stock for downstream loaders."""
    delta = compute_export_delta(Sources.in_folder(spark, data_dir))
    return SnapshotTable.scratch(spark, "position_delta").publish(delta).read()


def position_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the documents as of the period start, then upsert changes through the period end, preserving ids."""
    sources = Sources.in_folder(spark, data_dir)
    documents = SnapshotTable.scratch(spark, "documents")
    publish_initial_documents(documents, sources, PERIOD_START_RUN_TIME)
    delta = (
        SnapshotTable.scratch(spark, "position_delta")
        .publish(compute_export_delta(sources))
        .read()
    )
    return upsert_documents(documents, delta, PERIOD_END_RUN_TIME).read()


def holding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each position with its validity period."""
    history = build_position_history(*_load_holding_and_feed(spark, data_dir))
    return SnapshotTable.scratch(spark, "holding_history").publish(history).read()


def nightly_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START_DATE,
    last_day: date = PERIOD_END_DATE,
) -> DataFrame:
    """Backfill point-in-time holder counts and quantities per stock for each nightly run."""
    totals = SnapshotTable.scratch(spark, "nightly_totals")
    return backfill(
        totals, *_load_holding_and_feed(spark, data_dir), first_day, last_day
    ).read()


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages that are invalid, duplicated, late, or inconsistent with their position's state."""
    return audit_feed(*_load_holding_and_feed(spark, data_dir))
