"""Merge the change feed into a stored positions table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from broadsheet.changes.feed import (
    IS_VALID,
    POSITION_KEY,
    get_latest_changes,
    aggregate_opening_positions,
)
from broadsheet.sources.buckets import Buckets, bucket_count
from broadsheet.sources.snapshots import QUARANTINE, SnapshotTable, Version

_STATE = "struct(changed_at, change_id, is_open, quantity)"


def build_opening_state(holding: DataFrame) -> DataFrame:
    """Return the snapshot's positions, all marked open and with null ``changed_at`` and ``change_id``."""
    return aggregate_opening_positions(holding).selectExpr(
        *POSITION_KEY,
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
        "true AS is_open",
        "quantity",
    )


def publish_opening_state(positions: SnapshotTable, holding: DataFrame) -> Version:
    """Initialize ``positions`` from the snapshot, bucketed by position key. The aggregation already partitions by it."""
    with positions.draft() as draft:
        draft.write_in_buckets(
            build_opening_state(holding), Buckets(POSITION_KEY, bucket_count(holding))
        )
    return draft


def merge_feed(positions: SnapshotTable, feed: DataFrame) -> Version:
    """Merge ``feed`` into the stored positions and publish them, adding invalid changes to the ``QUARANTINE`` part.

    The latest change by event time takes precedence. Closed positions are kept as tombstones so that an older,
    late-arriving change cannot reopen them. The merge is therefore idempotent, and feeds can be applied in any
    order. Changes are partitioned to match the buckets of the stored positions, which are not shuffled.
    """
    current = positions.current()
    buckets, state = current.in_buckets(POSITION_KEY, unique=True)
    updates = get_latest_changes(feed).selectExpr(*POSITION_KEY, f"{_STATE} AS arrived")
    joined = buckets.join(
        state.selectExpr(*POSITION_KEY, f"{_STATE} AS stored"), updates, "full"
    )
    merged = joined.selectExpr(*POSITION_KEY, "greatest(stored, arrived) AS latest")
    invalid = feed.where(f"NOT {IS_VALID}")
    if QUARANTINE in current.parts:
        invalid = invalid.unionByName(current.read(QUARANTINE))
    with positions.draft() as draft:
        draft.write_in_buckets(merged.selectExpr(*POSITION_KEY, "latest.*"), buckets)
        draft.write(invalid.distinct(), QUARANTINE)
    return draft


def get_open_positions(state: DataFrame) -> DataFrame:
    """Return open positions with the id and time of their latest change, or nulls if they never changed."""
    return state.where("is_open").selectExpr(
        *POSITION_KEY, "quantity", "change_id", "changed_at"
    )
