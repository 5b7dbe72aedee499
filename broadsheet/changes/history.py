"""Build position history (SCD Type 2) and audit the change feed for invalid or inconsistent messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.changes.feed import (
    CHANGE_ORDER,
    IS_VALID,
    IS_NOT_DELETE,
    POSITION_KEY,
    aggregate_opening_positions,
)
from broadsheet.functions.dates import first_run_after
from broadsheet.operators.columns import INSERT
from broadsheet.operators.ordered import (
    Lead,
    WindowMeasure,
    OrderedGroups,
    Lag,
    RunningSum,
)


def _deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages on all columns, counting occurrences in ``deliveries``."""
    return feed.groupBy(*feed.columns).agg(F.expr("count(*) AS deliveries"))


def _build_timeline(
    opening_positions: DataFrame, feed: DataFrame, **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` over each position's ordered events. Snapshot rows are inserts with null time and change id."""
    valid_changes = feed.where(IS_VALID)
    events = _deduplicate_messages(valid_changes).unionByName(
        opening_positions.selectExpr("*", f"'{INSERT}' AS operate_type"),
        allowMissingColumns=True,
    )
    return OrderedGroups(valid_changes, POSITION_KEY, CHANGE_ORDER).annotate(
        events, **measures
    )


def build_position_history(holding: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per position version, valid from its change until the position's next change.

    ``valid_from`` is null for the snapshot version and ``valid_to`` is null for the current version.
    A delete ends a version without starting a new one.
    """
    events = _build_timeline(
        aggregate_opening_positions(holding),
        feed,
        version_no=RunningSum(f"IF({IS_NOT_DELETE}, 1, 0)"),
        valid_to=Lead("changed_at"),
    )
    versions = events.where(IS_NOT_DELETE)
    return versions.selectExpr(
        *POSITION_KEY, "version_no", "quantity", "changed_at AS valid_from", "valid_to"
    )


def audit_feed(holding: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per distinct message with its ``deliveries`` count, ``missed_run`` flag and ``verdict``.

    ``missed_run`` is true if a nightly run fell after the event time and at or before the send time.
    ``verdict`` is ``invalid`` for a message that fails validation, ``already_open`` or ``not_open`` for a
    change that conflicts with the position's state, and ``ok`` otherwise.
    """
    opening_positions = aggregate_opening_positions(holding).join(
        feed.selectExpr(*POSITION_KEY).distinct(), POSITION_KEY
    )
    verdict_expr = f"""CASE WHEN operate_type = '{INSERT}' THEN IF(was_open, 'already_open', 'ok')
                       ELSE IF(was_open, 'ok', 'not_open') END"""
    columns = ("change_id", "deliveries", "changed_at", "sent_at")
    events = _build_timeline(opening_positions, feed, was_open=Lag(IS_NOT_DELETE))
    audited = events.where("change_id IS NOT NULL").selectExpr(
        *columns, f"{verdict_expr} AS verdict"
    )
    invalid = _deduplicate_messages(feed.where(f"NOT {IS_VALID}")).selectExpr(
        *columns, "'invalid' AS verdict"
    )
    missed_run = first_run_after("changed_at") <= F.col("sent_at")
    return audited.union(invalid).select(
        "change_id", "deliveries", missed_run.alias("missed_run"), "verdict"
    )
