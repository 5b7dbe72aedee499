"""Shared keys, predicates and aggregations for positions and their change feed.

A position is all of one client's lots of one stock. Messages may be duplicated or arrive late, so a
position's changes are always ordered by event time, then by change id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.columns import DELETE, INSERT, UPDATE

POSITION_KEY = ["client_id", "stock_code"]
CHANGE_ORDER = ["changed_at", "change_id"]

HAS_POSITION_KEY = "client_id IS NOT NULL AND stock_code IS NOT NULL"
IS_VALID = f"({HAS_POSITION_KEY} AND operate_type IS NOT NULL AND operate_type IN ('{INSERT}', '{UPDATE}', '{DELETE}'))"
IS_NOT_DELETE = f"operate_type != '{DELETE}'"

# The state after a group's latest change. Duplicate messages do not affect max().
LATEST_CHANGE = f"""max(struct(
    changed_at, change_id, {IS_NOT_DELETE} AS is_open, IF({IS_NOT_DELETE}, quantity, NULL) AS quantity
))"""


def aggregate_opening_positions(holding: DataFrame) -> DataFrame:
    """Sum ``quantity`` over each position's lots in the snapshot. The sum is null if all quantities are null."""
    return (
        holding.where(HAS_POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(F.expr("sum(quantity) AS quantity"))
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return ``changed_at``, ``change_id``, ``is_open`` and ``quantity`` of each position's latest valid change."""
    latest = (
        feed.where(IS_VALID)
        .groupBy(*POSITION_KEY)
        .agg(F.expr(f"{LATEST_CHANGE} AS last"))
    )
    return latest.selectExpr(*POSITION_KEY, "last.*")
