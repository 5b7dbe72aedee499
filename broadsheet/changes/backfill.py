"""Backfill point-in-time nightly totals per stock for a range of run dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.changes.feed import (
    IS_VALID,
    LATEST_CHANGE,
    POSITION_KEY,
    aggregate_opening_positions,
)
from broadsheet.functions.dates import first_run_after
from broadsheet.sources.snapshots import SnapshotTable, Version


def _nightly_deltas(
    holding: DataFrame, feed: DataFrame, start_date: date, num_nights: int
) -> DataFrame:
    """Return each position's change to its stock's ``holders`` and ``quantity`` per zero-based ``night``."""
    arrival_night = F.greatest(
        F.datediff(first_run_after("sent_at"), F.lit(start_date.isoformat())), F.lit(0)
    )
    valid_changes = (
        feed.where(IS_VALID)
        .withColumn("night", arrival_night)
        .where(f"night < {num_nights}")
    )
    # After aggregation a position has at most one row per night, so window partitions stay small.
    position_window = "OVER (PARTITION BY client_id, stock_code ORDER BY night)"
    states = (
        valid_changes.groupBy(*POSITION_KEY, "night")
        .agg(F.expr(f"{LATEST_CHANGE} AS arrived"))
        .selectExpr(*POSITION_KEY, "night", f"max(arrived) {position_window} AS now")
        .selectExpr("*", f"lag(now) {position_window} AS before")
    )
    opening_positions = aggregate_opening_positions(holding).selectExpr(
        "*", "true AS was_open"
    )
    deltas = states.join(opening_positions, POSITION_KEY, "left").selectExpr(
        "stock_code",
        "night",
        "int(now.is_open) - int(coalesce(before.is_open, was_open, false)) AS holders",
        "coalesce(now.quantity, 0) - coalesce(IF(before IS NULL, quantity, before.quantity), 0) AS quantity",
    )
    return deltas.union(
        opening_positions.selectExpr("stock_code", "0", "1", "coalesce(quantity, 0)")
    )


def nightly_totals(
    holding: DataFrame, feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``holders`` and ``quantity`` per ``run_date`` and held stock.

    Each run includes only messages sent before it. A late-arriving message takes effect from the next run
    and never overrides a newer change. Totals are running sums of nightly deltas, so the snapshot is read
    once rather than once per night.
    """
    num_nights = (end_date - start_date).days + 1
    if num_nights < 1:
        raise ValueError("last_day must not be before first_day")
    stock_window = "OVER (PARTITION BY stock_code ORDER BY night)"
    return (
        _nightly_deltas(holding, feed, start_date, num_nights)
        .groupBy("stock_code", "night")
        .agg(F.expr("sum(holders) AS holders"), F.expr("sum(quantity) AS quantity"))
        .selectExpr(
            "stock_code",
            f"sum(holders) {stock_window} AS holders",
            f"sum(quantity) {stock_window} AS quantity",
            f"sequence(night, lead(night, 1, {num_nights}) {stock_window} - 1) AS unchanged_nights",
        )
        .where("holders > 0")
        .selectExpr("*", "explode(unchanged_nights) AS night")
        .selectExpr(
            f"date_add(DATE '{start_date}', night) AS run_date",
            "stock_code",
            "holders",
            "quantity",
        )
    )


def backfill(
    totals: SnapshotTable,
    holding: DataFrame,
    feed: DataFrame,
    first_day: date,
    last_day: date,
) -> Version:
    """Publish the totals partitioned by run date, overwriting the given date range and keeping all other dates."""
    totals_df = nightly_totals(holding, feed, first_day, last_day)
    previous = totals.latest()
    if previous:
        totals_df = totals_df.union(
            previous.read().where(
                f"run_date NOT BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
            )
        )
    return totals.publish(
        totals_df.hint("rebalance", "run_date"), partition_by=["run_date"]
    )
