"""Nightly schedule helpers and date arithmetic on timezone-naive local timestamps."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.fragments import as_column

SECONDS_PER_DAY = 86_400

# Offset in days from the start of a run's date to the next run: 04:12:00 the following day.
NIGHTLY_OFFSET_DAYS = 1.175
_RUN_SECOND_OF_DAY = round(NIGHTLY_OFFSET_DAYS * SECONDS_PER_DAY) % SECONDS_PER_DAY


def _seconds_interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to midnight. Avoids ``date_trunc``, which would attach the session time zone."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def day_offset(timestamp: Column | str, days: float) -> Column:
    """Return the start of the day plus a fractional number of days, rounded to whole seconds."""
    return day_start(timestamp) + _seconds_interval(round(days * SECONDS_PER_DAY))


def first_run_after(timestamp: Column | str) -> Column:
    """Return the time of the first nightly run strictly after ``timestamp``."""
    return day_offset(
        as_column(timestamp) - _seconds_interval(_RUN_SECOND_OF_DAY),
        NIGHTLY_OFFSET_DAYS,
    )


def run_time_on(run_date: date) -> datetime:
    """Return the time of the nightly run on ``run_date``."""
    return datetime.combine(run_date, time()) + timedelta(seconds=_RUN_SECOND_OF_DAY)


def next_run_time(started_at: datetime) -> datetime:
    """Return the next scheduled run time, which is always on the calendar day after ``started_at``."""
    return run_time_on(started_at.date() + timedelta(days=1))
