"""The default business period for the built-in queries."""

from datetime import date

from broadsheet.functions.dates import run_time_on

# Holdings are a snapshot as of the start date; the feed covers the period up to the end date.
PERIOD_START_DATE = date(2025, 6, 1)
PERIOD_END_DATE = date(2025, 7, 1)

PERIOD_START_RUN_TIME = run_time_on(PERIOD_START_DATE)
PERIOD_END_RUN_TIME = run_time_on(PERIOD_END_DATE)
