"""Client-level features describing portfolio size, diversity and age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.sources.reader import Sources

SIZE_COLUMNS = ("accounts", "lots", "stocks", "market_value")


def client_business(sources: Sources) -> DataFrame:
    """Return one row per registered client with ``SIZE_COLUMNS`` (zero when missing) and two dates.

    ``market_value`` sums the positive values only. ``first_opened`` is when the oldest account was opened and
    ``last_booked`` is when the latest lot was bought.
    """
    sources.open("counter_client", "client_account", "holding")
    account_stats = (
        sources["client_account"]
        .groupBy("client_id")
        .agg(F.expr("count(*) AS accounts"), F.expr("min(open_date) AS first_opened"))
    )
    holding_stats = (
        sources["holding"]
        .groupBy("client_id")
        .agg(
            F.expr("count(*) AS lots"),
            F.expr("count(DISTINCT stock_code) AS stocks"),
            F.expr("sum(IF(market_value > 0, market_value, NULL)) AS market_value"),
            F.expr("max(booked_at) AS last_booked"),
        )
    )
    clients = (
        sources["counter_client"]
        .join(account_stats, "client_id", "left")
        .join(holding_stats, "client_id", "left")
    )
    size_exprs = (f"coalesce({name}, 0) AS {name}" for name in SIZE_COLUMNS)
    return clients.selectExpr("client_id", *size_exprs, "first_opened", "last_booked")
