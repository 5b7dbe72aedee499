"""Client service reports: position visibility per staff member, advisor books and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import JoinGrid, skew_join
from broadsheet.operators.skew import find_hot_keys
from broadsheet.plans.factors import (
    export_fanout_factors,
    exportable_clients,
    known_advisors,
    listed_lots,
)
from broadsheet.plans.teams import IS_ACTIVE, IS_TEAM_LINK
from broadsheet.plans.wide import CLIENT
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import EXPORT_TABLES


def _assignments(sources: Sources) -> DataFrame:
    advisors = sources["client_advisor"].selectExpr(
        "client_id", "main_servuserid AS user_id", "false AS is_team_link"
    )
    return advisors.union(
        sources["service_rel"]
        .where(IS_TEAM_LINK)
        .selectExpr("client_id", "user_id", "true")
    )


def _roles(sources: Sources) -> DataFrame:
    """Return ``advisor_links``, ``on_team`` and ``active`` for each client and known staff member assigned to them."""
    roles = (
        _assignments(sources)
        .groupBy("client_id", "user_id")
        .agg(
            F.expr("count_if(NOT is_team_link) AS advisor_links"),
            F.expr("any(is_team_link) AS linked"),
        )
    )
    staff = sources["staff"].selectExpr(
        "user_id", f"coalesce({IS_ACTIVE}, false) AS active"
    )
    return roles.join(staff, "user_id").selectExpr("*", "linked AND active AS on_team")


def visible_positions(sources: Sources) -> DataFrame:
    """Count the export rows visible to each staff member as main advisor, as team member, and in either role."""
    sources.open(*EXPORT_TABLES)
    roles = _roles(sources).where("advisor_links > 0 OR on_team")
    row_counts = skew_join(
        roles, export_fanout_factors(sources), CLIENT, profile=_assignments(sources)
    ).selectExpr(
        "user_id",
        "advisor_links * accounts * holdings AS advisor_rows",
        "IF(on_team, export_rows, 0) AS team_rows",
    )
    totals = row_counts.groupBy("user_id").agg(
        F.expr("sum(advisor_rows) AS advisor_rows"),
        F.expr("sum(team_rows) AS team_rows"),
        F.expr("sum(greatest(advisor_rows, team_rows)) AS visible_rows"),
        F.expr("count(*) AS visible_clients"),
    )
    return sources["staff"].select("user_id").join(totals, "user_id", "left").fillna(0)


def find_service_gaps(sources: Sources) -> DataFrame:
    """Return registered clients with holdings who lack an active advisor, a team, or an advisor on their team."""
    sources.open("counter_client", "client_advisor", "service_rel", "staff", "holding")
    coverage = (
        _roles(sources)
        .where("active")
        .groupBy("client_id")
        .agg(
            F.expr("any(advisor_links > 0) AS has_advisor"),
            F.expr("any(on_team) AS has_team"),
            F.expr("any(advisor_links > 0 AND on_team) AS advisor_on_team"),
        )
    )
    holding_totals = (
        sources["holding"]
        .groupBy("client_id")
        .agg(
            F.expr("count(*) AS holding_rows"),
            F.expr("sum(market_value) AS market_value"),
        )
    )
    gap_expr = """CASE WHEN has_advisor IS NULL THEN 'unserved'
                  WHEN NOT has_advisor THEN 'no_advisor'
                  WHEN NOT has_team THEN 'no_team'
                  WHEN NOT advisor_on_team THEN 'advisor_not_in_team' END"""
    clients = holding_totals.join(sources["counter_client"], CLIENT).join(
        coverage, CLIENT, "left"
    )
    return clients.selectExpr(
        "client_id", f"{gap_expr} AS gap", "holding_rows", "market_value"
    ).where("gap IS NOT NULL")


def summarize_advisor_books(sources: Sources) -> DataFrame:
    """Return export row, client, account and stock counts and total market value for each main advisor.

    Each lot is counted once per advisor, even if accounts, advisor rows or listings duplicate it in the export.
    """
    clients = exportable_clients(sources)
    grid = JoinGrid(CLIENT, left_hot=find_hot_keys(sources["client_advisor"], CLIENT))
    advisor_clients = grid.join(
        known_advisors(sources).groupBy("client_id", "user_id").count(), clients
    )
    positions = (
        listed_lots(sources)
        .groupBy("client_id", "stock_code")
        .agg(
            F.expr("sum(listings) AS holdings"),
            F.expr("sum(market_value) AS market_value"),
        )
    )
    # A client has at most one position per listed stock. Flag the first so that each client is counted once.
    is_first = (
        "row_number() OVER (PARTITION BY client_id ORDER BY stock_code) = 1 AS is_first"
    )
    measures = {
        "export_rows": "sum(count * accounts * holdings)",
        "clients": "count_if(is_first)",
        "valid_clients": "count_if(is_first AND is_available = '1')",
        "accounts": "sum(IF(is_first, accounts, 0))",
        "stocks": "1L",
        "market_value": "sum(market_value)",
    }
    return (
        grid.join(advisor_clients, positions.selectExpr("*", is_first))
        .groupBy(F.expr("user_id AS main_serv_id"), "stock_code")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .groupBy("main_serv_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .withColumn("market_value", F.expr("CAST(market_value AS DECIMAL(29, 2))"))
    )
