"""Tables maintained from a stream. Spark holds the aggregation state, and only changed rows are upserted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.changes.feed import IS_VALID, LATEST_CHANGE, POSITION_KEY
from broadsheet.functions.dates import first_run_after
from broadsheet.operators.columns import DELETE, INSERT, UPDATE
from broadsheet.operators.joins import skew_join
from broadsheet.plans.teams import IS_TEAM_LINK, counted_team_lists, team_members
from broadsheet.plans.wide import CLIENT
from broadsheet.sources.increments import UpsertLog, consume_stream
from broadsheet.sources.snapshots import ROWS, Draft

LINKS = "links"
_LINK_KEYS = ["client_id", "user_id"]


def _upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], location: str, every: str | None
) -> UpsertLog:
    table = UpsertLog(aggregate.sparkSession, location, {ROWS: keys})
    consume_stream(aggregate, table, table.upsert, output_mode="update", every=every)
    return table


def _deduplicate_valid_changes(feed: DataFrame) -> DataFrame:
    return feed.where(IS_VALID).dropDuplicates(["change_id"])


def track_positions(
    feed: DataFrame, location: str, every: str | None = None
) -> UpsertLog:
    """Maintain the latest state and the ``changes`` count of each changed position.

    A late-arriving older change is counted, but never overwrites a newer one or reopens a position.
    """
    latest = (
        _deduplicate_valid_changes(feed)
        .groupBy(*POSITION_KEY)
        .agg(F.expr(f"{LATEST_CHANGE} AS last"), F.expr("count(*) AS changes"))
    )
    state = latest.selectExpr(
        *POSITION_KEY,
        "last.is_open",
        "last.quantity",
        "last.change_id",
        "last.changed_at",
        "changes",
    )
    return _upsert_aggregate(state, POSITION_KEY, location, every)


def track_nightly_activity(
    feed: DataFrame, location: str, every: str | None = None
) -> UpsertLog:
    """Maintain change counts per stock for the window ending with the nightly run at ``run_at``.

    ``late`` counts changes sent too late for that run; they still update their event-time window.
    """
    counts = (
        _deduplicate_valid_changes(feed)
        .withColumn("run_at", first_run_after("changed_at"))
        .groupBy("run_at", "stock_code")
        .agg(
            F.expr(f"count_if(operate_type = '{INSERT}') AS opened"),
            F.expr(f"count_if(operate_type = '{UPDATE}') AS changed"),
            F.expr(f"count_if(operate_type = '{DELETE}') AS closed"),
            F.expr("count_if(sent_at >= run_at) AS late"),
        )
    )
    return _upsert_aggregate(counts, ["run_at", "stock_code"], location, every)


def track_teams(
    service_rel: DataFrame, staff: DataFrame, location: str, every: str | None = None
) -> UpsertLog:
    """Maintain the team lists from a stream of service links.

    The streaming state holds one count per client and staff member, regardless of duplicate links. The counts are
    stored in the ``LINKS`` part, and each increment rebuilds the lists only for the affected clients.
    """
    table = UpsertLog(staff.sparkSession, location, {ROWS: CLIENT, LINKS: _LINK_KEYS})

    def upsert_teams(link_counts: DataFrame, draft: Draft) -> None:
        table.upsert(link_counts, draft, LINKS)
        affected_clients = (
            table.changed(draft, LINKS).selectExpr("client_id AS touched").distinct()
        )
        links = table.current(
            table.history(draft, LINKS).join(
                affected_clients, F.expr("client_id <=> touched"), "semi"
            ),
            LINKS,
        )
        enriched_links = skew_join(
            links, team_members(staff), ["user_id"], profile=draft.read(LINKS)
        )
        table.upsert(counted_team_lists(enriched_links), draft)

    link_counts = (
        service_rel.where(IS_TEAM_LINK)
        .groupBy(_LINK_KEYS)
        .agg(F.expr("count(*) AS repeats"))
    )
    consume_stream(link_counts, table, upsert_teams, output_mode="update", every=every)
    return table
