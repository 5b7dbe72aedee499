"""Roll up the branch hierarchy, and resolve and propose handovers between staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.graphs import DEAD_END, FOUND, ancestor_pairs, resolve_chains
from broadsheet.operators.joins import skew_join
from broadsheet.operators.lookups import lookup_first
from broadsheet.operators.numbering import sequential_id
from broadsheet.plans.teams import IS_ACTIVE, IS_TEAM_LINK
from broadsheet.plans.wide import CLIENT
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import materialize


def _clients_by_branch_set(accounts: DataFrame, holding: DataFrame) -> DataFrame:
    """Count ``clients`` and their ``holding_rows``, grouped by the set of ``branches`` where a client has accounts."""
    accounts_by_client = accounts.where("client_id IS NOT NULL").groupBy("client_id")
    lot_counts = holding.groupBy("client_id").agg(F.expr("count(*) AS lots"))
    return (
        accounts_by_client.agg(F.expr("sort_array(collect_set(branch_no)) AS branches"))
        .join(lot_counts, "client_id", "left")
        .groupBy("branches")
        .agg(F.expr("count(*) AS clients"), F.expr("sum(lots) AS holding_rows"))
    )


def subtree_totals(
    org_unit: DataFrame, client_account: DataFrame, holding: DataFrame
) -> DataFrame:
    """Return each unit's ``depth`` and its subtree's ``units``, ``accounts``, ``clients`` and ``holding_rows`` counts.

    A client counts once per subtree however many accounts they have in it. Clients with the same set of
    branches are pre-aggregated, so only those sets are rolled up the hierarchy. A unit whose parent chain
    contains a cycle has a null depth.
    """
    pairs = ancestor_pairs(
        org_unit.selectExpr("organization_id AS node", "parent_id AS parent")
    )
    ancestors = pairs.toDF("branch_no", "organization_id", "steps")
    roots = org_unit.join(
        org_unit.selectExpr("organization_id AS parent_id"), "parent_id", "anti"
    )
    depths = ancestors.join(roots, "organization_id", "semi").selectExpr(
        "branch_no AS organization_id", "steps AS depth"
    )

    accounts = client_account.join(
        org_unit.selectExpr("organization_id AS branch_no"), "branch_no", "semi"
    )
    subtree_sizes = (
        ancestors.join(accounts.groupBy("branch_no").count(), "branch_no", "left")
        .groupBy("organization_id")
        .agg(F.expr("count(*) AS units"), F.expr("sum(count) AS accounts"))
    )
    client_totals = (
        _clients_by_branch_set(accounts, holding)
        .selectExpr("*", "explode(branches) AS branch_no")
        .join(ancestors, "branch_no")
        .select("organization_id", "branches", "clients", "holding_rows")
        .distinct()
        .groupBy("organization_id")
        .agg(
            F.expr("sum(clients) AS clients"),
            F.expr("sum(holding_rows) AS holding_rows"),
        )
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("units", "accounts", "clients", "holding_rows")
    )
    totals = subtree_sizes.join(depths, "organization_id", "left").join(
        client_totals, "organization_id", "left"
    )
    return totals.selectExpr("organization_id", "depth", *count_exprs)


def resolve_active_advisors(client_advisor: DataFrame, staff: DataFrame) -> DataFrame:
    """Resolve each advisor assignment to the first active staff member in its successor chain, counting the ``hops``.

    Chains are traversed once per staff member, not once per client.
    """
    staff_nodes = staff.selectExpr(
        "user_id AS node",
        "successor_id AS next",
        f"coalesce({IS_ACTIVE}, false) AS is_end",
    )
    chains = resolve_chains(staff_nodes).withColumnRenamed("node", "main_servuserid")
    return skew_join(client_advisor, chains, ["main_servuserid"], "left").selectExpr(
        "client_id",
        "main_servuserid",
        f"coalesce(outcome, '{DEAD_END}') AS outcome",
        "end AS serving_user_id",
        "CAST(hops AS INT) AS hops",
    )


def propose_advisors(sources: Sources) -> DataFrame:
    """Propose a new advisor ``user_id`` for each registered client with no active advisor or successor.

    The ``basis`` is ``team`` if the client has a service team, whose longest-serving member takes over.
    Otherwise it is ``rota``: clients are assigned round-robin to the active staff in client id order, starting
    with whoever serves the fewest clients. If there are no active staff, ``user_id`` is null.
    """
    sources.open("counter_client", "client_advisor", "staff", "service_rel")
    resolved = resolve_active_advisors(
        sources["client_advisor"], sources["staff"]
    ).where(f"outcome = '{FOUND}'")
    served = materialize(
        resolved.selectExpr("client_id", "serving_user_id AS user_id")
        .dropna()
        .distinct(),
        "served",
    )

    active_staff = sources["staff"].where(IS_ACTIVE).select("user_id")
    links = (
        sources["service_rel"].where(IS_TEAM_LINK).join(active_staff, "user_id", "semi")
    )
    unserved = sources["counter_client"].join(served, CLIENT, "anti")
    seniority_order = ["begin_date NULLS LAST", "user_id"]
    team_assignments = materialize(
        lookup_first(unserved, CLIENT, links, ["user_id"], seniority_order), "unserved"
    )

    workloads = active_staff.join(served.groupBy("user_id").count(), "user_id", "left")
    staff_slots = sequential_id(workloads, ["count", "user_id"], "turn").select(
        "turn", "user_id"
    )
    unassigned = sequential_id(
        team_assignments.where("user_id IS NULL").select(CLIENT), CLIENT, "place"
    )
    client_slots = unassigned.selectExpr(
        "client_id", f"(place - 1) % {max(active_staff.count(), 1)} + 1 AS turn"
    )
    round_robin_assignments = client_slots.join(staff_slots, "turn", "left").selectExpr(
        "client_id", "user_id", "'rota' AS basis"
    )
    return round_robin_assignments.union(
        team_assignments.where("user_id IS NOT NULL").selectExpr(
            "client_id", "user_id", "'team'"
        )
    )
