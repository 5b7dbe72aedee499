"""Build one nested record per client, as an alternative to the Cartesian product of accounts and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.plans.teams import team_links
from broadsheet.sources.reader import Sources


def _collect_sorted_list(df: DataFrame, element_expr: str, alias: str) -> DataFrame:
    return df.groupBy("client_id").agg(
        F.expr(f"sort_array(collect_list({element_expr})) AS {alias}")
    )


def nested_clients(sources: Sources) -> DataFrame:
    """Return every registered client with sorted ``accounts``, ``positions`` and ``team`` arrays.

    Lots are aggregated and links deduplicated before collection, so ``positions`` is bounded by the number
    of stock codes, regardless of how many lots a client has. Arrays with no elements are empty, not null.
    """
    sources.open(
        "counter_client",
        "client_info",
        "client_account",
        "holding",
        "service_rel",
        "staff",
    )
    positions_df = (
        sources["holding"]
        .where("stock_code IS NOT NULL")
        .groupBy("client_id", "stock_code")
        .agg(F.expr("count(*) AS lots"), F.expr("sum(quantity) AS quantity"))
    )
    team_df = (
        team_links(sources["service_rel"], sources["staff"])
        .select("client_id", "user_id")
        .distinct()
    )
    array_specs = {
        "accounts": (sources["client_account"], "struct(fund_account, branch_no)"),
        "positions": (positions_df, "struct(stock_code, lots, quantity)"),
        "team": (team_df, "user_id"),
    }
    clients_df = sources["counter_client"].join(
        sources["client_info"], "client_id", "left"
    )
    for name, (df, element_expr) in array_specs.items():
        clients_df = clients_df.join(
            _collect_sorted_list(df, element_expr, name), "client_id", "left"
        )
    return clients_df.selectExpr(
        "client_id",
        "client_name",
        *(f"coalesce({name}, array()) AS {name}" for name in array_specs),
    )
