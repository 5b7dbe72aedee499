"""Facet counts of export rows and clients by branch, availability and stock.

Both join sides are pre-aggregated to one row per client and branch, or client and stock. Each client then appears
once per combination, so a plain count gives the exact distinct count, and the fan-out of even the largest client
is bounded by branches times listed stocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.limits import limit_per_key
from broadsheet.plans.factors import (
    accounts_with_known_branch,
    listed_lots,
    eligible_clients,
)
from broadsheet.sources.reader import Sources


def _aggregate_with_client_totals(
    df: DataFrame, column: str, measure: str
) -> DataFrame:
    return df.groupingSets(
        [["client_id", column], ["client_id"]], "client_id", column
    ).agg(F.expr(measure))


def _client_facet_counts(sources: Sources) -> DataFrame:
    """Count each client's ``export_rows`` by branch and stock. A null marks the total across that dimension."""
    clients = eligible_clients(sources)
    branch_counts = _aggregate_with_client_totals(
        accounts_with_known_branch(sources), "branch_no", "count(*) AS accounts"
    )
    stock_counts = _aggregate_with_client_totals(
        listed_lots(sources), "stock_code", "sum(listings) AS holdings"
    )
    return (
        branch_counts.join(clients, "client_id")
        .join(stock_counts, "client_id")
        .selectExpr(
            "branch_no AS client_org_id",
            "is_available",
            "stock_code AS product_code",
            "accounts * advisors * holdings AS export_rows",
        )
    )


def facet_counts(sources: Sources) -> DataFrame:
    """Count ``export_rows`` and distinct ``clients``, grouped by every subset of the three search filters.

    ``facets`` is a bit string from ``000`` to ``111`` marking which of branch, availability and stock are included.
    """
    branch_col = "client_org_id"
    available_col = "is_available"
    stock_col = "product_code"
    by_availability = (
        _client_facet_counts(sources)
        .groupBy(branch_col, available_col, stock_col)
        .agg(F.expr("sum(export_rows) AS export_rows"), F.expr("count(*) AS clients"))
    )
    # Each client has one availability value, so distinct client counts are additive across that dimension.
    facets_expr = f"concat(int({branch_col} IS NOT NULL), 1 - grouping({available_col}), int({stock_col} IS NOT NULL)) AS facets"
    return (
        by_availability.groupingSets(
            [[branch_col, available_col, stock_col], [branch_col, stock_col]],
            branch_col,
            available_col,
            stock_col,
        )
        .agg(
            F.expr(facets_expr),
            F.expr("sum(export_rows) AS export_rows"),
            F.expr("sum(clients) AS clients"),
        )
        .selectExpr(
            "facets", branch_col, available_col, stock_col, "export_rows", "clients"
        )
    )


def top_stocks_by_branch(sources: Sources, top: int) -> DataFrame:
    """Return the ``top`` stocks per branch by distinct ``holders``, with their ``share`` of the branch's clients."""
    client_facets = _client_facet_counts(sources).where("client_org_id IS NOT NULL")
    holder_counts = client_facets.groupBy("client_org_id", "product_code").agg(
        F.expr("count(*) AS holders")
    )
    # Keep one extra row: the subtotal row, which holds the branch's client count, sorts ahead of every stock.
    ranked = limit_per_key(
        holder_counts,
        ["client_org_id"],
        ["holders DESC", "product_code NULLS FIRST"],
        top + 1,
    )
    return ranked.selectExpr(
        "client_org_id",
        "place - 1 AS place",
        "product_code",
        "holders",
        "holders / max(holders) OVER (PARTITION BY client_org_id) AS share",
    ).where("product_code IS NOT NULL")
