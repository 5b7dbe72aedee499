"""Group clients into households and find clients with similar portfolios."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.contacts import normalize_email, normalize_phone
from broadsheet.operators.graphs import connected_components
from broadsheet.operators.joins import skew_join
from broadsheet.operators.set_similarity import similar_sets
from broadsheet.sources.scratch import materialize


def contact_keys(client_info: DataFrame) -> DataFrame:
    """Return each client's valid phone number and email, normalized and unpivoted to ``kind`` and ``contact``."""
    contacts = client_info.select(
        "client_id",
        normalize_phone("phonecode").alias("phone"),
        normalize_email("email").alias("email"),
    )
    unpivoted = contacts.selectExpr(
        "client_id", "stack(2, 'phone', phone, 'email', email) AS (kind, contact)"
    )
    return unpivoted.where("contact IS NOT NULL")


def _with_min_client_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is shared by multiple clients, adding the minimum client id as ``first_client``.

    ``df`` should be materialized. Linking each client to the minimum gives the same components as linking all pairs.
    """
    groups = df.groupBy(*keys).agg(
        F.expr("min(client_id) AS first_client"),
        F.expr("max(client_id) AS last_client"),
    )
    return skew_join(
        df, groups.where("first_client < last_client").drop("last_client"), keys
    )


def find_connected_groups(
    links: DataFrame, group_id_col: str, size_col: str
) -> DataFrame:
    """Return each linked client with the minimum id and the size of their connected component."""
    edges = links.where("client_id != first_client").selectExpr(
        "client_id AS src", "first_client AS dst"
    )
    members = connected_components(edges).toDF("client_id", group_id_col)
    return skew_join(
        members,
        members.groupBy(group_id_col).agg(F.expr(f"count(*) AS {size_col}")),
        [group_id_col],
    )


def households(client_info: DataFrame) -> DataFrame:
    """Assign every client a ``household_id`` and ``members`` count, linking clients by shared phones or emails."""
    links = _with_min_client_per_key(
        materialize(contact_keys(client_info), "contacts"), ["kind", "contact"]
    )
    return client_info.join(
        find_connected_groups(links, "household_id", "members"), "client_id", "left"
    ).selectExpr(
        "client_id",
        "coalesce(household_id, client_id) AS household_id",
        "coalesce(members, 1) AS members",
    )


def aggregate_group_positions(
    holding: DataFrame, groups: DataFrame, group_id_col: str
) -> DataFrame:
    """Aggregate holdings per group (household or person) and stock into a ``holders`` count and totals.

    ``groups`` must have one row per grouped ``client_id``.
    """
    lots = skew_join(
        holding.where("stock_code IS NOT NULL"),
        groups.select("client_id", group_id_col),
        ["client_id"],
    )
    return lots.groupBy(group_id_col, "stock_code").agg(
        F.expr("count(DISTINCT client_id) AS holders"),
        F.expr("count(*) AS lots"),
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(market_value) AS market_value"),
    )


def find_similar_portfolios(
    holding: DataFrame, min_codes: int, threshold: Fraction
) -> DataFrame:
    """Return pairs of clients with at least ``min_codes`` stock codes each whose set similarity meets ``threshold``."""
    valid_holdings = holding.where("client_id IS NOT NULL AND stock_code IS NOT NULL")
    portfolios = valid_holdings.groupBy(F.expr("client_id AS owner")).agg(
        F.expr("collect_set(stock_code) AS items")
    )
    return similar_sets(portfolios, min_codes, threshold).toDF(
        "client_a", "client_b", "shared_codes", "similarity"
    )
