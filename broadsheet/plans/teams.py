"""Aggregate each client's service team into three delimited lists of staff ids, logins and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import WIDTH_FUNCTIONS, WidthUnit
from broadsheet.operators.lists import delimited_lists, split_list
from broadsheet.plans.layout import TEAM_LIST_WIDTH, TEAM_LISTS
from broadsheet.plans.wide import CLIENT

# Source system codes for a service team relationship and an active employee.
IS_TEAM_LINK = "user_relatype = '2'"
IS_ACTIVE = "rec_status = '1'"

TEAM_ORDER = ["user_id"]


def team_members(staff_df: DataFrame) -> DataFrame:
    """Return the id, login and name of each active staff member."""
    return staff_df.where(IS_ACTIVE).selectExpr(*TEAM_LISTS.values())


def team_links(service_rel_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return client links to active team members, including duplicates, with each member's login and name."""
    return (
        service_rel_df.where(IS_TEAM_LINK)
        .selectExpr("client_id", "user_id")
        .join(team_members(staff_df), "user_id")
    )


def team_lists(links_df: DataFrame) -> DataFrame:
    """Return one row per client with the three lists, with no width limit, in ascending numeric ``user_id`` order.

    Duplicate links produce duplicate entries but are collected only once. Each list skips missing values
    independently, so their lengths may differ.
    """
    return counted_team_lists(
        links_df.groupBy(*links_df.columns).agg(F.expr("count(*) AS repeats"))
    )


def counted_team_lists(link_counts_df: DataFrame) -> DataFrame:
    """Build ``team_lists`` from deduplicated links with their occurrence counts in ``repeats``."""
    return delimited_lists(link_counts_df, CLIENT, TEAM_LISTS, TEAM_ORDER, "repeats")


def validated_team_lists(
    links_df: DataFrame, width_unit: WidthUnit = "chars"
) -> DataFrame:
    """Build ``team_lists`` within the export's width limit. Clients over the limit get ``bad_column`` and null lists.

    Widths are summed over all links first, to avoid collecting the millions of links of a pooled client.
    """

    def exceeds_width(column: str) -> str:
        return f"1 + sum({WIDTH_FUNCTIONS[width_unit]}(nullif(CAST({column} AS STRING), '')) + 1) > {TEAM_LIST_WIDTH}"

    links_df = links_df.where("client_id IS NOT NULL")
    when_clauses = " ".join(
        f"WHEN {exceeds_width(column)} THEN '{name}'"
        for name, column in TEAM_LISTS.items()
    )
    oversized_df = (
        links_df.groupBy(CLIENT)
        .agg(F.expr(f"CASE {when_clauses} END AS bad_column"))
        .where("bad_column IS NOT NULL")
    )
    valid_df = delimited_lists(
        links_df.join(oversized_df, CLIENT, "anti"), CLIENT, TEAM_LISTS, TEAM_ORDER
    )
    return oversized_df.unionByName(valid_df, allowMissingColumns=True)


def require_fitting_lists(rows: DataFrame) -> DataFrame:
    """Add a check that fails the job on any row with a ``bad_column`` set by ``validated_team_lists``."""
    error_expr = f"raise_error(concat(bad_column, ' of client ', client_id, ' is wider than {TEAM_LIST_WIDTH}'))"
    checked_columns = {
        name: F.expr(f"IF(bad_column IS NULL, {name}, {error_expr})")
        for name in TEAM_LISTS
    }
    return rows.withColumns(checked_columns).drop("bad_column")


def explode_team_lists(teams_df: DataFrame) -> DataFrame:
    """Explode stored team lists into one row per element: ``list_name``, 1-based ``place`` and ``entry``.

    A client is ``aligned`` if all three lists have the same number of elements. A missing value or a delimiter
    inside a name breaks alignment, so elements at the same position no longer refer to the same person.
    """
    arrays_df = teams_df.withColumns({name: split_list(name) for name in TEAM_LISTS})
    size_args = ", ".join(f"size({name})" for name in TEAM_LISTS)
    stack_args = ", ".join(f"'{name}', {name}" for name in TEAM_LISTS)
    return (
        arrays_df.selectExpr(
            "client_id",
            f"least({size_args}) = greatest({size_args}) AS aligned",
            f"stack({len(TEAM_LISTS)}, {stack_args}) AS (list_name, pieces)",
        )
        .selectExpr(
            "client_id", "list_name", "posexplode(pieces) AS (index, entry)", "aligned"
        )
        .selectExpr("client_id", "list_name", "index + 1 AS place", "entry", "aligned")
    )
