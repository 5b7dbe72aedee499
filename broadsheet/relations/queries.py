"""Entry points for the org unit, staff and client relationship jobs. Each reads a directory of source tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from broadsheet.relations.clients import (
    aggregate_group_positions,
    households,
    find_similar_portfolios,
)
from broadsheet.relations.organization import (
    propose_advisors,
    resolve_active_advisors,
    subtree_totals,
)
from broadsheet.relations.persons import find_duplicate_registrations
from broadsheet.sources.reader import Sources


def org_subtree_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accounts, distinct clients and holdings through the branch hierarchy."""
    sources = Sources.in_folder(spark, data_dir).open(
        "org_unit", "client_account", "holding"
    )
    return subtree_totals(
        sources["org_unit"], sources["client_account"], sources["holding"]
    )


def advisor_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client's active advisor by following the successor chain of advisors who have left."""
    sources = Sources.in_folder(spark, data_dir).open("client_advisor", "staff")
    return resolve_active_advisors(sources["client_advisor"], sources["staff"])


def advisor_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an advisor for every registered client without an active one."""
    return propose_advisors(Sources.in_folder(spark, data_dir))


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into households, linked transitively by shared phone numbers and email addresses."""
    return households(Sources.in_folder(spark, data_dir)["client_info"])


def household_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by stock for each household with more than one client."""
    sources = Sources.in_folder(spark, data_dir).open("client_info", "holding")
    multi_client_households = households(sources["client_info"]).where("members > 1")
    return aggregate_group_positions(
        sources["holding"], multi_client_households, "household_id"
    )


def duplicate_client_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people registered as multiple clients, so that their positions can be consolidated."""
    sources = Sources.in_folder(spark, data_dir).open("client_info", "client_account")
    return find_duplicate_registrations(
        sources["client_info"], sources["client_account"]
    )


def similar_portfolios(
    spark: SparkSession, data_dir: str, min_codes: int = 8, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of clients who hold nearly the same stocks, such as copied portfolios."""
    return find_similar_portfolios(
        Sources.in_folder(spark, data_dir)["holding"],
        min_codes,
        Fraction(str(threshold)),
    )
