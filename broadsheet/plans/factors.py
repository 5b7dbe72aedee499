"""Per-client fan-out factors of the export.

A client's wide rows are the Cartesian product of their accounts, advisors and holdings. Most export
statistics can be derived from those three counts, each pre-aggregated before the shuffle, without
materializing the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_join
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import WIDE_TABLES


def accounts_with_known_branch(sources: Sources) -> DataFrame:
    """Return the ``client_account`` rows whose branch exists in ``org_unit``."""
    branches_df = sources["org_unit"].selectExpr("organization_id AS branch_no")
    return sources["client_account"].join(branches_df, "branch_no", "semi")


def known_advisors(sources: Sources) -> DataFrame:
    """Return ``client_id`` and ``user_id`` for the ``client_advisor`` rows whose advisor exists in ``staff``."""
    advisors_df = sources["client_advisor"].selectExpr(
        "client_id", "main_servuserid AS user_id"
    )
    return advisors_df.join(sources["staff"], "user_id", "semi")


def listed_lots(sources: Sources) -> DataFrame:
    """Return each ``holding`` row whose code exists in ``stock`` once, with the match count in ``listings``."""
    listings_df = (
        sources["stock"].groupBy("stock_code").agg(F.expr("count(*) AS listings"))
    )
    return skew_join(sources["holding"], listings_df, ["stock_code"])


def eligible_clients(sources: Sources) -> DataFrame:
    """Return ``is_available`` and ``advisors`` for registered clients with contact details, a status and an advisor."""
    sources.open(*WIDE_TABLES)
    return (
        sources["client_status"]
        .selectExpr("client_id", "valid_client AS is_available")
        .join(sources["counter_client"], "client_id", "semi")
        .join(sources["client_info"], "client_id", "semi")
        .join(
            known_advisors(sources)
            .groupBy("client_id")
            .agg(F.expr("count(*) AS advisors")),
            "client_id",
        )
    )


def exportable_clients(sources: Sources) -> DataFrame:
    """Return eligible clients that also have ``accounts``. They are exported if they hold a listed stock."""
    eligible_df = eligible_clients(sources)
    return eligible_df.join(
        accounts_with_known_branch(sources)
        .groupBy("client_id")
        .agg(F.expr("count(*) AS accounts")),
        "client_id",
    )


def export_fanout_factors(sources: Sources) -> DataFrame:
    """Return one row per exported client, with ``export_rows`` equal to ``accounts * advisors * holdings``."""
    clients_df = exportable_clients(sources)
    holdings_df = (
        listed_lots(sources)
        .groupBy("client_id")
        .agg(F.expr("sum(listings) AS holdings"))
    )
    return clients_df.join(holdings_df, "client_id").selectExpr(
        "*", "accounts * advisors * holdings AS export_rows"
    )
