"""Individual export steps as standalone queries over a directory of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.numbers import BATCH_COUNT
from broadsheet.operators import columns, joins, limits, lists, lookups, numbering
from broadsheet.operators.ordered import nulls_last
from broadsheet.period import PERIOD_END_RUN_TIME
from broadsheet.plans.teams import IS_ACTIVE, IS_TEAM_LINK
from broadsheet.sources.reader import Sources


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename account columns for the export; ``branch_no`` populates two output columns."""
    return Sources.in_folder(spark, data_dir)["client_account"].selectExpr(
        "client_id",
        "fund_account",
        "branch_no AS client_org_id",
        "open_date",
        "branch_no AS main_serv_org_id",
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter service relationships to team links, excluding null or padded types."""
    return Sources.in_folder(spark, data_dir)["service_rel"].where(IS_TEAM_LINK)


def extend_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append client contact details to all account columns, dropping accounts with no matching client."""
    sources = Sources.in_folder(spark, data_dir).open("client_account", "client_info")
    contact_columns = {
        "client_name": "client_name",
        "client_telephone": "phonecode",
        "client_email": "email",
    }
    return joins.enrich(
        sources["client_account"],
        sources["client_info"],
        {"client_id": "client_id"},
        contact_columns,
    )


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich main advisor assignments with the advisor's login, name and phone, dropping unmatched rows."""
    sources = Sources.in_folder(spark, data_dir).open("client_advisor", "staff")
    advisor_columns = {
        "main_serv_hrid": "login_id",
        "main_serv_name": "user_name",
        "main_serv_telephone": "phonecode",
    }
    return joins.enrich(
        sources["client_advisor"],
        sources["staff"],
        {"main_servuserid": "user_id"},
        advisor_columns,
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot's stock code to every account of the same client."""
    sources = Sources.in_folder(spark, data_dir).open("client_account", "holding")
    accounts_df = sources["client_account"].selectExpr("client_id", "fund_account")
    lots_df = sources["holding"].selectExpr("client_id", "stock_code AS product_code")
    return joins.fanout_join(accounts_df, lots_df, ["client_id"])


def join_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team links of active staff, with their logins and names."""
    sources = Sources.in_folder(spark, data_dir).open("service_rel", "staff")
    team_links_df = (
        sources["service_rel"].where(IS_TEAM_LINK).selectExpr("client_id", "user_id")
    )
    staff_columns = {"login_id": "login_id", "user_name": "user_name"}
    return joins.enrich(
        team_links_df,
        sources["staff"].where(IS_ACTIVE),
        {"user_id": "user_id"},
        staff_columns,
    )


def lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lot with the number, branch and opening date of its client's oldest account."""
    sources = Sources.in_folder(spark, data_dir).open("holding", "client_account")
    return lookups.lookup_first(
        sources["holding"].selectExpr("client_id", "stock_code"),
        ["client_id"],
        sources["client_account"],
        columns=["fund_account", "branch_no", "open_date"],
        order_by=["open_date NULLS LAST", "fund_account"],
    )


def limit_per_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each client's top ``n`` lots by market value."""
    order_by = [
        "market_value DESC NULLS LAST",
        "stock_code NULLS LAST",
        "booked_at NULLS LAST",
        "quantity NULLS LAST",
    ]
    top_lots_df = limits.limit_per_key(
        Sources.in_folder(spark, data_dir)["holding"], ["client_id"], order_by, n
    )
    return top_lots_df.selectExpr(
        "client_id", "place", "stock_code", "quantity", "market_value", "booked_at"
    )


def list_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the names of the stocks each client holds, ordered by stock code."""
    sources = Sources.in_folder(spark, data_dir).open("holding", "stock")
    client_stocks_df = (
        sources["holding"]
        .select("client_id", "stock_code")
        .distinct()
        .join(sources["stock"], "stock_code")
    )
    return lists.list_agg(
        client_stocks_df, ["client_id"], "stock_name", ["stock_code"], "stock_name_str"
    )


def delimited_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the branch IDs and names of each client's accounts into two identically ordered lists."""
    sources = Sources.in_folder(spark, data_dir).open("client_account", "org_unit")
    branches_df = (
        sources["client_account"]
        .selectExpr("client_id", "branch_no AS organization_id")
        .distinct()
    )
    list_columns = {
        "org_id_str": "organization_id",
        "org_name_str": "organization_name",
    }
    branch_details_df = branches_df.join(sources["org_unit"], "organization_id")
    return lists.delimited_lists(
        branch_details_df, ["client_id"], list_columns, ["organization_id"]
    )


def list_agg_paged(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each client's stock codes in booking order into delimited lists of ``page_size`` entries."""
    holding_df = Sources.in_folder(spark, data_dir)["holding"]
    return lists.paged_lists(
        holding_df,
        ["client_id"],
        "stock_code",
        nulls_last("booked_at"),
        "code_str",
        page_size,
    )


def sequential_id(
    spark: SparkSession,
    data_dir: str,
    chunk_size: int = 1000,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Assign gapless IDs, chunks and batches to all lots, ordered by client, stock and booking time."""
    holding_df = Sources.in_folder(spark, data_dir)["holding"]
    numbered_df = numbering.sequential_id(
        holding_df, ["client_id", "stock_code", "booked_at", "quantity", "market_value"]
    )
    batched_df = numbering.assign_batches(
        numbered_df, "row_id", chunk_size, batch_count
    )
    return batched_df.selectExpr(
        "row_id", *holding_df.columns, "batch_sub_id", "batch_id"
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    chunk_size: int = 1000,
    batch_count: int = BATCH_COUNT,
) -> DataFrame:
    """Assign accounts to loader batches in ranges of ``chunk_size`` account numbers."""
    accounts_df = Sources.in_folder(spark, data_dir)["client_account"].selectExpr(
        "fund_account", "client_id"
    )
    return numbering.assign_batches(
        accounts_df, "fund_account", chunk_size, batch_count
    )


def batches_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ID range, chunk and batch to each client's lots so that no client is split across loaders."""
    return numbering.assign_batches_by_group(
        Sources.in_folder(spark, data_dir)["holding"], ["client_id"]
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END_RUN_TIME
) -> DataFrame:
    """Add audit columns that mark the accounts as inserted at ``run_time``."""
    return columns.add_audit_columns(
        Sources.in_folder(spark, data_dir)["client_account"], run_time
    )
