"""Compute export deltas and upsert them into a stored export with one document per account and stock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.changes.feed import (
    POSITION_KEY,
    get_latest_changes,
    aggregate_opening_positions,
)
from broadsheet.functions.fragments import time_literal
from broadsheet.operators.columns import (
    DELETE,
    INSERT,
    UPDATE,
    add_audit_columns,
    conform_schema,
    fields_from_schema,
    update_columns,
)
from broadsheet.operators.joins import JoinGrid
from broadsheet.operators.numbering import assign_batches, sequential_id
from broadsheet.operators.skew import find_hot_keys
from broadsheet.plans.factors import accounts_with_known_branch, eligible_clients
from broadsheet.plans.layout import DOCUMENT_ID
from broadsheet.plans.wide import CLIENT
from broadsheet.sources.buckets import Buckets, bucket_count
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import WIDE_TABLES
from broadsheet.sources.scratch import scratch_scope
from broadsheet.sources.snapshots import SnapshotTable, Version

DOCUMENT_KEY = ["fund_account", "product_code"]

# Name of the snapshot part that lists the documents inserted by a version.
_ADDED = "added"


def _filter_listed_stocks(df: DataFrame, sources: Sources) -> DataFrame:
    return df.join(sources["stock"], "stock_code", "semi").withColumnRenamed(
        "stock_code", "product_code"
    )


def _join_exported_accounts(df: DataFrame, sources: Sources) -> DataFrame:
    """Join each eligible client's rows in ``df`` to all of that client's exported accounts."""
    # Avoid a semi join: Spark would push it below an aggregate in `df` and join on the skewed lots.
    eligible_rows = df.join(eligible_clients(sources).select(CLIENT), CLIENT)
    accounts = accounts_with_known_branch(sources).selectExpr(
        "client_id", "fund_account"
    )
    return JoinGrid(
        CLIENT, right_hot=find_hot_keys(sources["client_account"], CLIENT)
    ).join(eligible_rows, accounts)


def compute_export_delta(sources: Sources) -> DataFrame:
    """Return an insert, update or delete for each exported account and stock that the feed changes.

    Only changed positions are compared and joined to accounts, so neither the old nor the new export is
    built. Changes with no net effect produce no row.
    """
    sources.open(*WIDE_TABLES, "holding_feed")
    before = aggregate_opening_positions(sources["holding"]).selectExpr(
        *POSITION_KEY, "true AS was_open", "quantity AS old_quantity"
    )
    after = get_latest_changes(sources["holding_feed"]).selectExpr(
        *POSITION_KEY, "is_open", "quantity AS new_quantity"
    )
    operation = f"""CASE WHEN is_open AND was_open IS NULL THEN '{INSERT}'
                         WHEN was_open AND NOT is_open THEN '{DELETE}'
                         WHEN old_quantity IS DISTINCT FROM new_quantity THEN '{UPDATE}' END"""
    compared = after.join(before, POSITION_KEY, "left").selectExpr(
        "*", f"{operation} AS operate_type"
    )
    delta = _join_exported_accounts(
        _filter_listed_stocks(compared.where("operate_type IS NOT NULL"), sources),
        sources,
    )
    return delta.selectExpr(
        *DOCUMENT_KEY, "client_id", "operate_type", "old_quantity", "new_quantity"
    )


def _build_new_documents(
    keys: DataFrame, id_expr: str, run_time: datetime
) -> DataFrame:
    documents = keys.selectExpr(*DOCUMENT_KEY, f"{id_expr} AS {DOCUMENT_ID}")
    return add_audit_columns(assign_batches(documents, DOCUMENT_ID), run_time)


def build_initial_documents(sources: Sources, run_time: datetime) -> DataFrame:
    """Build one document per exported account and stock, with sequential ids in that order.

    Only accounts are sorted globally. Each holds an array of its client's stock codes, bounded by the number of
    listed stocks, and reserves one id per code.
    """
    sources.open(*WIDE_TABLES)
    by_client = _filter_listed_stocks(sources["holding"], sources).groupBy(CLIENT)
    accounts = _join_exported_accounts(
        by_client.agg(F.expr("sort_array(collect_set(product_code)) AS codes")), sources
    )
    id_ranges = sequential_id(
        accounts.drop("client_id"), ["fund_account"], "last_id", weight="size(codes)"
    )
    keys = id_ranges.selectExpr(
        "fund_account",
        "last_id - size(codes) + 1 AS first_id",
        "posexplode(codes) AS (earlier_codes, product_code)",
    )
    return _build_new_documents(keys, "first_id + earlier_codes", run_time)


def publish_initial_documents(
    export: SnapshotTable, sources: Sources, run_time: datetime
) -> Version:
    """Initialize ``export`` from ``build_initial_documents``, bucketed by the join key of later upserts."""
    buckets = Buckets(DOCUMENT_KEY, bucket_count(sources["holding"]))
    with scratch_scope(export.spark), export.draft() as draft:
        draft.write_in_buckets(
            buckets.arrange(build_initial_documents(sources, run_time)), buckets
        )
        draft.notes["last_id"] = draft.read().count()
    return draft


def upsert_documents(
    export: SnapshotTable, delta: DataFrame, run_time: datetime
) -> Version:
    """Upsert a delta with one row per document into the stored export.

    Existing documents keep their id and creation time and take the delta's operation type. Deletes are
    soft deletes. Inserts with new keys get the next sequential ids. Reapplying a delta adds no rows,
    because its documents already exist.

    The stored documents are read once, by bucket, without a shuffle. Each version records its last id.
    """
    current = export.current()
    buckets, documents = current.in_buckets(DOCUMENT_KEY, unique=True)
    last_id = (
        current.notes.get("last_id")
        or current.read().selectExpr(f"coalesce(max({DOCUMENT_ID}), 0)").first()[0]
    )
    joined = buckets.join(
        documents, delta.selectExpr(*DOCUMENT_KEY, "operate_type AS _operation"), "full"
    )
    updated = update_columns(
        joined.where(f"{DOCUMENT_ID} IS NOT NULL OR _operation = '{INSERT}'"),
        {
            "operate_type": "coalesce(_operation, operate_type)",
            "update_time": f"IF(_operation IS NULL, update_time, {time_literal(run_time.replace(microsecond=0))})",
        },
    )
    with scratch_scope(export.spark), export.draft() as draft:
        draft.write_split(
            updated.drop("_operation"),
            f"{DOCUMENT_ID} IS NULL",
            _ADDED,
            buckets=buckets,
        )
        new_keys = draft.read(_ADDED).selectExpr(*DOCUMENT_KEY)
        inserts = _build_new_documents(
            sequential_id(new_keys, DOCUMENT_KEY, "new_no"),
            f"new_no + {last_id}",
            run_time,
        )
        inserts = conform_schema(
            inserts, fields_from_schema(draft.schema()), fill_missing=True
        )
        draft.write_in_buckets(buckets.arrange(inserts), buckets)
        draft.notes["last_id"] = last_id + new_keys.count()
    return draft
