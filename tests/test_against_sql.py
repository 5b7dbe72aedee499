"""Test that every query expressible in plain SQL matches its reference SQL exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from broadsheet.cli import discover_queries
from broadsheet.plain_sql import plain_sql
from broadsheet.sources.scratch import materialize
from tests.datasets import write_boundary_tables, write_tables
from tests.support import assert_same_as_sql, data_dir, run_with_plan_checks

QUERIES = discover_queries()

# These queries have unspecified ID assignment, are approximate, or train a model. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_hot_keys",
    "approx_range_bounds",
    "approx_stock_holders",
    "client_position",
    "client_position_filled",
    "client_sample",
    "client_segments",
    "duplicate_client_matching",
    "random_token",
    "search_documents",
    "similar_portfolios",
    "stock_recommendations",
    "valid_client_scores",
}
STATEMENT_NAMES = {
    "cluster_by_key": "account_holdings",
    "create_table_as": "registered_accounts",
    "drop_stage": "named_accounts",
    "export_batches": "export_chunks",
    "publish_snapshot": "registered_accounts",
    "scan_table": "all_accounts",
    "staged_build_restart": "stage_counts",
}
# These queries are sensitive to string ordering, numeric signs, or timestamps near the nightly cutoff.
BOUNDARY_SENSITIVE_QUERIES = (
    "assign_batches",
    "client_households",
    "day_offset",
    "feed_audit",
    "fill_extension_slots",
    "fill_quota_slots",
    "holding_history",
    "limit_per_key",
    "list_agg_paged",
    "nightly_backfill",
    "position_delta",
    "position_facets",
    "sequential_id",
    "split_team_lists",
    "staff_visible_positions",
)


def assert_query_matches_sql(spark, name, source_dir):
    result_df = run_with_plan_checks(lambda: QUERIES[name](spark, source_dir))
    assert_same_as_sql(
        result_df, source_dir, plain_sql(STATEMENT_NAMES.get(name, name))
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_matches_sql_on_skewed_and_dirty_tables_with_large_scale_plans(
    at_scale, skewed_dir, name
):
    assert_query_matches_sql(at_scale, name, skewed_dir)


@pytest.mark.parametrize("name", BOUNDARY_SENSITIVE_QUERIES)
def test_matches_sql_on_boundary_values(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_boundary_tables(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "position_wide",
        "source_key_audit",
        "export_batches",
        "position_facets",
        "merge_holding_feed",
        "position_upsert",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_tables(tmp_path))


@pytest.mark.parametrize(
    "name", ["position_wide", "service_team", "conform_schema", "advisor_succession"]
)
def test_matches_sql_on_generated_tables(spark, name):
    assert_query_matches_sql(spark, name, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.select(F.udf(lambda n: n, "bigint")("id")),
        lambda df: df.crossJoin(df.toDF("b")),
    ],
)
def test_plan_checks_detect_slow_operators_in_materialized_results(spark, spoil):
    with pytest.raises(AssertionError):
        run_with_plan_checks(lambda: materialize(spoil(spark.range(3)), "spoilt"))
