"""Pre-build data quality queries that run on a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.sketches import frequent_values, range_bounds
from broadsheet.plans.factors import export_fanout_factors
from broadsheet.plans.layout import SLOT_WIDTH
from broadsheet.quality.audits import audit_keys, audit_foreign_keys, audit_widths
from broadsheet.quality.losses import find_dropped_clients, find_repairable_codes
from broadsheet.sources.reader import Sources

# The export's join keys that are prone to skew, as (table, column).
_SKEW_PRONE_KEYS = (
    ("holding", "client_id"),
    ("holding", "stock_code"),
    ("client_account", "branch_no"),
    ("client_advisor", "main_servuserid"),
)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, duplicate keys and duplicate rows in each source table."""
    return audit_keys(Sources.in_folder(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows whose client, branch, staff member or stock doesn't exist."""
    return audit_foreign_keys(Sources.in_folder(spark, data_dir))


def text_width_profile(
    spark: SparkSession, data_dir: str, width: int = SLOT_WIDTH
) -> DataFrame:
    """Profile source text lengths in characters and bytes to help choose column widths."""
    return audit_widths(Sources.in_folder(spark, data_dir), width)


def dropped_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered clients missing from the export, with the reason each was dropped."""
    return find_dropped_clients(Sources.in_folder(spark, data_dir))


def stock_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlisted stock codes that exclude lots from the export, with their likely corrections."""
    return find_repairable_codes(Sources.in_folder(spark, data_dir))


def fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's exact export row count and share of the total without building the export."""
    factors = export_fanout_factors(Sources.in_folder(spark, data_dir))
    share = F.col("export_rows") / factors.selectExpr("sum(export_rows)").scalar()
    return factors.select(
        "client_id",
        "accounts",
        "advisors",
        "holdings",
        "export_rows",
        share.alias("share"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which values account for at least ``share`` of the rows in each skew-prone join column."""
    sources = Sources.in_folder(spark, data_dir).open(*dict(_SKEW_PRONE_KEYS))
    hot_keys = (
        frequent_values(sources[table], column, share).selectExpr(
            f"'{table}.{column}' AS column_name",
            "CAST(value AS STRING) AS key_value",
            "estimated_rows",
        )
        for table, column in _SKEW_PRONE_KEYS
    )
    return reduce(DataFrame.union, hot_keys)


def approx_range_bounds(
    spark: SparkSession, data_dir: str, num_ranges: int = 64
) -> DataFrame:
    """Return client id bounds that split the holdings into ``num_ranges`` near-equal ranges for parallel extraction."""
    return range_bounds(
        Sources.in_folder(spark, data_dir)["holding"], "client_id", num_ranges
    )
