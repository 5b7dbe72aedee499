"""Entry points for the reports. Each reads a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.reports.facets import facet_counts, top_stocks_by_branch
from broadsheet.reports.service import (
    summarize_advisor_books,
    find_service_gaps,
    visible_positions,
)
from broadsheet.reports.stocks import Baskets, find_co_held_stocks, holder_estimates
from broadsheet.sources.reader import Sources


def staff_visible_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows and clients visible to each staff member as main advisor or team member."""
    return visible_positions(Sources.in_folder(spark, data_dir))


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with holdings and a gap in service coverage, along with the market value affected."""
    return find_service_gaps(Sources.in_folder(spark, data_dir))


def advisor_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each main advisor's exported clients and their market value, without double counting lots."""
    return summarize_advisor_books(Sources.in_folder(spark, data_dir))


def branch_top_stocks(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most widely held stocks for each branch in the export."""
    return top_stocks_by_branch(Sources.in_folder(spark, data_dir), top)


def position_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and clients for every combination of the branch, availability and stock search filters."""
    return facet_counts(Sources.in_folder(spark, data_dir))


def co_held_stocks(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the stocks most often held together with each stock."""
    sources = Sources.in_folder(spark, data_dir).open("holding", "stock")
    return find_co_held_stocks(
        Baskets.gather(sources["holding"], sources["stock"]), top
    )


def approx_stock_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's distinct holder count and its median and 95th percentile lot values."""
    return holder_estimates(Sources.in_folder(spark, data_dir)["holding"])
