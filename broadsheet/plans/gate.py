"""Quality gate that blocks a nightly publish when too many clients are missing, e.g. after an incomplete extract."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.snapshots import SnapshotTable

MAX_LOST_SHARE = Fraction(1, 10)


@dataclass(frozen=True)
class QualityGateReport:
    """The staged row count, client changes relative to the published table, and whether the gate passed."""

    staged_rows: int
    old_clients: int
    lost_clients: int
    gained_clients: int
    accepted: bool


def _evaluate_quality_gate(
    published_df: DataFrame, staged_df: DataFrame, max_lost_share: Fraction
) -> QualityGateReport:
    combined_df = staged_df.selectExpr("client_id", "true AS is_new").union(
        published_df.selectExpr("client_id", "false")
    )
    clients_df = combined_df.groupBy("client_id").agg(
        F.expr("count_if(is_new) AS staged"), F.expr("any(NOT is_new) AS old")
    )
    row_count, old_count, lost_count, gained_count = clients_df.selectExpr(
        "coalesce(sum(staged), 0)",
        "count(client_id) FILTER (WHERE old)",
        "count(client_id) FILTER (WHERE staged = 0)",
        "count(client_id) FILTER (WHERE NOT old)",
    ).first()
    return QualityGateReport(
        row_count,
        old_count,
        lost_count,
        gained_count,
        accepted=lost_count <= max_lost_share * old_count,
    )


def publish_with_quality_gate(
    df: DataFrame,
    staging_table: CatalogTable,
    target: SnapshotTable,
    max_lost_share: Fraction = MAX_LOST_SHARE,
) -> QualityGateReport:
    """Write ``df`` to ``staging_table`` and publish it to ``target`` unless too many existing clients are missing.

    Rejected or interrupted runs are never visible to readers. The staging table is dropped either way, so the
    next run can reuse its name and location. The initial load is always accepted. If a killed run left its
    staging table behind, this raises a ``RunConflictError`` that names the table.
    """
    with staging_table.staged(df) as staged_df:
        published = target.latest()
        report = _evaluate_quality_gate(
            published.read() if published else staged_df.limit(0),
            staged_df,
            max_lost_share,
        )
        if report.accepted:
            target.publish(staged_df)
    return report
