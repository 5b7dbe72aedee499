"""Example query that builds the pseudonymized export from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.privacy.pseudonyms import publish_pseudonymous
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable

# This secret is public and provides no protection. The ``pseudonymize`` command takes a real one.
TRIAL_SECRET = "trial"


def pseudonymous_export(
    spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET
) -> DataFrame:
    """Return the wide rows with names and contacts dropped, ids pseudonymized and rare branch-year pairs suppressed."""
    target = SnapshotTable.scratch(spark, "pseudonymous_export")
    return publish_pseudonymous(
        Sources.in_folder(spark, data_dir), target, secret
    ).read()
