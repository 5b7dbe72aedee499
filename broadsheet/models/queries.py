"""Entry points that run the ML jobs on a directory of source tables. Each saves its model and logs any metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from broadsheet.models.recommendations import train_recommender
from broadsheet.models.segments import train_segmentation_model
from broadsheet.models.validity import train_validity_model
from broadsheet.period import PERIOD_START_DATE
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable

_log = logging.getLogger(__name__)


def valid_client_scores(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_START_DATE
) -> DataFrame:
    """Return each client's probability of being valid, to impute missing statuses and flag suspect ones."""
    model_version = train_validity_model(
        Sources.in_folder(spark, data_dir),
        SnapshotTable.scratch(spark, "validity"),
        as_of,
    )
    _log.info("validity scores on held-out labels: %s", model_version.notes["quality"])
    return model_version.read()


def client_segments(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """Segment clients by portfolio size and diversity, for use as an export tag."""
    return train_segmentation_model(
        Sources.in_folder(spark, data_dir),
        SnapshotTable.scratch(spark, "segments"),
        segments,
    ).read()


def stock_recommendations(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Recommend stocks that each client doesn't hold but similar clients do."""
    model_version = train_recommender(
        Sources.in_folder(spark, data_dir),
        SnapshotTable.scratch(spark, "suggested"),
        top,
    )
    _log.info(
        "%(hits)d suggestions were later opened, against %(baseline_hits)d by popularity",
        model_version.notes,
    )
    return model_version.read()
