"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import pytest

from broadsheet.operators.sizing import SMALL_INPUT_SETTING
from broadsheet.session import build_session, session_settings
from tests.datasets import write_skewed_tables
from tests.support import data_dir

# Tuned for many tiny jobs, whose runtime is dominated by code compilation and file creation.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.maxMetadataStringLength": "500",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[4]", {**TEST_SPARK_SETTINGS, "spark.sql.warehouse.dir": warehouse_dir}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    """Force large-table query plans (auto-broadcast off, hot key detection on) and use an edge-case time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
        SMALL_INPUT_SETTING: "0",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    return write_skewed_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("skewed"))
