"""Tests that compaction is transparent to readers and the stream, and that other jobs can use ingested tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.errors import NotPublishedError
from broadsheet.privacy.erasure import erase_clients
from broadsheet.sources import files
from broadsheet.sources.extracts import load_extracts
from broadsheet.sources.increments import IncrementLog, UpsertLog, write_increment_once
from broadsheet.sources.reader import scan_table
from broadsheet.sources.schemas import SCHEMAS
from broadsheet.sources.snapshots import QUARANTINE, ROWS, Draft, SnapshotTable
from broadsheet.sources.stored import open_stored_table
from tests.support import to_multiset, make_df


def make_rows(*batch_ids):
    return [
        row
        for batch_id in batch_ids
        for row in [(batch_id, "a"), (batch_id, "a"), (None, str(batch_id))]
    ]


def append(log, *batch_ids):
    for batch_id in batch_ids:
        batch_df = make_df(
            log.spark, make_rows(batch_id), "client_id bigint, code string"
        )
        write_increment_once(
            log,
            lambda df, draft: draft.write_all({ROWS: df, QUARANTINE: df.limit(0)}),
            batch_df,
            batch_id,
        )


def count_input_folders(df):
    return len({path.rsplit("/", 1)[0] for path in df.inputFiles()})


@pytest.fixture
def log(spark, tmp_path):
    return IncrementLog(spark, f"{tmp_path}/increments/7/a log")


@pytest.fixture
def export(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/export")
    table.publish(
        spark.range(4).selectExpr(
            "id AS client_id", "id AS elasticsearch_id", "1L AS batch_id"
        )
    )
    return table


def test_compaction_preserves_all_rows_and_rewrites_each_once(log):
    append(log, 0, 1, 2)
    first_compaction = log.compact()
    append(log, 3, 4)
    assert log.compact().read().count() == 6 and log.compact() is None
    append(log, 5)
    for since in range(7):
        assert to_multiset(log.read(since=since)) == to_multiset(
            make_rows(*range(since, 6))
        )
    assert [count_input_folders(log.read(since=since)) for since in (0, 3, 5)] == [
        3,
        2,
        1,
    ]
    assert (
        len(first_compaction.read().inputFiles()) == 1
        and log.read(QUARANTINE).collect() == []
    )
    assert log.superseded() == [log.increment(batch_id).path for batch_id in range(5)]


def test_stream_resumes_after_retention_deletes_all_increments(spark, log):
    append(log, 0, 1, 2)
    log.compact()
    shutil.rmtree(f"{log.location}/increments")
    assert to_multiset(scan_table(spark, log.location)) == to_multiset(
        make_rows(0, 1, 2)
    )
    for stale_batch_id in (0, 1):
        with pytest.raises(RuntimeError, match="ahead of its stream"):
            append(log, stale_batch_id)
    append(log, 2, 3)
    assert (
        to_multiset(log.read()) == to_multiset(make_rows(0, 1, 2, 3))
        and log.superseded() == []
    )


def test_interrupted_compaction_and_concurrent_append_preserve_rows(log, monkeypatch):
    def raise_interrupt(draft):
        raise KeyboardInterrupt

    append(log, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "complete", raise_interrupt)
        log.compact()
    assert (
        to_multiset(log.read()) == to_multiset(make_rows(0, 1))
        and log.superseded() == []
    )
    log.rewrite(lambda df: append(log, 2) or df)
    assert (
        to_multiset(log.read()) == to_multiset(make_rows(0, 1, 2))
        and len(log.superseded()) == 3
    )


def test_compaction_rejects_increments_pending_delivery(spark, log):
    with log.draft(0) as draft:
        draft.write(
            spark.range(4).selectExpr("id", "id % 2 AS batch_id"),
            partition_by=["batch_id"],
        )
    with pytest.raises(ValueError, match="delivery"):
        log.compact()


def test_erasure_applies_to_ingested_and_quarantined_rows(
    at_scale, log, export, tmp_path
):
    def ingest_extract(filename, *records):
        Path(landing_dir, filename).write_text(
            "\n".join(["client_id,valid_client", *records, ""])
        )
        load_extracts(landing_dir, SCHEMAS["client_status"], log)

    landing_dir = f"{tmp_path}/inbox"
    Path(landing_dir).mkdir()
    # The malformed records are synthetic test data.
    ingest_extract("monday.csv", "1,1", "2,0", "2,0,surplus", "x3,1")
    log.compact()
    ingest_extract("tuesday.csv", "2,1", "3,1", ",0")
    report, _ = erase_clients({"client_status": log}, export, [2, None])
    assert (report.erased_rows, report.erased_clients, report.left_behind) == (2, 1, [])
    ids_per_file = [
        pq.read_table(path)["client_id"].to_pylist()
        for path in Path(log.location).rglob("*.parquet")
    ]
    assert {client_id for client_ids in ids_per_file for client_id in client_ids} == {
        1,
        3,
        None,
        "x3",
    }

    ingest_extract("wednesday.csv", "4,1")
    assert to_multiset(log.read()) == to_multiset(
        [(1, "1"), (3, "1"), (None, "0"), (4, "1")]
    )
    assert to_multiset(log.read(since=1)) == to_multiset(
        [(3, "1"), (None, "0"), (4, "1")]
    )


def test_erasure_always_reports_but_never_deletes_increments_from_earlier_process(
    log, export, monkeypatch
):
    append(log, 0, 1)
    folders = [log.increment(batch_id).path for batch_id in (0, 1)]
    monkeypatch.setattr(files, "_own_folders", set())
    for erased_rows in (2, 0):
        report, _ = erase_clients({"lots": log}, export, [1])
        assert (report.erased_rows, report.left_behind) == (erased_rows, folders)
    assert all(Path(folder).exists() for folder in folders) and to_multiset(
        log.read()
    ) == to_multiset([*make_rows(0), (None, "1")])


def test_scan_table_returns_current_rows_of_stored_tables(spark, export, tmp_path):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/replaced")
    upsert_log = UpsertLog(spark, f"{tmp_path}/upserted", {ROWS: ["client_id"]})
    for batch_id, code in enumerate(["old", "new"]):
        batch_df = make_df(spark, [(1, code)], "client_id bigint, code string")
        snapshot_table.publish(batch_df, ["code"])
        write_increment_once(upsert_log, upsert_log.upsert, batch_df, batch_id)
    for table in (snapshot_table, upsert_log):
        assert scan_table(spark, table.location).collect() == [(1, "new")]
    with pytest.raises(ValueError, match="bring the clients back"):
        erase_clients(
            {"positions": open_stored_table(spark, upsert_log.location)}, export, [1]
        )
    with pytest.raises(NotPublishedError):
        open_stored_table(spark, snapshot_table.current().folder())


def test_aborted_attempts_are_superseded_by_same_version_number_regardless_of_suffix(
    export,
):
    *aborted, in_progress = (
        f"{export.location}/v0000000{suffix}"
        for suffix in ("1-" + "0" * 16, "1-" + "f" * 16, "2-0")
    )
    for folder in (*aborted, in_progress):
        Path(folder).mkdir()
    assert export.superseded() == aborted
