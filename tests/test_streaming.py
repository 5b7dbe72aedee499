"""Tests that streaming jobs match batch results regardless of arrival order, including after crash recovery."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.changes.feed import IS_VALID
from broadsheet.plain_sql import plain_sql
from broadsheet.plans.layout import DOCUMENT_ID
from broadsheet.sources import files
from broadsheet.sources.increments import UpsertLog, write_increment_once
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import SCHEMAS
from broadsheet.sources.snapshots import QUARANTINE, ROWS, Draft
from broadsheet.streaming.inbox import read_inbox
from broadsheet.streaming.messages import (
    NumberedMessages,
    account_messages,
    forward_changes,
)
from broadsheet.streaming.state import (
    LINKS,
    track_nightly_activity,
    track_positions,
    track_teams,
)
from tests.support import assert_same_as_sql, to_multiset, make_df


class MicroBatchSource:
    """Streaming source that replays a table's rows in random order across three Parquet files."""

    def __init__(self, spark, folder, table, inbox):
        rows = pq.read_table(f"{folder}/{table}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        self._waiting = [rows.take(shuffled_indices[start::3]) for start in range(3)]
        self._inbox = inbox
        inbox.mkdir()
        self.stream = read_inbox(spark, table, str(inbox), files_per_increment=1)

    def arrive(self):
        temp_file = self._inbox / "_arriving"
        pq.write_table(self._waiting.pop(), temp_file)
        temp_file.rename(self._inbox / f"{len(self._waiting)}.parquet")
        return self.stream


@pytest.fixture
def run_with_crash(monkeypatch, tmp_path):
    """Return a helper that runs a job after each new input file and crashes the second run.

    The crash occurs just after the increment is committed if ``after_commit`` is true, otherwise just before.
    """
    original_complete = Draft.complete
    output_path = f"{tmp_path}/out"

    def run(job, source, *tables, after_commit):
        def crash(draft):
            if after_commit:
                original_complete(draft)
            raise OSError("power cut")

        job(source.arrive(), *tables, output_path)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Draft, "complete", crash)
            job(source.arrive(), *tables, output_path)
        return job(source.arrive(), *tables, output_path)

    return run


@pytest.fixture
def feed(spark, skewed_dir, tmp_path):
    return MicroBatchSource(spark, skewed_dir, "holding_feed", tmp_path / "inbox")


def test_position_states(run_with_crash, feed, skewed_dir):
    table = run_with_crash(track_positions, feed, after_commit=True)
    assert_same_as_sql(table.read(), skewed_dir, plain_sql("position_states"))
    assert (
        "RocksDBStateStoreProvider"
        in Path(table.location, "progress", "offsets", "0").read_text()
    )


def test_nightly_activity(at_scale, run_with_crash, feed, skewed_dir):
    table = run_with_crash(track_nightly_activity, feed, after_commit=False)
    assert_same_as_sql(table.read(), skewed_dir, plain_sql("nightly_activity"))


def test_team_lists(spark, run_with_crash, skewed_dir, tmp_path):
    links_source = MicroBatchSource(
        spark, skewed_dir, "service_rel", tmp_path / "inbox"
    )
    table = run_with_crash(
        track_teams,
        links_source,
        Sources.in_folder(spark, skewed_dir)["staff"],
        after_commit=True,
    )
    assert_same_as_sql(table.read(), skewed_dir, plain_sql("service_team"))


def test_account_messages_quarantine_invalid_changes(
    spark, run_with_crash, feed, skewed_dir
):
    log = run_with_crash(
        forward_changes, feed, Sources.in_folder(spark, skewed_dir), after_commit=False
    )
    assert_same_as_sql(log.read(), skewed_dir, plain_sql("account_messages"))
    assert_same_as_sql(log.read(QUARANTINE), skewed_dir, plain_sql("invalid_changes"))


def test_account_messages_with_skewed_keys_on_both_join_sides(at_scale, skewed_dir):
    sources = Sources.in_folder(at_scale, skewed_dir)
    messages_df = account_messages(
        sources["holding_feed"].where(IS_VALID).distinct(), sources
    )
    assert_same_as_sql(messages_df, skewed_dir, plain_sql("account_messages"))


def test_job_with_trigger_interval_runs_until_stopped(
    spark, feed, skewed_dir, tmp_path
):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            track_positions, feed.arrive(), f"{tmp_path}/out", every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            feed.arrive()
            feed.arrive()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_as_sql(future.result().read(), skewed_dir, plain_sql("position_states"))


def test_document_ids_stay_contiguous_after_crash_during_delivery(
    spark, feed, skewed_dir, tmp_path, monkeypatch
):
    messages = NumberedMessages(spark, f"{tmp_path}/out", chunk_size=50, batch_count=3)
    messages.catch_up(feed.arrive())
    original_move = files.move

    def fail_on_second_batch(session, source, target):
        if "batch_id=2" in target:
            raise OSError("power cut")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(files, "move", fail_on_second_batch)
        messages.catch_up(feed.arrive())
    rows_before_recovery = to_multiset(messages.read())
    messages.catch_up(feed.arrive())

    rows = messages.read().collect()
    assert not rows_before_recovery - to_multiset(rows)
    assert sorted(row[DOCUMENT_ID] for row in rows) == list(range(1, len(rows) + 1))
    assert all(row.batch_sub_id == -(-row[DOCUMENT_ID] // 50) for row in rows)
    assert all(row.batch_id == row.batch_sub_id % 3 + 1 for row in rows)
    expected_sql = plain_sql("distinct_messages")
    assert_same_as_sql(
        messages.read().drop(DOCUMENT_ID, "batch_sub_id", "batch_id"),
        skewed_dir,
        expected_sql,
    )


def test_compaction_limits_read_amplification(spark, tmp_path):
    table = UpsertLog(spark, str(tmp_path), {ROWS: ["k"]}, compact_after=2)
    for version in range(5):
        with table.draft(version) as draft:
            table.upsert(
                make_df(
                    spark, [(None, version), (version, version)], "k int, v int"
                ).coalesce(1),
                draft,
            )
    assert to_multiset(table.read()) == to_multiset(
        [(None, 4), *((version, version) for version in range(5))]
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2
    assert len(table.superseded()) == 4
    assert to_multiset(table.read(since=3)) == to_multiset([(None, 4), (3, 3), (4, 4)])


def test_file_listing_does_not_grow_with_increment_count(spark, tmp_path, monkeypatch):
    df = make_df(spark, [(1, 1)], "k int, v int")
    original_find = files.find
    listed_paths = {}
    for increment_count in (10, 3000):
        table = UpsertLog(
            spark, f"{tmp_path}/{increment_count}", {ROWS: ["k"]}, compact_after=1
        )
        with table.draft(increment_count - 1) as draft:
            table.upsert(df, draft)
        for version in range(increment_count - 1):
            Path(
                table.location, "increments", f"{version:010d}", f"v{version:08d}-old"
            ).mkdir(parents=True)
            Path(
                table.location,
                "increments",
                f"{version:010d}",
                f"v{version:08d}-old",
                "_COMPLETE",
            ).touch()
        paths = listed_paths[increment_count] = []
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "find",
                lambda *args: paths.extend(matches := original_find(*args)) or matches,
            )
            write_increment_once(table, table.upsert, df, increment_count)
        assert table.newest().number == increment_count and to_multiset(
            table.read()
        ) == to_multiset(df)
    assert 0 < len(listed_paths[3000]) == len(listed_paths[10])


def test_duplicate_links_share_one_state_row_and_missing_checkpoint_raises(
    spark, tmp_path
):
    staff_df = make_df(spark, [(7, "u7", "Zed", None, "1")], SCHEMAS["staff"].toDDL())
    for row_count in (50_000, 1):
        make_df(
            spark, [(1, 7, "2")] * row_count, SCHEMAS["service_rel"].toDDL()
        ).write.parquet(f"{tmp_path}/inbox/{row_count}")
        table = track_teams(
            read_inbox(spark, "service_rel", f"{tmp_path}/inbox"),
            staff_df,
            f"{tmp_path}/out",
        )
    assert spark.read.format("statestore").load(f"{tmp_path}/out/progress").count() == 1
    assert (
        to_multiset(table.read(LINKS)) == to_multiset([(1, 7, 50_001)])
        and table.read().first().user_id_str == "|" + "7|" * 50_001
    )
    shutil.copytree(
        tmp_path / "out" / "increments", tmp_path / "restored" / "increments"
    )
    with pytest.raises(Exception, match="ahead of its stream"):
        track_teams(
            read_inbox(spark, "service_rel", f"{tmp_path}/inbox"),
            staff_df,
            f"{tmp_path}/restored",
        )
