"""Test that applying the change feed to stored tables is order-independent and idempotent."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from broadsheet.changes.backfill import backfill
from broadsheet.changes.delta import (
    compute_export_delta,
    build_initial_documents,
    publish_initial_documents,
    upsert_documents,
)
from broadsheet.changes.history import audit_feed, build_position_history
from broadsheet.changes.merge import (
    merge_feed,
    get_open_positions,
    build_opening_state,
    publish_opening_state,
)
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import SCHEMAS
from broadsheet.sources.snapshots import QUARANTINE, SnapshotTable
from tests.datasets import write_edge_case_tables
from tests.support import (
    assert_bucketed_join_without_shuffle,
    to_multiset,
    make_df,
    written_plans,
)


def june_datetime(day, hour=12, minute=0):
    return datetime(2025, 6, day, hour, minute)


def make_holding_feed(spark, rows):
    return make_df(spark, rows, SCHEMAS["holding_feed"].toDDL())


@pytest.fixture
def holding(spark):
    return make_df(
        spark,
        [(1, "A", 10), (1, "A", 10), (1, "B", None), (None, "A", 5)],
        SCHEMAS["holding"].toDDL(),
    )


def test_late_arriving_change_does_not_reopen_closed_position(spark, tmp_path, holding):
    positions = SnapshotTable(spark, str(tmp_path))
    positions.publish(build_opening_state(holding))
    closing_df = make_holding_feed(
        spark, [(5, 1, "A", "3", None, june_datetime(3), june_datetime(3))]
    )
    late_rows = [
        (9, 1, "A", "2", 7, june_datetime(2), june_datetime(5)),
        (6, 2, "A", "2", 0, june_datetime(2), june_datetime(2)),
        (7, 1, "B", "9", 1, june_datetime(2), june_datetime(2)),
    ]
    for feed_df in (closing_df, make_holding_feed(spark, late_rows * 2), closing_df):
        merge_feed(positions, feed_df)
    assert [row.change_id for row in positions.read(QUARANTINE).collect()] == [7]
    with pytest.raises(Exception, match="stopped"):
        merge_feed(
            positions,
            make_holding_feed(spark, late_rows).where("raise_error('stopped') IS NULL"),
        )
    assert to_multiset(get_open_positions(positions.read())) == to_multiset(
        [(1, "B", None, None, None), (2, "A", 0, 6, june_datetime(2))]
    )


def test_history_and_audit_order_by_event_time_then_change_id(spark, holding):
    rows = [
        (2, 1, "A", "3", None, june_datetime(2), june_datetime(3, 4, 12)),
        *[(1, 1, "A", "1", 30, june_datetime(2), june_datetime(3, 4, 11))] * 2,
        (0, 1, "A", "2", 40, june_datetime(4, 4, 12), june_datetime(4, 5)),
        (3, None, "A", "1", 1, june_datetime(9), june_datetime(1)),
    ]
    assert to_multiset(
        build_position_history(holding, make_holding_feed(spark, rows))
    ) == to_multiset(
        [
            (1, "A", 1, 20, None, june_datetime(2)),
            (1, "A", 2, 30, june_datetime(2), june_datetime(2)),
            (1, "A", 3, 40, june_datetime(4, 4, 12), None),
            (1, "B", 1, None, None, None),
        ]
    )
    assert to_multiset(
        audit_feed(holding, make_holding_feed(spark, rows))
    ) == to_multiset(
        [
            (1, 2, False, "already_open"),
            (2, 1, True, "ok"),
            (0, 1, False, "not_open"),
            (3, 1, False, "invalid"),
        ]
    )


def test_partial_backfill_preserves_other_date_partitions(spark, tmp_path, holding):
    totals = SnapshotTable(spark, str(tmp_path))
    stock_a_df = holding.where("stock_code = 'A'")
    backfill(
        totals,
        stock_a_df,
        make_holding_feed(spark, []),
        date(2025, 6, 1),
        date(2025, 6, 4),
    )
    rows = [
        (1, 1, "A", "2", 5, june_datetime(1), june_datetime(1)),
        (2, 1, "A", "3", None, june_datetime(1, 13), june_datetime(2, 4, 12)),
    ]
    version = backfill(
        totals,
        stock_a_df,
        make_holding_feed(spark, rows),
        date(2025, 6, 2),
        date(2025, 6, 3),
    )
    assert {row.run_date.day: row.quantity for row in totals.read().collect()} == {
        1: 20,
        2: 5,
        4: 20,
    }
    assert len(list(Path(version.folder()).glob("run_date=*"))) == 3


def test_upsert_preserves_document_ids_and_is_idempotent(spark, tmp_path):
    changes = [
        (1, 2, "001", "3", None, june_datetime(2), june_datetime(2)),
        (2, 2, "002", "1", 5, june_datetime(2), june_datetime(2)),
        (3, 3, "002", "2", 8, june_datetime(2), june_datetime(2)),
        (4, 1, "001", "3", None, june_datetime(2), june_datetime(2)),
        (5, 1, "001", "1", None, june_datetime(3), june_datetime(3)),
        (6, 10, "001", "2", 1, june_datetime(2), june_datetime(2)),
    ]
    sources = Sources.in_folder(
        spark, write_edge_case_tables(tmp_path / "sources", holding_feed=changes)
    )
    documents = SnapshotTable(spark, f"{tmp_path}/documents")
    load_time = june_datetime(1)
    upsert_time = june_datetime(30)
    documents.publish(build_initial_documents(sources, load_time))
    delta_df = (
        SnapshotTable(spark, f"{tmp_path}/delta")
        .publish(compute_export_delta(sources))
        .read()
    )
    for _ in range(2):
        upsert_documents(documents, delta_df, upsert_time)
        assert to_multiset(
            documents.read().drop("batch_sub_id", "batch_id")
        ) == to_multiset(
            [
                (101, "001", 1, "1", load_time, load_time),
                (101, "002", 2, "1", load_time, load_time),
                (102, "001", 3, "1", load_time, load_time),
                (102, "002", 4, "1", load_time, load_time),
                (201, "001", 5, "3", load_time, upsert_time),
                (301, "002", 6, "2", load_time, upsert_time),
                (201, "002", 7, "1", upsert_time, upsert_time),
                (1001, "001", 8, "1", upsert_time, upsert_time),
            ]
        )


def test_merge_and_upsert_use_one_bucketed_join_without_shuffling_target(
    at_scale, skewed_dir, tmp_path
):
    sources = Sources.in_folder(at_scale, skewed_dir)
    positions, documents, deltas = (
        SnapshotTable(at_scale, f"{tmp_path}/{name}") for name in "abc"
    )
    publish_opening_state(positions, sources["holding"])
    publish_initial_documents(documents, sources, june_datetime(1))
    delta_df = deltas.publish(compute_export_delta(sources)).read()
    jobs = {
        positions: lambda: merge_feed(positions, sources["holding_feed"]),
        documents: lambda: upsert_documents(documents, delta_df, june_datetime(30)),
    }
    for table, run_job in jobs.items():
        results = []
        for _ in range(2):
            base_version = table.current()
            with written_plans() as plans:
                results.append(to_multiset(run_job().read()))
            assert_bucketed_join_without_shuffle(plans, base_version.folder())
        assert results[0] == results[1]
    assert documents.current().notes["last_id"] == documents.read().count()
