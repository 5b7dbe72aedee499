"""Tests that erasure removes all of a client's data and nothing else, and that pseudonymization leaks no data."""

from __future__ import annotations

import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from broadsheet.errors import SchemaError
from broadsheet.plans.export import ExportOptions, publish_export
from broadsheet.plans.updates import CONTACTS, refresh_contacts, update_team_lists
from broadsheet.privacy import erasure
from broadsheet.privacy.erasure import DELETIONS, read_delete_messages, erase_clients
from broadsheet.privacy.pseudonyms import publish_pseudonymous
from broadsheet.sources import files
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import Draft, SnapshotTable
from tests.datasets import OPENED_AT, write_edge_case_tables
from tests.support import (
    assert_bucketed_join_without_shuffle,
    to_multiset,
    make_df,
    written_plans,
)

RUN_TIME = datetime(2025, 7, 1, 4, 12)
LOTS = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (None, "a")]
DOCUMENTS = [(1, 10, 2, "1"), (1, 11, 2, "1"), (2, 12, 3, "1"), (3, 13, None, "1")]
# Dummy secret for tests only.
SECRET = "made-up 'secret' é"


def make_small_tables(spark, base_dir):
    lots, export = (
        SnapshotTable(spark, f"{base_dir}/{name}") for name in ("lots", "export")
    )
    lots.publish(
        make_df(spark, LOTS, "client_id bigint, code string").select(
            "code", "client_id"
        ),
        ["code"],
    )
    export.publish(
        make_df(
            spark,
            DOCUMENTS,
            "client_id long, elasticsearch_id long, batch_id long, operate_type string",
        )
    )
    return lots, export


def test_erasure_removes_clients_from_all_export_parts_and_preserves_bucketing(
    at_scale, skewed_dir, tmp_path
):
    sources = Sources.in_folder(at_scale, skewed_dir)
    export = SnapshotTable(at_scale, f"{tmp_path}/export")
    publish_export(sources, export, ExportOptions(RUN_TIME))
    original_version = refresh_contacts(
        export, sources["client_info"], sources["client_status"], RUN_TIME
    )
    original_rows = export.read().collect()
    (largest_client, _), *_, (smallest_client, _) = to_multiset(
        row[:1] for row in original_rows
    ).most_common()
    erased_ids = {*largest_client, *smallest_client}
    with written_plans() as plans:
        (report,) = erase_clients({}, export, erased_ids)
    assert_bucketed_join_without_shuffle(
        [plan for plan in plans if "_erased" in plan], original_version.folder()
    )
    assert to_multiset(export.read()) == to_multiset(
        row for row in original_rows if row.client_id not in erased_ids
    )
    assert (
        export.current().buckets == original_version.buckets
        and not Path(original_version.path).exists()
    )
    assert erased_ids.isdisjoint(
        row.client_id for row in export.read(CONTACTS).collect()
    )

    update_team_lists(export, sources)
    messages = to_multiset(
        (row.elasticsearch_id, row.batch_id, "3")
        for row in original_rows
        if row.client_id in erased_ids
    )
    assert to_multiset(read_delete_messages(export)) == messages
    assert (report.erased_rows, report.erased_clients, report.left_behind) == (
        messages.total(),
        2,
        [],
    )


def test_erasure_scans_each_version_once(spark, tmp_path, monkeypatch):
    lots, export = make_small_tables(spark, tmp_path)
    lots.publish(lots.read())
    folders = [*lots.folders(), *export.folders()]
    scanned_paths = []
    original_traces = erasure._traces
    monkeypatch.setattr(
        erasure,
        "_traces",
        lambda version, ids: scanned_paths.append(version.path)
        or original_traces(version, ids),
    )
    erase_clients({"lots": lots}, export, [1])
    assert sorted(scanned_paths) == sorted(folders) and not any(
        Path(folder).exists() for folder in folders
    )


def test_erasure_is_idempotent_and_tolerates_null_unknown_and_duplicate_ids(
    spark, tmp_path
):
    lots, export = make_small_tables(spark, tmp_path)
    positions = SnapshotTable(spark, f"{tmp_path}/positions")
    positions.publish_by(lots.read(), ["client_id", "code"])
    sources = {"lots": lots, "positions": positions}
    assert [
        report.erased_rows for report in erase_clients(sources, export, [None, 99])
    ] == [0, 0, 0]
    assert lots.current().number == 1 and read_delete_messages(export).collect() == []
    for erased_rows in ([2, 2, 2], [0, 0, 0]):
        assert [
            report.erased_rows
            for report in erase_clients(sources, export, [1, 1, None, 99])
        ] == erased_rows
        assert (
            to_multiset(lots.read())
            == to_multiset(positions.read())
            == to_multiset(lot[::-1] for lot in LOTS[2:])
        )
        assert export.current().number == 2 and to_multiset(
            read_delete_messages(export)
        ) == to_multiset([(10, 2, "3"), (11, 2, "3")])
    assert files.find(spark, lots.current().folder(), "code=*") == ["code=a", "code=b"]
    erase_clients(sources, export, lots.read().where("client_id = 3"))
    assert to_multiset(read_delete_messages(export)) == to_multiset(
        [(10, 2, "3"), (11, 2, "3"), (13, None, "3")]
    )


def test_new_process_completes_interrupted_erasure_and_reports_unowned_folders(
    spark, tmp_path, monkeypatch
):
    lots, export = make_small_tables(spark, tmp_path)
    original_paths = [lots.current().path, export.current().path]
    original_complete = Draft.complete

    def interrupt_export_commit(draft):
        if DELETIONS in draft.parts:
            raise KeyboardInterrupt
        original_complete(draft)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "complete", interrupt_export_commit)
        erase_clients({"lots": lots}, export, [2])
    assert (
        to_multiset(export.read()) == to_multiset(DOCUMENTS)
        and read_delete_messages(export).isEmpty()
    )

    monkeypatch.setattr(files, "_own_folders", set())
    uncommitted_path = export.folders()[-1]
    reports = erase_clients({"lots": lots}, export, [2])
    assert (
        read_delete_messages(export).collect() == [(12, 3, "3")]
        and lots.read().count() == 5
    )
    assert [report.left_behind for report in reports] == [
        original_paths[:1],
        [original_paths[1], uncommitted_path],
    ]
    assert all(
        Path(folder).exists() for report in reports for folder in report.left_behind
    )


def test_erasure_rejects_table_without_client_id_before_deleting_rows(spark, tmp_path):
    lots, export = make_small_tables(spark, tmp_path)
    invalid_table = SnapshotTable(spark, f"{tmp_path}/other")
    invalid_table.publish(spark.range(1))
    with pytest.raises(SchemaError, match="client_id"):
        erase_clients({"lots": lots, "other": invalid_table}, export, [1])
    assert lots.read().count() == len(LOTS)


def test_cohort_size_counts_only_exported_clients_and_secret_is_absent_from_files_and_plans(
    spark, tmp_path
):
    accounts = [(103, 1, 20, OPENED_AT), (104, 1, 10, None), (202, 2, 10, None)]
    sources = Sources.in_folder(
        spark, write_edge_case_tables(tmp_path / "sources", client_account=accounts)
    )
    target = SnapshotTable(spark, f"{tmp_path}/shared")
    expected_cohorts = {
        2: {(10, 2020, False), (10, None, False), (None, None, True)},
        4: {(None, None, True)},
    }
    for min_clients, cohorts in expected_cohorts.items():
        with written_plans() as plans:
            publish_pseudonymous(sources, target, SECRET, min_clients)
        rows = target.read().collect()
        assert {row[3:6] for row in rows} == cohorts and "made-up" not in "".join(plans)
        expected_keys = {
            hashlib.sha256(f"{SECRET}:client_id:{client_id}".encode()).hexdigest()
            for client_id in (1, 2, 3)
        }
        assert {row.client_key for row in rows} == expected_keys
    assert not any(
        b"made-up" in path.read_bytes()
        for path in Path(target.location).rglob("*")
        if path.is_file()
    )


@pytest.mark.parametrize("secret", [None, ""])
def test_pseudonymization_rejects_missing_secret(spark, tmp_path, secret):
    with pytest.raises(ValueError, match="secret"):
        publish_pseudonymous(
            Sources(spark, {}), SnapshotTable(spark, str(tmp_path)), secret
        )
    assert not any(tmp_path.iterdir())
