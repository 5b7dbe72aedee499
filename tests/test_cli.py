"""Test the command-line interface."""

from __future__ import annotations

import json

import pytest

from broadsheet.cli import main
from broadsheet.sources.extracts import write_extract
from broadsheet.sources.snapshots import SnapshotTable
from tests.datasets import write_edge_case_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv):
        return main(argv), json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_refresh_reports_status_in_exit_code(spark, run, tmp_path):
    target = f"{tmp_path}/export"
    refresh_args = (
        "refresh",
        "--sources",
        write_edge_case_tables(tmp_path),
        "--target",
        target,
        "--run-time",
        "2025-07-01 01:30",
    )
    exit_code, output = run(*refresh_args)
    assert exit_code == 0 and output["next_run_at"] == "2025-07-02 04:12:00"
    exit_code, output = run(*refresh_args, "--table", f"holding={tmp_path}/gone")
    assert exit_code == 1 and "gone" in output["note"]
    assert SnapshotTable(spark, target).read().count() == 7


def test_repeated_merge_supersedes_version_without_changing_rows(spark, run, tmp_path):
    target = f"{tmp_path}/positions"
    merge_args = (
        "merge",
        "--sources",
        write_edge_case_tables(tmp_path),
        "--target",
        target,
        "--view",
        "merged_positions",
    )
    _, first_output = run(*merge_args)
    rows = sorted(spark.table("merged_positions").collect())
    run(*merge_args)
    assert sorted(spark.table("merged_positions").collect()) == rows
    assert (
        first_output["published"]
        in run("superseded", "--target", target)[1]["superseded"]
    )


def test_query_publishes_plain_parquet(spark, run, tmp_path):
    exit_code, output = run(
        "query",
        "dropped_clients",
        write_edge_case_tables(tmp_path),
        "--target",
        f"{tmp_path}/report",
    )
    assert exit_code == 0 and spark.read.parquet(output["published"]).count() == 8


def test_consecutive_gate_runs_reuse_and_clean_up_staging_dir(run, tmp_path):
    staging_dir = tmp_path / "staging"
    source_dir = write_edge_case_tables(tmp_path)
    for old_clients in (0, 3):
        exit_code, output = run(
            "gate",
            "--sources",
            source_dir,
            "--target",
            f"{tmp_path}/wide",
            "--stage",
            f"tonight={staging_dir}",
        )
        assert (exit_code, output["old_clients"]) == (0, old_clients) and list(
            staging_dir.iterdir()
        ) == []


def test_pseudonymize_and_erase_commands(spark, run, tmp_path):
    source_dir = write_edge_case_tables(tmp_path)
    export = SnapshotTable(spark, f"{tmp_path}/export")
    secret_file = tmp_path / "secret"
    secret_file.write_text("made up for the test\n")
    run(
        "pseudonymize",
        "--sources",
        source_dir,
        "--target",
        f"{tmp_path}/shared",
        "--secret-file",
        str(secret_file),
    )
    assert (
        SnapshotTable(spark, f"{tmp_path}/shared").read().where("suppressed").count()
        == 7
    )

    export.publish(
        spark.range(20).selectExpr(
            "id AS client_id", "id AS elasticsearch_id", "2L AS batch_id"
        )
    )
    SnapshotTable(spark, f"{tmp_path}/info").publish(
        spark.read.parquet(f"{source_dir}/client_info.parquet")
    )
    requests_path = f"{source_dir}/counter_client.parquet"
    stored_arg = f"client_info={tmp_path}/info"
    _, output = run(
        "erase", requests_path, "--target", export.location, "--stored", stored_arg
    )
    assert [table["erased_rows"] for table in output["tables"]] == [
        10,
        11,
    ] and export.read().count() == 9


def test_loaded_table_supports_compact_erase_and_refresh(spark, run, tmp_path):
    source_dir = write_edge_case_tables(tmp_path)
    export = SnapshotTable(spark, f"{tmp_path}/export")
    inbox_dir, table_dir, requests_path = (
        f"{tmp_path}/{name}" for name in ("inbox", "loaded", "requests")
    )
    refresh_args = (
        "refresh",
        "--sources",
        source_dir,
        "--table",
        f"holding={table_dir}",
        "--target",
        export.location,
    )
    write_extract(spark.read.parquet(f"{source_dir}/holding.parquet"), inbox_dir)
    run("load", "holding", inbox_dir, "--target", table_dir)
    assert (
        run("compact", "--target", table_dir)[1]["published"]
        and run("superseded", "--target", table_dir)[1]["superseded"]
    )
    assert run(*refresh_args)[0] == 0 and export.read().count() == 7

    spark.sql("SELECT 1L AS client_id").write.parquet(requests_path)
    run(
        "erase",
        requests_path,
        "--target",
        export.location,
        "--stored",
        f"holding={table_dir}",
    )
    assert run(*refresh_args)[0] == 0 and {
        row.client_id for row in export.read().collect()
    } == {2, 3}
