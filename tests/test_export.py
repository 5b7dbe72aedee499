"""Tests for building, publishing, updating and delivering the client position export."""

from __future__ import annotations

import gzip
import json
from dataclasses import astuple, replace
from datetime import datetime
from decimal import Decimal
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from broadsheet.errors import RunConflictError
from broadsheet.plain_sql import plain_sql
from broadsheet.plans import delivery, queries
from broadsheet.plans.delivery import (
    BatchDelivery,
    deliver_export,
    publish_documents,
    read_documents,
)
from broadsheet.plans.export import (
    ExportOptions,
    publish_export,
    publish_with_quarantine,
)
from broadsheet.plans.gate import publish_with_quality_gate
from broadsheet.plans.layout import DOCUMENT_ID, TEAM_LISTS, WIDE_COLUMNS
from broadsheet.plans.nightly import run_nightly
from broadsheet.plans.slots import validate_quotas, store_conformed_quotas
from broadsheet.plans.staged import build_stages
from broadsheet.plans.teams import validated_team_lists
from broadsheet.plans.updates import refresh_contacts, update_team_lists
from broadsheet.quality.losses import LOSS_REASONS, find_dropped_clients
from broadsheet.session import session_settings, shuffle_partitions
from broadsheet.sources import buckets, files
from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import SCHEMAS
from broadsheet.sources.scratch import scratch_folder
from broadsheet.sources.snapshots import QUARANTINE, Draft, SnapshotTable
from tests.datasets import EDGE_CASES, write_edge_case_tables, write_tables
from tests.support import (
    assert_bucketed_join_without_shuffle,
    assert_same_as_sql,
    to_multiset,
    data_dir,
    connect_duckdb,
    make_df,
    written_plans,
)

RUN_TIME = datetime(2025, 7, 1, 4, 12)
SMALL_CHUNK_OPTIONS = ExportOptions(RUN_TIME, chunk_size=2, batch_count=3)
FIRST_TEAM = ("|7|7|9|12|", "|u7|u7|u12|", "|Zed|Zed|张三|Al|")
NEXT_RUN_TIME = datetime(2025, 7, 2, 4, 12)

LOADER_SCHEMA = """
    client_id bigint, fund_account bigint, client_org_id bigint, open_date timestamp_ntz, client_name string,
    client_telephone string, client_email string, client_org_name string, main_serv_org_id bigint,
    main_serv_org_name string, main_serv_id bigint, main_serv_hrid string, main_serv_name string,
    main_serv_telephone string, is_available string, product_code string, product_name string,
    user_id_str string, login_id_str string, user_name_str string,
    quota_1 decimal(19,2), quota_2 decimal(19,2), quota_3 decimal(19,2), quota_4 decimal(19,2), quota_5 decimal(19,2),
    quota_6 decimal(19,2), quota_7 decimal(19,2), quota_8 decimal(19,2), quota_9 decimal(19,2), quota_10 decimal(19,2),
    quota_name_1 string, quota_name_2 string, quota_name_3 string, quota_name_4 string, quota_name_5 string,
    quota_name_6 string, quota_name_7 string, quota_name_8 string, quota_name_9 string, quota_name_10 string,
    extend_value_1 string, extend_value_2 string, extend_value_3 string, extend_value_4 string, extend_value_5 string,
    extend_key_1 string, extend_key_2 string, extend_key_3 string, extend_key_4 string, extend_key_5 string,
    operate_type string, batch_id bigint, elasticsearch_id bigint, elasticsearch_tag string,
    elasticsearch_tag_name string, create_time timestamp_ntz, update_time timestamp_ntz, batch_sub_id bigint,
    extend_value_6 string, extend_key_6 string
"""


def make_edge_case_sources(spark, folder, **extra_rows):
    return Sources.in_folder(spark, write_edge_case_tables(folder, **extra_rows))


@pytest.fixture
def target(spark, tmp_path):
    return SnapshotTable(spark, f"{tmp_path}/export")


@pytest.fixture(scope="module")
def small_export(spark, tmp_path_factory):
    # Client 10 has no holdings and client 4 has no account, so their invalid rows must not affect the export.
    invalid_rows = {
        "service_rel": [(10, 7, "2")] * 2000,
        "client_info": [(10, "again")],
        "client_status": [(4, "0")],
    }
    folder = tmp_path_factory.mktemp("small_export")
    sources = make_edge_case_sources(spark, folder / "sources", **invalid_rows)
    return publish_export(
        sources, SnapshotTable(spark, f"{folder}/export"), SMALL_CHUNK_OPTIONS
    ).read()


def assert_batch_numbering(export_df, row_count, chunk_size=10_000, batch_count=8):
    chunk_ids = {doc_id: -(-doc_id // chunk_size) for doc_id in range(1, row_count + 1)}
    expected = (
        (doc_id, chunk_id, chunk_id % batch_count + 1)
        for doc_id, chunk_id in chunk_ids.items()
    )
    assert to_multiset(
        export_df.select(DOCUMENT_ID, "batch_sub_id", "batch_id")
    ) == to_multiset(expected)


def test_edge_case_export_has_expected_schema_and_rows(spark, small_export):
    assert (
        small_export.dtypes == make_df(spark, [], LOADER_SCHEMA).dtypes
        and len(small_export.columns) == 60
    )
    assert to_multiset(
        small_export.select("client_id", "fund_account", "product_code", *TEAM_LISTS)
    ) == to_multiset(
        [
            *(
                (1, account, code, *FIRST_TEAM)
                for account in (101, 102)
                for code in ("001", "002")
            ),
            *[(2, 201, "001", "|9|", "||", "|张三|")] * 2,
            (3, 301, "002", None, None, None),
        ]
    )
    assert_batch_numbering(small_export, 7, chunk_size=2, batch_count=3)
    rows = small_export.collect()
    assert {(row.operate_type, row.create_time, row.update_time) for row in rows} == {
        ("1", RUN_TIME, RUN_TIME)
    }
    assert (
        sum(all(row[name] is None for row in rows) for name in small_export.columns)
        == 34
    )


def test_export_disables_dictionary_encoding_and_keeps_id_column_statistics(
    small_export,
):
    row_group = pq.read_metadata(small_export.inputFiles()[0]).row_group(0)
    column_chunks = {
        name: row_group.column(index) for index, name in enumerate(small_export.columns)
    }
    assert {
        (chunk.compression, chunk.has_dictionary_page)
        for chunk in column_chunks.values()
    } == {("ZSTD", False)}
    assert (
        column_chunks["client_id"].statistics.has_min_max
        and column_chunks[DOCUMENT_ID].statistics.has_min_max
    )
    assert not column_chunks["product_code"].is_stats_set


def test_find_dropped_clients_reports_client_dropped_by_each_join(spark, tmp_path):
    expected = [
        (stage + 3, stage, reason) for stage, reason in enumerate(LOSS_REASONS, 1)
    ]
    assert to_multiset(
        find_dropped_clients(make_edge_case_sources(spark, tmp_path))
    ) == to_multiset(expected)


def test_export_of_skewed_tables_matches_reference_sql(at_scale, skewed_dir):
    export_df = queries.client_position(at_scale, skewed_dir)
    assert_same_as_sql(
        export_df.select(*WIDE_COLUMNS, *TEAM_LISTS),
        skewed_dir,
        plain_sql("positions_with_teams"),
    )
    assert_batch_numbering(export_df, export_df.count())
    missing_id_count = F.expr(f"max({DOCUMENT_ID}) - min({DOCUMENT_ID}) + 1 - count(*)")
    assert [
        row[1]
        for row in export_df.groupBy("_metadata.file_name")
        .agg(missing_id_count)
        .collect()
    ] == [0] * 4


def test_filled_slots_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    slots_sql = plain_sql("slots_per_position")
    columns = [
        row[0]
        for row in connect_duckdb(folder).execute(f"DESCRIBE {slots_sql}").fetchall()
    ]
    assert len(columns) == 35
    assert_same_as_sql(
        queries.client_position_filled(spark, folder).select(columns), folder, slots_sql
    )


def test_stale_batch_id_option_leaves_batch_id_null_and_staging_is_cleaned_up(
    spark, tmp_path, target
):
    scratch_root = scratch_folder(spark, "probe").rsplit("/", 1)[0]
    paths_before = files.find(spark, scratch_root, "*")
    publish_export(
        make_edge_case_sources(spark, tmp_path),
        target,
        ExportOptions(RUN_TIME, stale_batch_id=True),
    )
    assert to_multiset(target.read().select("batch_sub_id", "batch_id")) == to_multiset(
        [(1, None)] * 7
    )
    assert files.find(spark, scratch_root, "*") == paths_before


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (
            {"service_rel": [(3, 7, "2")] * 251},
            "user_name_str of client 3 is wider than 1000",
        ),
        (
            {"client_info": [(2, "n2", "555", None)]},
            "client 2 has several rows in client_info",
        ),
        ({"client_status": [(1, "1")]}, "client 1 has several rows in client_status"),
    ],
)
def test_invalid_data_for_exported_client_aborts_publish(
    spark, tmp_path, target, fault, message
):
    with pytest.raises(Exception, match=message):
        publish_export(
            make_edge_case_sources(spark, tmp_path, **fault),
            target,
            SMALL_CHUNK_OPTIONS,
        )
    assert target.latest() is None


def test_team_list_is_valid_at_max_width_and_invalid_above_it(spark):
    links = (
        [(1, 7, None, None)] * 498
        + [(1, 12, None, None)]
        + [(2, 7, None, None)] * 500
        + [(3, 7, "a", "b")] * 3000
    )
    ddl = "client_id bigint, user_id bigint, login_id string, user_name string"
    validated_df = validated_team_lists(make_df(spark, links, ddl))
    actual_df = validated_df.selectExpr(
        "client_id", "length(user_id_str)", "bad_column"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 1000, None), (2, None, "user_id_str"), (3, None, "user_id_str")]
    )


def test_clients_with_lists_over_byte_limit_are_quarantined_without_truncation(
    spark, tmp_path, target
):
    sources = make_edge_case_sources(
        spark, tmp_path, service_rel=[(2, 9, "2")] * 150 + [(3, 7, "2")] * 900
    )
    publish_with_quarantine(
        sources, target, ExportOptions(RUN_TIME, width_unit="bytes")
    )
    assert {row.client_id for row in target.read().collect()} == {1}
    assert_batch_numbering(target.read(), 4)
    assert to_multiset(
        target.read(QUARANTINE).select("client_id", "bad_column", "user_name_str")
    ) == to_multiset(
        [
            *[(2, "user_name_str", "|" + "张三|" * 151)] * 2,
            (3, "user_id_str", "|" + "Zed|" * 900),
        ]
    )
    assert to_multiset(target.read(QUARANTINE)) == to_multiset(
        update_team_lists(target, sources, "bytes").read(QUARANTINE)
    )


def test_failed_nightly_run_preserves_export_and_rerun_adds_no_rows(
    spark, tmp_path, target, small_export
):
    sources = make_edge_case_sources(spark, tmp_path)
    target.publish(small_export)
    broken_sources = sources.replacing(holding=f"{tmp_path}/gone")
    status = run_nightly(
        broken_sources, target, ExportOptions(datetime(2025, 7, 2, 1, 30))
    )
    assert (
        not status.succeeded
        and len(status.note) <= 200
        and status.next_run_at == datetime(2025, 7, 3, 4, 12)
    )
    assert target.current().number == 1
    assert run_nightly(sources, target, SMALL_CHUNK_OPTIONS).succeeded
    assert target.current().number == 2 and to_multiset(target.read()) == to_multiset(
        small_export
    )


def test_update_team_lists_overwrites_only_list_columns(
    spark, tmp_path, target, small_export
):
    target.publish(small_export)
    links_df = make_df(
        spark, [(3, 12, "2"), *[(99, 7, "2")] * 600], SCHEMAS["service_rel"].toDDL()
    )
    sources = make_edge_case_sources(spark, tmp_path).replacing(service_rel=links_df)
    updated_df = update_team_lists(target, sources).read()
    assert updated_df.columns == small_export.columns and to_multiset(
        updated_df.drop(*TEAM_LISTS)
    ) == to_multiset(small_export.drop(*TEAM_LISTS))
    assert to_multiset(updated_df.select("client_id", *TEAM_LISTS)).keys() == {
        (1, None, None, None),
        (2, None, None, None),
        (3, "|12|", "|u12|", "|Al|"),
    }
    update_team_lists(target, sources)
    with pytest.raises(Exception, match="client 1 is wider"):
        update_team_lists(
            target, sources.replacing(service_rel=links_df.replace(99, 1, "client_id"))
        )
    assert to_multiset(target.read()) == to_multiset(updated_df)


def test_nightly_run_reports_failure_only_if_previous_export_is_still_current(
    spark, tmp_path, target, small_export, monkeypatch
):
    sources = make_edge_case_sources(spark, tmp_path)
    target_with_view = SnapshotTable(spark, target.location, view="nightly.positions")
    target.publish(small_export)
    assert (
        not run_nightly(
            sources, target_with_view, ExportOptions(NEXT_RUN_TIME)
        ).succeeded
        and target.current().number == 1
    )

    spark.sql("CREATE DATABASE nightly")
    original_complete = Draft.complete
    monkeypatch.setattr(
        Draft,
        "complete",
        lambda draft: (
            original_complete(draft),
            spark.sql("DROP DATABASE nightly CASCADE"),
        ),
    )
    status = run_nightly(sources, target_with_view, ExportOptions(NEXT_RUN_TIME))
    assert (
        status.succeeded
        and "view nightly.positions was not moved" in status.note
        and target.current().number == 2
    )


def test_updates_avoid_shuffling_export_and_keep_hot_keys_spread_across_files(
    at_scale, skewed_dir, target
):
    sources = Sources.in_folder(at_scale, skewed_dir)
    original_df = publish_export(sources, target, ExportOptions(RUN_TIME)).read()
    updates = (
        lambda: update_team_lists(target, sources),
        lambda: refresh_contacts(
            target, sources["client_info"], sources["client_status"], RUN_TIME
        ),
    )
    for update in updates:
        snapshot = target.current()
        with written_plans() as plans:
            update()
        assert_bucketed_join_without_shuffle(plans, snapshot.folder())
    assert target.read().dtypes == original_df.dtypes and to_multiset(
        target.read()
    ) == to_multiset(original_df)
    hot_client_id, row_count = (
        original_df.groupBy("client_id").count().orderBy(F.desc("count")).first()
    )
    counts_per_file = (
        target.read()
        .where(f"client_id = {hot_client_id}")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert max(row["count"] for row in counts_per_file) < 0.6 * row_count


def test_refresh_contacts_sets_unmatched_fields_to_null_and_preserves_ids(
    spark, target, small_export
):
    target.publish(small_export.withColumn("operate_type", F.lit("2")))
    info_df = make_df(
        spark,
        [(1, "new@example.com"), (3, ""), (99, "a"), (99, "b")],
        "client_id bigint, email string",
    )
    status_df = make_df(
        spark, [(2, "1"), (3, None)], "client_id bigint, valid_client string"
    )
    updated_columns = (
        "client_email",
        "is_available",
        "operate_type",
        "create_time",
        "update_time",
    )
    for _ in range(2):
        refreshed_df = refresh_contacts(
            target, info_df, status_df, NEXT_RUN_TIME
        ).read()
        assert refreshed_df.dtypes == small_export.dtypes
        assert to_multiset(refreshed_df.drop(*updated_columns)) == to_multiset(
            small_export.drop(*updated_columns)
        )
        assert to_multiset(
            refreshed_df.select("client_id", *updated_columns)
        ).keys() == {
            (1, "new@example.com", None, "1", NEXT_RUN_TIME, NEXT_RUN_TIME),
            (2, None, "1", "1", NEXT_RUN_TIME, NEXT_RUN_TIME),
            (3, "", None, "1", NEXT_RUN_TIME, NEXT_RUN_TIME),
        }
    with pytest.raises(Exception, match="several rows supply is_available"):
        refresh_contacts(target, info_df, status_df.union(status_df), RUN_TIME)
    assert to_multiset(target.read()) == to_multiset(refreshed_df)


def test_bucket_count_exceeds_shuffle_partitions_for_large_holdings(
    at_scale, target, monkeypatch
):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(
        buckets, "_BUCKET_BYTES", Path(folder, "holding.parquet").stat().st_size // 11
    )
    snapshot = publish_export(
        Sources.in_folder(at_scale, folder), target, ExportOptions(RUN_TIME)
    )
    assert (
        snapshot.buckets.count == len(snapshot.read().inputFiles()) == 11
        and shuffle_partitions(at_scale) == 4
    )
    assert_same_as_sql(
        snapshot.read().select(*WIDE_COLUMNS), folder, plain_sql("position_wide")
    )
    assert to_multiset(snapshot.read().select(DOCUMENT_ID)) == to_multiset(
        zip(range(1, snapshot.read().count() + 1))
    )


def test_wide_table_write_keeps_full_parallelism_despite_narrow_input(spark, target):
    narrow_df = (
        spark.range(700_000)
        .selectExpr("id AS k", "sha2(string(id), 256) AS text")
        .repartition("k")
    )
    wide_df = narrow_df.selectExpr(
        "*", "spark_partition_id() AS task", *(f"{n} AS c{n}" for n in range(15))
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "8"}
    ), target.draft() as draft:
        draft.write_in_buckets(wide_df, buckets.Buckets(["k"], 8))
    counts_per_task = to_multiset(target.read().groupBy("task").count())
    assert (
        len(counts_per_task) == 8
        and sum(row_count for _, row_count in counts_per_task) == 700_000
    )


def test_quality_gate_allows_loss_at_threshold_and_always_drops_staging_table(
    spark, target
):
    staging_table = CatalogTable.scratch(spark, "stage")
    clients_df = spark.range(30, numPartitions=1).toDF("client_id")
    runs = [
        ("client_id < 20", (20, 0, 0, 20, True), range(20)),
        ("client_id >= 3", (27, 20, 3, 10, False), range(20)),
        ("IF(client_id = 9, raise_error('stopped'), true)", None, range(20)),
        ("client_id >= 2", (28, 20, 2, 10, True), range(2, 30)),
    ]
    for condition, expected_report, expected_ids in runs:
        if expected_report:
            assert (
                astuple(
                    publish_with_quality_gate(
                        clients_df.where(condition), staging_table, target
                    )
                )
                == expected_report
            )
        else:
            with pytest.raises(Exception, match="stopped"):
                publish_with_quality_gate(
                    clients_df.where(condition), staging_table, target
                )
        assert to_multiset(target.read()) == to_multiset(zip(expected_ids))
        assert not spark.catalog.tableExists(staging_table.name) and not files.exists(
            spark, staging_table.folder
        )


def test_staged_build_resumes_in_new_process_after_partial_write(
    spark, tmp_path, target, monkeypatch
):
    folder = write_edge_case_tables(tmp_path / "sources")
    initial_reports = list(
        islice(build_stages(Sources.in_folder(spark, folder), target, RUN_TIME), 5)
    )
    assert len(list(Path(target.location).iterdir())) == 1
    spark.range(1).write.parquet(f"{target.location}/v00000006-killed/rows")

    monkeypatch.setattr(files, "_own_folders", set())
    # Empty the already joined tables so that recomputing a completed stage would drop every row.
    write_tables(
        tmp_path / "sources",
        **{name: EDGE_CASES[name] for name in ("client_status", "holding", "stock")},
    )
    sources = Sources.in_folder(spark, folder)
    with pytest.raises(RunConflictError, match="run_time was 2025-07-01"):
        next(build_stages(sources, target, NEXT_RUN_TIME))
    resumed_reports = list(build_stages(sources, target, RUN_TIME))
    with pytest.raises(RunConflictError, match="holding was"):
        next(
            build_stages(
                sources.replacing(holding=f"{tmp_path}/newer"), target, RUN_TIME
            )
        )
    assert [
        (report.stage_no, report.client_count)
        for report in initial_reports + resumed_reports
    ] == [(n, 11 - n) for n in range(1, 9)]
    assert [version.number for version in target.versions()] == [8] and len(
        target.superseded()
    ) == 2
    assert_same_as_sql(
        target.read(),
        write_edge_case_tables(tmp_path / "whole"),
        plain_sql("position_wide"),
    )


def test_interrupted_delivery_resumes_without_rebuilding_export(
    spark, tmp_path, small_export
):
    interrupted = BatchDelivery(spark, str(tmp_path))
    assert not interrupted.deliver({"night": 1}, lambda: small_export, only=[1])
    assert interrupted.manifest.latest() is None and {
        row.batch_id for row in interrupted.rows().collect()
    } == {1}
    delivered_files = set(interrupted.rows().inputFiles())

    resumed = BatchDelivery(spark, str(tmp_path))
    assert all(
        resumed.deliver({"night": 1}, lambda: pytest.fail("built again"))
        for _ in range(2)
    )
    assert to_multiset(resumed.rows()) == to_multiset(
        small_export
    ) and delivered_files < set(resumed.rows().inputFiles())
    expected_manifest = [
        (1, 2, 1, 2, 2, 2),
        (2, 3, 3, 4, 2, 2),
        (3, 1, 5, 6, 2, 2),
        (4, 2, 7, 7, 1, 1),
    ]
    assert to_multiset(resumed.manifest.read().drop("files")) == to_multiset(
        expected_manifest
    )
    assert to_multiset(resumed.chunk(4)) == to_multiset(
        small_export.where("batch_sub_id = 4")
    )


def test_delivery_rejects_folder_used_by_run_with_different_options(spark, tmp_path):
    sources = make_edge_case_sources(spark, tmp_path)
    folder = f"{tmp_path}/delivery"
    delivered_rows = to_multiset(
        deliver_export(sources, folder, SMALL_CHUNK_OPTIONS).rows()
    )
    for overrides in ({"run_time": NEXT_RUN_TIME}, {"batch_count": 2}):
        with pytest.raises(RunConflictError, match=f"{next(iter(overrides))} was"):
            deliver_export(sources, folder, replace(SMALL_CHUNK_OPTIONS, **overrides))
    assert (
        to_multiset(deliver_export(sources, folder, SMALL_CHUNK_OPTIONS).rows())
        == delivered_rows
    )


def test_documents_are_json_lines_without_nulls(spark, target, small_export):
    publish_documents(small_export, target)
    version = publish_documents(small_export, target)
    folders = sorted(Path(version.path).glob("documents/batch=*"))
    assert [folder.name for folder in folders] == ["batch=1", "batch=2", "batch=3"]
    contents = (
        gzip.decompress(path.read_bytes())
        for folder in folders
        for path in folder.glob("*.json.gz")
    )
    lines = (line for content in contents for line in content.splitlines())
    records_without_nulls = [
        {name: v for name, v in row.asDict().items() if v is not None}
        for row in small_export.collect()
    ]
    expected = json.loads(json.dumps(records_without_nulls, default=str))
    assert {d[DOCUMENT_ID]: d for d in map(json.loads, lines)} == {
        d[DOCUMENT_ID]: d for d in expected
    }
    assert read_documents(target.current()).count() == 7


def test_documents_are_compressed_and_respect_max_records_per_file(
    spark, target, small_export, monkeypatch
):
    monkeypatch.setitem(delivery._DOCUMENT_WRITE_OPTIONS, "maxRecordsPerFile", 300)
    export_df = small_export.withColumn(
        DOCUMENT_ID, F.expr("explode(sequence(1, 500))")
    )
    versions = publish_documents(export_df, target), publish_documents(
        export_df, target, compression="none"
    )
    compressed, uncompressed = (
        [path.read_bytes() for path in Path(v.path).glob("documents/*/part-*")]
        for v in versions
    )
    assert 10 * sum(map(len, compressed)) < sum(map(len, uncompressed))
    decompressed = list(map(gzip.decompress, compressed))
    assert sorted(b"".join(decompressed).splitlines()) == sorted(
        b"".join(uncompressed).splitlines()
    )
    assert max(content.count(b"\n") for content in decompressed) == 300


def test_documents_from_generated_tables_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    documents_df = queries.search_documents(spark, folder)
    assert_same_as_sql(
        documents_df.drop(DOCUMENT_ID, "batch_id"), folder, plain_sql("document_fields")
    )


METRIC_CASES = [
    (" +1.005 ", Decimal("1.01"), "ok"),
    ("-1.005", Decimal("-1.01"), "ok"),
    ("0" * 60 + "1.004" + "9" * 60, Decimal("1.00"), "ok"),
    ("-0." + "0" * 50 + "1", Decimal("0.00"), "ok"),
    ("99999999999999999.994", Decimal("99999999999999999.99"), "ok"),
    ("  ", None, "ok"),
    (None, None, "ok"),
    ("-99999999999999999.995", None, "overflow"),
    ("9" * 200, None, "overflow"),
    *(
        (text, None, "not_a_number")
        for text in ("1e3", "1.", ".5", "1,000", "１２３", "1\n", "\t1", "--1", "N/A")
    ),
]


def test_validate_quotas_parses_decimals_strictly_and_exactly(spark):
    rows = [(1, "quota", "名" * 30, text) for text, _, _ in METRIC_CASES]
    rows += [(1, "quota", "n" * 31, "x"), (1, "QUOTA", "n", "1")]
    validated_df = validate_quotas(make_df(spark, rows, SCHEMAS["client_fact"].toDDL()))
    assert to_multiset(
        validated_df.select("fact_value", "quota", "verdict")
    ) == to_multiset([*METRIC_CASES, ("x", None, "name_too_wide")])


def test_invalid_quotas_raise_in_strict_mode_and_are_quarantined_otherwise(
    spark, target
):
    facts_df = make_df(
        spark,
        [(1, "quota", "a", "1"), (2, "quota", "a", "one")],
        SCHEMAS["client_fact"].toDDL(),
    )
    with pytest.raises(Exception, match="client 2 does not fit: not_a_number"):
        store_conformed_quotas(facts_df, target, strict=True)
    assert target.latest() is None
    store_conformed_quotas(facts_df, target)
    assert [row.client_id for row in target.read().collect()] == [1]
    assert [row.verdict for row in target.read(QUARANTINE).collect()] == [
        "not_a_number"
    ]
