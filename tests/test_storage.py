"""Tests for source schemas, snapshots, catalog tables, clustering, extracts and sampling."""

from __future__ import annotations

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from broadsheet.errors import RunConflictError, NotPublishedError, SchemaError
from broadsheet.operators.columns import Field
from broadsheet.plain_sql import plain_sql
from broadsheet.sources import files
from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.clustered import cluster_by_key
from broadsheet.sources.extracts import load_extracts, write_extract
from broadsheet.sources.increments import IncrementLog
from broadsheet.sources.queries import client_sample, drop_stage
from broadsheet.sources.reader import Sources
from broadsheet.sources.sample import sample_clients
from broadsheet.sources.schemas import EXPORT_TABLES, SCHEMAS
from broadsheet.sources.scratch import materialize, scratch_folder, scratch_scope
from broadsheet.sources.snapshots import QUARANTINE, SnapshotTable
from tests.support import to_multiset, data_dir, connect_duckdb, make_df, physical_plan


@pytest.mark.parametrize(
    ("ddl", "fault"),
    [
        ("client_id bigint", "valid_client is missing"),
        ("client_id int, valid_client string", "client_id is int"),
    ],
)
def test_source_rejects_schema_mismatch(spark, tmp_path, ddl, fault):
    make_df(spark, [(1,)], ddl).write.parquet(f"{tmp_path}/client_status.parquet")
    with pytest.raises(SchemaError, match=fault):
        Sources.in_folder(spark, str(tmp_path)).open("client_status")


def test_database_source_ignores_column_case_and_extra_columns(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS crm")
    source_df = make_df(
        spark, [("x", "1", 5)], "note string, VALID_CLIENT string, Client_Id bigint"
    )
    source_df.write.saveAsTable("crm.client_status")
    status_df = Sources.in_database(spark, "crm")["client_status"]
    assert status_df.columns == ["client_id", "valid_client"] and to_multiset(
        status_df
    ) == to_multiset([(5, "1")])


def make_stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub for resolving a scratch directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folder_requires_shared_storage_on_cluster(monkeypatch):
    monkeypatch.setattr("atexit.register", lambda *_: None)
    assert scratch_folder(make_stub_session("yarn", "hdfs:///shared"), "x").startswith(
        "hdfs:///shared/"
    )
    assert scratch_folder(make_stub_session("local[2]", None), "x").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", None), "x")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "staged").inputFiles()
    assert (
        scoped_files
        and not any(files.exists(spark, path) for path in scoped_files)
        and outer_df.count() == 3
    )


@pytest.mark.parametrize(
    ("width", "encoded"), [(3, ("SNAPPY", True)), (20, ("ZSTD", False))]
)
def test_materialize_disables_dictionary_encoding_only_for_wide_tables(
    spark, width, encoded
):
    df = spark.range(500, numPartitions=1).selectExpr(
        *(f"string(nullif(id % 3, 0)) AS c{n}" for n in range(width))
    )
    materialized_df = materialize(df, "texts")
    column_chunk = (
        pq.read_metadata(materialized_df.inputFiles()[0]).row_group(0).column(0)
    )
    assert (column_chunk.compression, column_chunk.has_dictionary_page) == encoded
    for condition in (
        "true",
        "c0 = '1'",
        "c0 > '1'",
        "c0 IS NULL",
        "c0 IS NOT NULL",
        "c0 LIKE '2%'",
    ):
        assert to_multiset(materialized_df.where(condition)) == to_multiset(
            df.where(condition)
        )


def test_external_location_is_never_deleted(spark, tmp_path):
    table = CatalogTable(spark, "kept_on_disk", f"{tmp_path}/table")
    table.create_as(spark.range(3))
    table.drop()
    table.drop()
    assert not files.delete_if_owned(spark, str(tmp_path))
    assert (
        not spark.catalog.tableExists(table.name)
        and spark.read.parquet(table.folder).count() == 3
    )


def test_only_owning_run_can_drop_managed_table_and_its_files(spark):
    table = CatalogTable(spark, "managed_stage")
    for row_count in (2, 3):
        data_files = table.create_as(spark.range(row_count)).inputFiles()
        with pytest.raises(PermissionError):
            CatalogTable(spark, table.name).drop()
        assert table.read().count() == row_count
        table.drop()
        assert data_files and not any(files.exists(spark, path) for path in data_files)


def test_staging_location_is_reusable_and_cleanup_removes_only_staged_data(
    spark, tmp_path
):
    staging_dir = tmp_path / "staging"
    for row_count in (2, 3):
        with CatalogTable(spark, "named_stage", str(staging_dir)).staged(
            spark.range(row_count)
        ) as df:
            assert df.count() == spark.table(
                "named_stage"
            ).count() == row_count and any(staging_dir.rglob("*.parquet"))
        assert (
            not spark.catalog.tableExists("named_stage")
            and list(staging_dir.iterdir()) == []
        )
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"), CatalogTable(
        spark, "named_stage", str(staging_dir)
    ).staged(failing_df):
        pass
    assert list(staging_dir.iterdir()) == []


def test_orphaned_staging_data_is_reported_and_preserved(spark, tmp_path):
    unregistered_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/unlisted_stage"
    spark.range(1).write.saveAsTable("listed_stage")
    spark.range(1).write.parquet(unregistered_path)
    spark.range(1).write.parquet(f"{tmp_path}/stage-killed")
    for staging_table, expected_error in [
        (CatalogTable(spark, "listed_stage"), "the table listed_stage"),
        (CatalogTable(spark, "unlisted_stage"), "/unlisted_stage"),
        (CatalogTable(spark, "placed_stage", str(tmp_path)), "stage-killed"),
    ]:
        with pytest.raises(
            RunConflictError, match=expected_error
        ), staging_table.staged(spark.range(5)):
            pass
    assert (
        spark.table("listed_stage")
        .union(spark.read.parquet(unregistered_path, f"{tmp_path}/stage-killed"))
        .count()
        == 3
    )


def test_drop_stage_removes_catalog_entry_and_files(spark, monkeypatch):
    tables = []
    original_scratch = CatalogTable.scratch
    monkeypatch.setattr(
        CatalogTable,
        "scratch",
        lambda *args: tables.append(original_scratch(*args)) or tables[-1],
    )
    drop_stage(spark, data_dir("sf0.001"))
    exists_flags = [
        (spark.catalog.tableExists(table.name), files.exists(spark, table.folder))
        for table in tables
    ]
    assert exists_flags == [(False, False), (True, True)]


def test_publish_replaces_rows_with_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/a table")
    with pytest.raises(NotPublishedError):
        table.read()
    first_version = table.publish(spark.range(2))
    first_df = table.read()
    table.publish(table.read().selectExpr("id + 10 AS id"))
    assert to_multiset(first_df) == to_multiset([(0,), (1,)]) and to_multiset(
        table.read()
    ) == to_multiset([(10,), (11,)])
    assert table.superseded() == [first_version.path]


def test_view_points_to_current_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), view="default.current_rows")
    for row_count in (2, 5):
        table.publish(spark.range(row_count))
        assert spark.sql("SELECT count(*) FROM current_rows").first()[0] == row_count
    for row_count in (0, 3):
        table.publish_by(spark.range(row_count), ["id"])
        assert (
            to_multiset(spark.table("current_rows"))
            == to_multiset(table.read())
            == to_multiset(zip(range(row_count)))
        )


def test_failed_or_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.publish(
            spark.range(9, numPartitions=1).selectExpr(
                "IF(id = 8, raise_error('broken'), id) AS id"
            )
        )
    assert len(list(tmp_path.iterdir())) == 1
    with pytest.raises(KeyboardInterrupt), table.draft() as interrupted_draft:
        interrupted_draft.write(spark.range(5))
        raise KeyboardInterrupt
    assert table.read().count() == 2
    assert table.publish(spark.range(3)).number == 2 and table.read().count() == 3


def test_empty_or_partitioned_snapshot_preserves_schema(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    df = make_df(spark, [("007", 1)], "code string, n int")
    assert to_multiset(table.publish(df, ["code"]).read()) == to_multiset(df)
    table.publish(df.limit(0), ["code"])
    assert table.read().dtypes == df.dtypes and table.read().count() == 0


def test_existing_table_is_not_overwritten(spark, tmp_path):
    table = CatalogTable.scratch(spark, "once")
    table.create_as(spark.range(2))
    for conflicting_table in (
        CatalogTable(spark, table.name, f"{tmp_path}/other"),
        CatalogTable(spark, "other", table.folder),
    ):
        with pytest.raises((AnalysisException, FileExistsError)):
            conflicting_table.create_as(spark.range(5))
    assert spark.read.parquet(table.folder).count() == 2


def test_added_columns_read_as_null_without_rewriting_existing_files(spark):
    table = CatalogTable.scratch(spark, "narrow")
    original_files = set(table.create_as(spark.range(1)).inputFiles())
    table.add_columns([Field("note", "string"), Field("quota", "decimal(19,2)")])
    table.append(make_df(spark, [("new", 7)], "NOTE string, id int"))
    assert to_multiset(table.read()) == to_multiset(
        [(0, None, None), (7, "new", None)]
    ) and original_files < set(table.read().inputFiles())
    with pytest.raises(SchemaError, match="exist already: Note"):
        table.add_columns([Field("Note", "string")])
    with pytest.raises(SchemaError, match="no columns named other"):
        table.append(make_df(spark, [(1,)], "other int"))


def test_clustered_tables_join_without_shuffle_and_isolate_hot_keys(at_scale):
    lots_df = at_scale.range(6000).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 900 END AS k", "id"
    )
    owners_df = at_scale.range(900).selectExpr("id AS k")
    tables = [
        (lots_df, CatalogTable.scratch(at_scale, "lots")),
        (owners_df, CatalogTable.scratch(at_scale, "owners")),
    ]
    clustered_lots, clustered_owners = cluster_by_key(tables, "k", 4)
    assert "Exchange" not in physical_plan(
        clustered_lots.read().join(clustered_owners.read(), "k")
    )
    assert "Exchange" not in physical_plan(
        clustered_lots.regular().join(clustered_owners.regular(), "k")
    )
    assert (
        to_multiset(clustered_lots.read())
        == to_multiset(lots_df)
        == to_multiset(clustered_lots.regular()) + to_multiset(clustered_lots.hot())
    )
    assert {row.k for row in clustered_lots.hot().collect()} == {
        7,
        None,
    } and to_multiset(clustered_owners.hot()) == to_multiset([(7,)])
    assert (
        len(
            files.find(
                at_scale, clustered_lots.table.folder, "key_class=regular/*.parquet"
            )
        )
        == 4
    )


def test_bucket_count_scales_with_row_count_for_highly_compressed_table(
    spark, tmp_path
):
    spark.range(3_200_000).selectExpr("id DIV 100 AS k").write.parquet(
        f"{tmp_path}/lots"
    )
    (clustered_lots,) = cluster_by_key(
        [(spark.read.parquet(f"{tmp_path}/lots"), CatalogTable.scratch(spark, "lots"))],
        "k",
    )
    counts_df = (
        clustered_lots.read()
        .selectExpr("k", "input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    rows_per_bucket = [row["count"] for row in counts_df.collect()]
    assert sum(rows_per_bucket) == 3_200_000 and max(rows_per_bucket) <= 1_000_000


def load(spark, tmp_path, **options):
    table = IncrementLog(spark, f"{tmp_path}/table")
    load_extracts(
        f"{tmp_path}/inbox", SCHEMAS["client_info"], table, key="client_id", **options
    )
    return table


def deliver(tmp_path, filename, text):
    Path(tmp_path, "inbox").mkdir(exist_ok=True)
    Path(tmp_path, "inbox", filename).write_bytes(text.encode())


def test_extract_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic text built from characters that commonly break CSV parsers.
    rng, tokens = random.Random(5), [
        *"\",\\ \t\n\r#'a张\0\ufeff\u2028",
        "\r\n",
        '""',
        "\U00020bb7",
        "null",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)] + [
        "x" * 50_000,
        None,
        None,
    ]
    rows = [(n, *texts[3 * n : 3 * n + 3]) for n in range(1001)]
    write_extract(
        make_df(spark, rows, SCHEMAS["client_info"].toDDL()), f"{tmp_path}/inbox"
    )
    expected = to_multiset(
        (str(row[0]), row[0], *(text or None for text in row[1:])) for row in rows
    )
    actual = to_multiset(load(spark, tmp_path).read())
    assert sorted(actual - expected)[:5] == sorted(expected - actual)[:5] == []


def test_extract_round_trips_amounts_and_timestamps_without_key(at_scale, tmp_path):
    lots_df = Sources.in_folder(at_scale, data_dir("sf0.001"))["holding"]
    table = IncrementLog(at_scale, f"{tmp_path}/table")
    write_extract(lots_df, f"{tmp_path}/inbox")
    load_extracts(f"{tmp_path}/inbox", SCHEMAS["holding"], table)
    assert to_multiset(table.read()) == to_multiset(lots_df.replace("", None))


def test_extract_supports_crlf_line_endings(spark, tmp_path):
    deliver(
        tmp_path, "a.csv", 'client_id,client_name,phonecode,email\r\n1,"a\r\nb",,c\r\n'
    )
    assert to_multiset(load(spark, tmp_path, line_end="\r\n").read()) == to_multiset(
        [("1", 1, "a\r\nb", None, "c")]
    )


def test_malformed_records_are_quarantined_and_files_load_once(spark, tmp_path):
    # Synthetic records, most of them deliberately malformed.
    header = "client_id,client_name,phonecode,email\n"
    records = [
        "007,Ann,,",
        "8x,Bo,1,b",
        " 9,Cy,,",
        ",Di,,",
        "10,Ed",
        "11,a,b,c,d",
        "9" * 20 + ",Fay,,",
    ]
    deliver(tmp_path, "a.csv", header + "\n".join(records))
    load(spark, tmp_path)
    deliver(tmp_path, "b.csv", header + "-12,Gus,,\n")
    load(spark, tmp_path)
    table = load(spark, tmp_path)
    assert to_multiset(table.read().select("raw_id", "client_id")) == to_multiset(
        [("007", 7), ("-12", -12)]
    )
    assert dict(table.read(QUARANTINE).select("client_id", "damage").collect()) == {
        "8x": "bad client_id",
        " 9": "bad client_id",
        "9" * 20: "bad client_id",
        None: "no client_id",
        "10": "wrong number of fields",
        "11": "wrong number of fields",
    }


@pytest.mark.parametrize("ending", ["email,phonecode", "phonecode,email,fax"])
def test_load_fails_on_header_mismatch(spark, tmp_path, ending):
    deliver(tmp_path, "a.csv", f"client_id,client_name,{ending}\n1,a,b,c\n")
    with pytest.raises(Exception, match="(?i)header"):
        load(spark, tmp_path)
    with pytest.raises(NotPublishedError):
        IncrementLog(spark, f"{tmp_path}/table").read()


def test_sample_contains_exactly_the_rows_of_sampled_clients(spark, tmp_path):
    folder = data_dir("sf0.001")
    sample = sample_clients(
        Sources.in_folder(spark, folder),
        SnapshotTable(spark, str(tmp_path)),
        0.5,
        seed=1,
    )
    sampled_ids = {row.client_id for row in sample["counter_client"].collect()}
    connection = connect_duckdb(folder)
    for name in EXPORT_TABLES:
        where_clause = (
            f"WHERE client_id IN {tuple(sampled_ids)}"
            if "client_id" in SCHEMAS[name].names
            else ""
        )
        assert to_multiset(sample[name]) == to_multiset(
            connection.execute(f"FROM {name} {where_clause}").fetchall()
        )


def test_sample_approximates_fraction_and_preserves_per_client_counts(spark):
    folder = data_dir("sf0.01")
    all_clients = sorted(
        connect_duckdb(folder).execute(plain_sql("rows_per_client")).fetchall()
    )
    sampled = to_multiset(client_sample(spark, folder))
    assert not sampled - to_multiset(all_clients)
    for subset in (
        all_clients,
        all_clients[: len(all_clients) // 2],
        all_clients[len(all_clients) // 2 :],
    ):
        assert abs(
            sum(row in sampled for row in subset) - len(subset) / 10
        ) <= 1 + 1.5 * math.sqrt(len(subset))
