"""Deliver the export to parallel loaders as Parquet batches or JSON documents."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.plans.export import ExportOptions, build_export
from broadsheet.plans.layout import DOCUMENT_ID
from broadsheet.plans.runs import Run, record_run, require_same_run
from broadsheet.session import session_settings
from broadsheet.sources import files
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import scratch_scope
from broadsheet.sources.snapshots import SnapshotTable, Version

DOCUMENTS = "documents"
_DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Cap file size, as compressed files aren't splittable. Adjacent documents are similar, so the fastest level is enough.
_DOCUMENT_WRITE_OPTIONS = {
    "maxRecordsPerFile": 250_000,
    "zlib.compress.level": "BEST_SPEED",
}

# Each task keeps one writer open per batch, with small row groups, to avoid sorting wide rows by batch.
_BATCH_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 << 20),
}


class BatchDelivery:
    """Resumable, batch-by-batch delivery of one export to ``folder``::

        batches/batch_id=1/*.parquet    a delivered batch
        manifest/                       each chunk's id range and files, written after the last batch
        staged/                         rows with assigned ids, pending delivery

    Rows are computed and written once. Delivering a batch only moves its directory, so a restart
    never recomputes rows or reassigns ids, even if the sources have changed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches_folder = f"{folder}/batches"
        self.manifest = SnapshotTable(spark, f"{folder}/manifest")
        self._staged = SnapshotTable(spark, f"{folder}/staged")

    def deliver(
        self,
        run: Run,
        build_fn: Callable[[], DataFrame],
        only: Collection[int] | None = None,
    ) -> bool:
        """Deliver pending batches, optionally limited to ``only``, and return whether delivery is complete.

        ``build_fn`` returns the export. It is skipped if a previous attempt of the same ``run`` staged the rows.
        Raises ``RunConflictError`` if the folder belongs to a different run.
        """
        staged = self._staged.latest() or self._stage(run, build_fn)
        require_same_run(staged, run)
        pending_batches = files.find(self.spark, staged.folder(), "batch_id=*")
        selected_batches = [
            batch
            for batch in pending_batches
            if only is None or int(batch.split("=")[1]) in only
        ]
        files.make_folder(self.spark, self.batches_folder)
        for batch in selected_batches:
            files.move(
                self.spark,
                f"{staged.folder()}/{batch}",
                f"{self.batches_folder}/{batch}",
            )
        if selected_batches != pending_batches:
            return False
        if self.manifest.latest() is None:
            self.manifest.publish(_build_chunk_manifest(self.rows()))
        return True

    def _stage(self, run: Run, build_fn: Callable[[], DataFrame]) -> Version:
        with scratch_scope(self.spark), session_settings(
            self.spark, _BATCH_WRITE_SETTINGS
        ), self._staged.draft() as draft:
            record_run(draft, run)
            draft.write(build_fn(), partition_by=["batch_id"])
        return draft

    def rows(self) -> DataFrame:
        """Read the rows delivered so far. Filtering on ``batch_id`` enables partition pruning."""
        schema = self._staged.current().schema()
        return (
            self.spark.read.schema(schema)
            .parquet(self.batches_folder)
            .selectExpr(*schema.names)
        )

    def chunk(self, batch_sub_id: int) -> DataFrame:
        """Read one chunk, scanning only the files listed in its manifest entry."""
        entry = (
            self.manifest.read().where(F.col("batch_sub_id") == batch_sub_id).first()
        )
        if entry is None:
            raise KeyError(f"the export has no chunk {batch_sub_id}")
        paths = [
            f"{self.batches_folder}/batch_id={entry.batch_id}/{name}"
            for name in entry.files
        ]
        schema = self._staged.current().schema()
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.batches_folder)
            .parquet(*paths)
        )
        return df.where(
            F.col(DOCUMENT_ID).between(entry.first_id, entry.last_id)
        ).selectExpr(*schema.names)


def deliver_export(
    sources: Sources,
    folder: str,
    options: ExportOptions,
    only: Collection[int] | None = None,
) -> BatchDelivery:
    """Deliver a new export to ``folder``, or resume a delivery with the same options and sources."""
    delivery = BatchDelivery(sources.spark, folder)
    delivery.deliver(
        {**asdict(options), **sources.locations()},
        lambda: build_export(sources, options),
        only,
    )
    return delivery


def _build_chunk_manifest(delivered_df: DataFrame) -> DataFrame:
    """Compute each chunk's id range, counts and files. Distinct counts use bitmaps to avoid shuffling every id."""
    bitmaps_df = delivered_df.groupBy(
        "batch_sub_id", "batch_id", F.expr(f"{DOCUMENT_ID} DIV 64")
    ).agg(
        F.expr(f"min({DOCUMENT_ID}) AS first_id"),
        F.expr(f"max({DOCUMENT_ID}) AS last_id"),
        F.expr("count(*) AS row_count"),
        F.expr(f"bit_or(shiftleft(1L, CAST({DOCUMENT_ID} % 64 AS INT))) AS ids"),
    )
    counts_df = bitmaps_df.groupBy("batch_sub_id", "batch_id").agg(
        F.expr("min(first_id) AS first_id"),
        F.expr("max(last_id) AS last_id"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(bit_count(ids)) AS id_count"),
    )
    chunk_files_df = delivered_df.selectExpr(
        "batch_sub_id", "_metadata.file_name"
    ).distinct()
    file_lists_df = chunk_files_df.groupBy("batch_sub_id").agg(
        F.expr("sort_array(collect_list(file_name)) AS files")
    )
    return counts_df.join(file_lists_df, "batch_sub_id")


def publish_documents(
    export_df: DataFrame, target: SnapshotTable, compression: str = "gzip"
) -> Version:
    """Replace ``target`` with the export as UTF-8 JSON Lines, partitioned into ``documents/batch=<n>``.

    Null fields are omitted and timestamps have second precision. The partition column is a copy of
    ``batch_id``, so the original field stays in each document.

    Files are compressed because every document repeats the field names and client details.
    ``compression="none"`` writes uncompressed files, which are many times larger.
    """
    with session_settings(target.spark, _BATCH_WRITE_SETTINGS), target.draft() as draft:
        export_df.selectExpr("*", "batch_id AS batch").write.partitionBy(
            "batch"
        ).options(
            ignoreNullFields=True,
            timestampNTZFormat=_DOCUMENT_TIME_FORMAT,
            encoding="UTF-8",
            lineSep="\n",
        ).options(
            **_DOCUMENT_WRITE_OPTIONS
        ).json(
            draft.folder(DOCUMENTS), compression=compression
        )
    return draft


def read_documents(version: Version) -> DataFrame:
    """Read the published documents into a ``document`` column that maps field names to string values."""
    lines_df = version.spark.read.text(version.folder(DOCUMENTS), lineSep="\n")
    return lines_df.selectExpr(
        "from_json(value, 'map<string,string>', map('mode', 'FAILFAST')) AS document"
    )
