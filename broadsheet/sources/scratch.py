"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate tables are written there, not kept on executors, so jobs survive the loss of any
executor. Each process works in a subfolder of its own, which is removed when the process ends.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from broadsheet.sources import encoding, files

_log = logging.getLogger(__name__)
_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_materialized: ContextVar[list[str] | None] = ContextVar("materialized", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    try:
        files.delete_if_owned(spark, folder)
    except (Py4JError, OSError):
        _log.warning("could not remove the scratch folder %s", folder)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in shared storage that is deleted when this process exits."""
    shared_root = _shared_folder(spark)
    with _lock:
        if shared_root not in _run_folders:
            _run_folders[shared_root] = files.allocate_folder(shared_root, "broadsheet")
            atexit.register(_remove_scratch_folder, spark, _run_folders[shared_root])
    return files.allocate_folder(_run_folders[shared_root], label)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the result supports column pruning and has a known size, which lets
    Spark choose the right join strategy.
    """
    folder = scratch_folder(df.sparkSession, label)
    if (folders := _materialized.get()) is not None:
        folders.append(folder)
    df.write.options(**encoding.parquet_options(df.schema)).parquet(
        folder, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Results must be written out before then."""
    folders: list[str] = []
    token = _materialized.set(folders)
    try:
        yield
    finally:
        _materialized.reset(token)
        for folder in folders:
            _remove_scratch_folder(spark, folder)
