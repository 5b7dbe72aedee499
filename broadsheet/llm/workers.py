"""Run NumPy code on the executors, over blocks of texts small enough to fit in the CPU cache.

Spark strings can contain invalid UTF-8 bytes. These are passed to Python as replacement characters.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources import files
from broadsheet.sources.scratch import scratch_folder

_BLOCK_BYTES = 1 << 19
_BLOCK_ROWS = 256

# Spark's default limit allows text batches large enough to put executors under off-heap memory pressure.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _add_archive(spark.sparkContext)


@cache
def _add_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which spark-submit has already distributed.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_folder(spark, 'library')}/{package_dir.name}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(path)


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks within the row and byte limits. An oversized text gets its own."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end_by_bytes = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + _BLOCK_BYTES,
            "right",
        )
        end = int(np.clip(end_by_bytes, start + 1, start + _BLOCK_ROWS))
        yield slice(start, end)
        start = end


def _release_memory() -> None:
    """Return unused Arrow memory to the OS, since the Python worker outlives the task and runs beside the executor."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting each batch into blocks by the size of its ``text`` column."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        )
        _release_memory()

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to blocks of ``text`` as an Arrow UDF that returns one value per row."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[row_slice]) for row_slice in block_slices(texts)]
            )
        _release_memory()

    return F.arrow_udf(process_batches, return_type)(
        F.make_valid_utf8(text.cast("string"))
    )


def apply_row_udf(
    text: Column,
    extra_cols: Sequence[Column],
    func: Callable[..., pa.Array],
    return_type: str,
) -> Column:
    """Like ``apply_text_udf``, but also pass each block's ``extra_cols`` values to ``func`` after its texts."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            blocks = (
                [values[row_slice] for values in columns]
                for row_slice in block_slices(columns[0])
            )
            yield pa.concat_arrays([func(*block) for block in blocks])
        _release_memory()

    return F.arrow_udf(process_batches, return_type)(
        F.make_valid_utf8(text.cast("string")), *extra_cols
    )
