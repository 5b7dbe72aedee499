"""DataFrame size estimates and query plan checks that operators use to choose an execution strategy."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.fragments import quoted

# Session config: skip hot key detection for inputs with at most this many rows.
SMALL_INPUT_SETTING = "spark.broadsheet.smallInputRows"
_SMALL_INPUT_ROWS = 1 << 16
_MAX_FOOTER_READS = 16

# Session config: maximum measured in-memory size of a lookup table, as a multiple of the broadcast threshold.
MEASURED_BROADCAST_SETTING = "spark.broadsheet.measuredBroadcastFactor"
_MEASURED_BROADCAST_FACTOR = 10

_BYTES_PER_FIELD = 16
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _read_file_row_count(spark: SparkSession, uri: str) -> int:
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsc.hadoopConfiguration(), path
    )
    with closing(reader):
        return reader.getRecordCount()


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` has too few rows for key skew to slow down a task.

    Byte size alone is unreliable because highly skewed data compresses best, so row counts are also read
    from the Parquet footers of small files.
    """
    spark = df.sparkSession
    max_rows = int(spark.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_ROWS)))
    if estimated_bytes(df) > max_rows * _BYTES_PER_FIELD:
        return False
    uris = df.inputFiles()
    if len(uris) > _MAX_FOOTER_READS or not all(
        uri.endswith(".parquet") for uri in uris
    ):
        return False
    return sum(_read_file_row_count(spark, uri) for uri in uris) <= max_rows


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_measured_broadcast(df: DataFrame) -> bool:
    """Return whether a table above the broadcast threshold is still safe to broadcast, based on its measured size.

    Spark's threshold applies to compressed file sizes, so it has to be conservative. This measures the in-memory
    size instead, allowing ten times the threshold by default. Only file scans with flat schemas are measured.
    """
    factor = int(
        df.sparkSession.conf.get(
            MEASURED_BROADCAST_SETTING, str(_MEASURED_BROADCAST_FACTOR)
        )
    )
    max_bytes = factor * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if (
        estimated_bytes(df) > max_bytes
        or any("<" in dtype for _, dtype in df.dtypes)
        or not is_file_scan(df)
    ):
        return False
    length_exprs = (
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes_expr = " + ".join(
        [str(_BYTES_PER_FIELD * (len(df.columns) + 1)), *length_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0] <= max_bytes


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it is too small to give every core a split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimated_bytes(df) >= num_cores * _MIN_SPLIT_BYTES
        else df.repartition(num_cores, key)
    )


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan with at most filters and projections applied."""
    root_plan = plan = df._jdf.queryExecution().analyzed()
    while (node_name := plan.nodeName()) in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if node_name != "LogicalRelation":
        return False
    metadata = root_plan.metadataOutput()
    # Spark renames its metadata column if the files already have a column named _metadata.
    if metadata.isEmpty() or metadata.head().name() != "_metadata":
        return False
    return "row_index" in metadata.head().dataType().catalogString()
