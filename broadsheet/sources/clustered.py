"""Tables bucketed and sorted by a join key to speed up repeated joins, much like a database index.

Use this to join two large tables. To update a single table by key, see ``buckets``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted
from broadsheet.operators.sizing import estimated_bytes, is_file_scan
from broadsheet.operators.skew import SALT, HotKeys, find_hot_keys, with_salt
from broadsheet.session import map_concurrently, shuffle_partitions
from broadsheet.sources.catalog import CatalogTable

KEY_CLASS = "key_class"

# One task sorts a whole bucket, and rows take many times their on-disk size in memory.
_BUCKET_BYTES = 16 << 20
_ROWS_PER_BUCKET = 1_000_000
_MAX_BUCKETS = 99_999


@dataclass(frozen=True)
class ClusteredTable:
    """A table bucketed and sorted by a key.

    One task reads a whole bucket, so a hot key would cause a straggler. Rows with hot keys are stored in a
    separate partition, which can also be read as ordinary file splits. Tables clustered together share the
    same hot keys: join ``regular`` with ``regular``, which needs no shuffle, and ``hot`` with ``hot``.
    """

    table: CatalogTable

    def read(self) -> DataFrame:
        """Read all rows, preserving bucketing."""
        return self.table.read().drop(KEY_CLASS)

    def regular(self) -> DataFrame:
        """Read the rows without hot keys, preserving bucketing."""
        return self.table.read().where(f"{KEY_CLASS} = 'regular'").drop(KEY_CLASS)

    def hot(self) -> DataFrame:
        """Read the rows with hot keys as plain Parquet, so that they are split by size instead of by bucket."""
        unbucketed_df = self.table.spark.read.schema(self.table.read().schema).parquet(
            self.table.folder
        )
        return unbucketed_df.where(f"{KEY_CLASS} = 'hot'").drop(KEY_CLASS)


def _write_clustered_table(
    df: DataFrame, table: CatalogTable, key: str, num_buckets: int, hot_keys: HotKeys
) -> ClusteredTable:
    # Repartition by bucket ID to write one file per bucket. Hot keys are salted across all tasks.
    is_hot = f"{hot_keys.pieces_sql([key])} > 1"
    partition_id = (
        f"CAST(pmod(IF({is_hot}, {SALT}, hash({quoted(key)})), {num_buckets}) AS INT)"
    )
    repartitioned_df = with_salt(df).repartitionById(num_buckets, F.expr(partition_id))
    labeled_df = repartitioned_df.selectExpr(
        *map(quoted, df.columns), f"IF({is_hot}, 'hot', 'regular') AS {KEY_CLASS}"
    )
    table.create(
        labeled_df.write.partitionBy(KEY_CLASS).bucketBy(num_buckets, key).sortBy(key)
    )
    return ClusteredTable(table)


def _bucket_count(df: DataFrame) -> int:
    partitions = shuffle_partitions(df.sparkSession)
    if not is_file_scan(df):
        return partitions
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    count_by_size = math.ceil(
        max(estimated_bytes(df) / _BUCKET_BYTES, df.count() / _ROWS_PER_BUCKET)
    )
    return min(max(count_by_size, min(partitions, parallelism)), _MAX_BUCKETS)


def cluster_by_key(
    tables: Sequence[tuple[DataFrame, CatalogTable]],
    key: str,
    num_buckets: int | None = None,
) -> list[ClusteredTable]:
    """Write each DataFrame in full to a new table, bucketed identically by ``key``, whose type must match across them.

    By default the bucket count is derived from the row count and size of the largest table.
    """
    spark = tables[0][1].spark
    num_buckets = num_buckets or max(_bucket_count(df) for df, _ in tables)
    hot_keys = reduce(
        or_, map_concurrently(spark, lambda pair: find_hot_keys(pair[0], [key]), tables)
    )
    return map_concurrently(
        spark,
        lambda pair: _write_clustered_table(*pair, key, num_buckets, hot_keys),
        tables,
    )
