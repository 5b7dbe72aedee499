"""Bucketed table storage, so that updates on the bucket key never shuffle the stored rows.

One task reads a whole bucket, so a hot key would cause a straggler. Rows with hot keys are therefore salted, and
the salt is stored in a hidden column that is part of the bucket key. An update replicates the few changes for hot
keys across all their salt values, then joins bucket to bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.functions.fragments import format_column_list, quoted, text_literal
from broadsheet.operators.joins import CELL
from broadsheet.operators.sizing import estimated_bytes, is_file_scan
from broadsheet.operators.skew import NO_HOT_KEYS, HotKeys, with_salt
from broadsheet.session import (
    min_shuffle_partitions,
    session_settings,
    shuffle_partitions,
)
from broadsheet.sources import encoding, files

_BUCKET_BYTES = 16 << 20
_MAX_BUCKETS = 99_999
# Maximum size of changes per bucket for a shuffle hash join, which avoids sorting the stored rows.
_HASHED_BYTES_PER_BUCKET = 64 << 20
# Each task writes to only one or a few buckets, so it can skip sorting by bucket before the write.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_WIDE_WRITE_SETTINGS = {
    # Tasks are sized by their narrow input. At the default size they run for minutes and stragglers leave cores idle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Generated code for wide schemas can exceed the JIT method size limit, in which case the JVM interprets it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def bucket_count(df: DataFrame) -> int:
    """Choose a bucket count from the default parallelism and the estimated size of ``df``.

    The count divides the number of shuffle partitions, so rows shuffled by the key are already aligned with buckets.
    Larger tables get more buckets, up to Spark's limit, and are written with the same number of partitions.
    """
    spark = df.sparkSession
    partitions = shuffle_partitions(spark)
    count_by_size = min(estimated_bytes(df) // _BUCKET_BYTES, _MAX_BUCKETS)
    # Size estimates are only reliable for file scans. A join is estimated as the product of its input sizes.
    if count_by_size > partitions and is_file_scan(df):
        return count_by_size
    target_count = max(count_by_size, spark.sparkContext.defaultParallelism)
    divisors = [
        count
        for count in range(1, min(partitions, _MAX_BUCKETS) + 1)
        if partitions % count == 0
    ]
    return next((count for count in divisors if count >= target_count), divisors[-1])


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: ``count`` buckets on ``keys``, with ``hot`` keys salted across multiple buckets."""

    keys: Sequence[str]
    count: int
    hot: HotKeys = NO_HOT_KEYS

    @classmethod
    def from_json(cls, stored: Mapping[str, Any]) -> Buckets:
        return cls(stored["keys"], stored["count"], HotKeys(dict(stored["hot"])))

    def to_json(self) -> dict[str, Any]:
        return {
            "keys": list(self.keys),
            "count": self.count,
            "hot": list(self.hot.pieces.items()),
        }

    @property
    def _columns(self) -> list[str]:
        return [*self.keys, CELL] if self.hot else list(self.keys)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket columns. Not needed for rows read from the bucketed table."""
        if self.hot:
            df = with_salt(df).selectExpr(
                *map(quoted, df.columns), f"{self.hot.salt_sql(self.keys)} AS {CELL}"
            )
        return df.repartition(self.count, *self._columns)

    def join(
        self, bucketed_df: DataFrame, changes: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``changes``, which must have at most one row per key, without shuffling ``bucketed_df``."""
        if self.hot and how != "left":
            raise ValueError(f"a {how} join cannot be spread over hot keys")
        use_hash_join = (
            estimated_bytes(changes) <= self.count * _HASHED_BYTES_PER_BUCKET
        )
        if self.hot:
            changes = changes.selectExpr(
                "*",
                f"explode(sequence(0, {self.hot.pieces_sql(self.keys)} - 1)) AS {CELL}",
            )
        return bucketed_df.join(
            changes.hint("shuffle_hash" if use_hash_join else "merge"),
            self._columns,
            how,
        )

    def append(
        self, bucketed_df: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        """Append ``bucketed_df`` to the files in ``folder``. The ``partition_by`` column, if any, must come last."""
        spark = bucketed_df.sparkSession
        schema = bucketed_df.schema
        with (
            self._table(spark, schema, folder, partition_by) as table_name,
            session_settings(
                spark,
                _UNSORTED_WRITE_SETTINGS
                | (_WIDE_WRITE_SETTINGS if encoding.is_wide(schema) else {}),
            ),
            min_shuffle_partitions(spark, self.count),
        ):
            bucketed_df.write.insertInto(table_name)

    def read(self, spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
        """Read the bucketed rows in ``folder``. The hidden salt column, if any, follows the ``schema`` columns."""
        storage_schema = (
            StructType([*schema]).add(CELL, "integer") if self.hot else schema
        )
        with self._table(
            spark, storage_schema, folder, partition_by=None
        ) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _table(
        self,
        spark: SparkSession,
        schema: StructType,
        folder: str,
        partition_by: str | None,
    ) -> Iterator[str]:
        """Register an external table while a query is planned, since Spark only supports bucketing via the catalog."""
        table_name = f"broadsheet_buckets_{uuid.uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        option_pairs = [
            " ".join(map(text_literal, option))
            for option in encoding.parquet_options(schema).items()
        ]
        options_clause = f"OPTIONS ({', '.join(option_pairs)})" if option_pairs else ""
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {options_clause} {partition_clause}
            CLUSTERED BY ({format_column_list(self._columns)}) INTO {self.count} BUCKETS
            LOCATION {text_literal(files.qualify_path(spark, folder))}"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
