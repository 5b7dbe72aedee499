"""Hot key detection and salting for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and it
relies on input size, which is a poor predictor for fan-out joins. The operators therefore salt hot
keys explicitly. Sampling affects only how rows are partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import format_column_list
from broadsheet.operators.sizing import estimated_bytes, is_file_scan, is_small
from broadsheet.session import shuffle_partitions

SALT = "_mark"

_SAMPLE_BYTES_PER_TASK = 32 << 10
_MIN_SAMPLE_RATE = 0.001
_MIN_SAMPLE_HITS = 8
# A key is hot once it reaches a quarter of the average task load. It gets enough salt buckets to hash evenly.
_HOT_KEYS_PER_TASK = 4
_SPLITS_PER_TASK = 64


def with_salt(df: DataFrame) -> DataFrame:
    """Add the ``SALT`` column, a uniformly distributed row hash that is stable across task retries.

    A random salt would drop or duplicate rows after an executor failure. Rows read from Parquet are hashed
    by file name and row index, which also distinguishes exact duplicates. Other rows are hashed by content.
    """
    if SALT in df.columns:
        return df
    if is_file_scan(df):
        hash_columns = "_metadata.file_name, _metadata.row_index"
    else:
        hash_columns = format_column_list(
            name for name, dtype in df.dtypes if "map<" not in dtype
        )
    return df.selectExpr("*", f"xxhash64({hash_columns}) AS {SALT}")


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot keys, indexed by key hash. Other keys are not salted."""

    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def __or__(self, other: HotKeys) -> HotKeys:
        hashes = {*self.pieces, *other.pieces}
        return HotKeys(
            {
                key: max(self.pieces.get(key, 1), other.pieces.get(key, 1))
                for key in hashes
            }
        )

    def crossed_with(self, other: HotKeys) -> HotKeys:
        """Reduce the bucket counts of keys that ``other`` also salts, since the two counts multiply in a join."""
        min_buckets = {
            key: min(num_buckets, other.pieces.get(key, 1))
            for key, num_buckets in self.pieces.items()
        }
        return HotKeys(
            {
                key: math.ceil(num_buckets / math.sqrt(min_buckets[key]))
                for key, num_buckets in self.pieces.items()
            }
        )

    def pieces_sql(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for the salt bucket count of a row's key."""
        if not self:
            return "1"
        key_hash = f"xxhash64({format_column_list(keys)})"
        sorted_bucket_counts = sorted(
            self.pieces.items(), key=lambda item: (-item[1], item[0])
        )
        hash_literals = ", ".join(f"{key}L" for key, _ in sorted_bucket_counts)
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in sorted_bucket_counts
        )
        return f"coalesce(IF({key_hash} IN ({hash_literals}), map({map_entries})[{key_hash}], NULL), 1)"

    def salt_sql(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for a row's 0-based salt bucket, derived from its ``SALT`` column."""
        return f"CAST(pmod({SALT}, {self.pieces_sql(keys)}) AS INT)" if self else "0"


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` to find keys, including null, that are frequent enough to overload a task.

    Only the key columns are read. At most four keys per shuffle partition can be hot, so the result
    does not grow with the data.
    """
    if is_small(df):
        return NO_HOT_KEYS
    num_partitions = shuffle_partitions(df.sparkSession)
    max_hot_keys = num_partitions * _HOT_KEYS_PER_TASK
    sample_rate = min(
        1.0,
        max(
            num_partitions * _SAMPLE_BYTES_PER_TASK / estimated_bytes(df),
            _MIN_SAMPLE_RATE,
        ),
    )
    sample_df = df.selectExpr(
        f"xxhash64({format_column_list(keys)}) AS key_hash"
    ).sample(sample_rate, seed=0)
    key_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    sample_size = key_counts.pop(None, 0)
    return HotKeys(
        {
            key: min(
                count,
                math.ceil(count / sample_size * num_partitions * _SPLITS_PER_TASK),
            )
            for key, count in key_counts.items()
            if count >= max(sample_size / max_hot_keys, _MIN_SAMPLE_HITS)
        }
    )
