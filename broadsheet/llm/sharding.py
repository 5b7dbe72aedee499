"""Assign rows to shards with a consistent-hashing lookup table (Maglev hashing, Eisenbud et al. 2016).

Each shard has its own permutation of the table's slots and claims its first free slot in round-robin order. Shards
are therefore balanced to within one round, and adding or removing a shard moves few keys between the others.
The table size is configurable. The table is broadcast, so rows are assigned in built-in Spark SQL without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, unique_column_name

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def preferences(shard: str, num_slots: int) -> Iterator[int]:
    """Yield all slots in preference order for ``shard``. ``num_slots`` is prime, so any stride visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    stride = int.from_bytes(digest[8:16], "big") % (num_slots - 1) + 1
    return ((offset + step * stride) % num_slots for step in range(num_slots))


@dataclass(frozen=True)
class ShardTable:
    """A Maglev lookup table: ``shards`` holds the sorted shard names and ``owners`` maps each slot to a shard index."""

    shards: tuple[str, ...]
    owners: tuple[int, ...]

    @classmethod
    def build(
        cls, shards: Iterable[str] | Mapping[str, int], num_slots: int = DEFAULT_SLOTS
    ) -> ShardTable:
        """Build a lookup table. ``num_slots`` must be prime and should be on the order of 100 times the shard count.

        Pass a mapping of weights to set how many slots each shard claims per round. Shard order does not matter.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or min(weights.values()) < 1:
            raise ValueError(
                "there must be at least one shard, and every weight must be positive"
            )
        if not sum(weights.values()) <= num_slots <= MAX_SLOTS or not _is_prime(
            num_slots
        ):
            raise ValueError(
                f"the size must be a prime from the sum of the weights to {MAX_SLOTS}"
            )
        names, owners = sorted(weights), {}
        permutations = [preferences(name, num_slots) for name in names]
        fill_order = [
            index for index, name in enumerate(names) for _ in range(weights[name])
        ]
        for index in islice(cycle(fill_order), num_slots):
            owners[next(slot for slot in permutations[index] if slot not in owners)] = (
                index
            )
        return cls(tuple(names), tuple(owners[slot] for slot in range(num_slots)))

    @classmethod
    def numbered(cls, count: int, num_slots: int = DEFAULT_SLOTS) -> ShardTable:
        """Build a table of ``count`` equally weighted shards, numbered from ``shard-00000``."""
        return cls.build((f"shard-{number:05d}" for number in range(count)), num_slots)

    def moved_share(self, other: ShardTable) -> float:
        """Return the fraction of keys that ``other``, a table of the same size, assigns to a different shard."""
        pairs = zip(self.owners, other.owners, strict=True)
        return sum(self.shards[old] != other.shards[new] for old, new in pairs) / len(
            self.owners
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``slot`` and its ``shard``."""
        owners = F.from_json(F.lit(json.dumps(self.owners)), "array<int>")
        names = F.from_json(F.lit(json.dumps(self.shards)), "array<string>")
        slots = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        return slots.select(
            F.col("slot").cast("bigint"), names[F.col("owner")].alias("shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to ``df`` based on the hash of ``keys``.

    Only the key columns are read, so texts may be null, empty or of any length. Equal keys map to the same shard,
    and null is a valid key. Each input row yields exactly one output row, including duplicates. Existing ``slot`` and
    ``shard`` columns are overwritten, all other columns are preserved, and empty input gives empty output.
    """
    slot_col = unique_column_name(df, "table_slot")
    shard_col = unique_column_name(df, "table_shard")
    # Hash keys as strings so that widening an integer key does not reassign any rows.
    key_hash = F.xxhash64(*(column(key).cast("string") for key in keys))
    lookup = F.broadcast(table.to_frame(df.sparkSession).toDF(slot_col, shard_col))
    joined = df.join(
        lookup, F.pmod(key_hash, F.lit(len(table.owners))) == F.col(slot_col)
    )
    return joined.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(
    df: DataFrame, table: ShardTable, folder: str, keys: Sequence[str] = ("doc_id",)
) -> None:
    """Write ``df`` to a new ``folder`` as Parquet, partitioned by shard. Large shards are split across several files.

    Rows are assigned by ``assign_shards``, so all are written, including nulls and duplicates. Empty input produces a
    folder with no partitions. The write fails if ``folder`` already exists.
    """
    assign_shards(df, table, keys).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(folder)
