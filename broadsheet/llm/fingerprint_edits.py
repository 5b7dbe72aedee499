"""Measure fingerprint similarity on a corpus to calibrate a similarity threshold.

Each text is compared with the next document, which serves as an unrelated baseline, and with an edited copy whose
suffix is replaced by the prefix of that document. A good threshold lies between the two similarities.

The corpus is range-partitioned evenly, one range per task. The first row of each range is replicated to the previous
range and flagged as ``guest``, so every row's successor is in the same partition and the texts are shuffled only
once. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.fingerprints import OrderMinHash, add_fingerprints
from broadsheet.llm.frames import hash_sample, select_id_and_text
from broadsheet.operators.skew import SALT, with_salt
from broadsheet.session import shuffle_partitions

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1 << 20


def _place() -> Column:
    """Build a fixed-width string sort key that orders rows by id (nulls first), then text hash, then salt."""
    unsigned_id = F.coalesce("doc_id", F.lit(0)).bitwiseXOR(F.lit(-(1 << 63)))
    hex_fields = (
        F.lpad(F.hex(value), 16, "0")
        for value in (unsigned_id, F.xxhash64("text"), F.col(SALT))
    )
    return F.concat(F.col("doc_id").isNotNull().cast("int").cast("string"), *hex_fields)


def _sample_range_boundaries(keyed_df: DataFrame, n_ranges: int) -> list[str]:
    """Return the minimum sort key and the existing keys that split a bounded sample into ``n_ranges`` even ranges."""
    rate = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / max(keyed_df.count(), 1)
    sampled_keys = F.collect_list(
        F.when(hash_sample(F.col("place"), rate), F.col("place"))
    )
    min_key, sample = keyed_df.select(
        F.coalesce(F.min("place"), F.lit("")), F.sort_array(sampled_keys)
    ).first()
    return sorted(
        {
            min_key,
            *(
                sample[i * len(sample) // n_ranges]
                for i in range(1, n_ranges)
                if sample
            ),
        }
    )


def partition_by_range(texts: DataFrame) -> DataFrame:
    """Range-partition ``texts``, replicating the first row of each range to the previous range.

    Return ``doc_id``, ``text``, the sort key ``place``, the partition id ``range`` and the replica flag ``guest``.
    """
    spark = texts.sparkSession
    keyed_df = with_salt(texts).select("doc_id", "text", _place().alias("place"))
    bounds = _sample_range_boundaries(
        keyed_df,
        max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism),
    )
    range_starts = F.split(F.lit(",".join(bounds)), ",")

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(range_starts, index + stride) <= F.col("place"), index + stride
        ).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    replica_flags = F.when(
        F.col("place") == range_starts[F.col("home")], F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        keyed_df.withColumn("home", F.aggregate(strides, F.lit(0), advance_search))
        .withColumn("guest", F.explode_outer(replica_flags))
        .selectExpr(
            "doc_id",
            "text",
            "place",
            "guest",
            f"pmod(home - int(guest), {len(bounds)}) AS range",
        )
        .repartitionById(len(bounds), "range")
    )


def measure_edit_similarity(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    replaced_share: Fraction = Fraction(1, 4),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's fingerprint similarity to an edited copy of itself and to the next document.

    Each output row has ``doc_id``, ``n_chars``, the ``edited`` text, both fingerprints, ``near_edited`` and
    ``near_next``.

    The last ``replaced_share`` of a text's code points, rounded down, are replaced with the same number from the start
    of the next document in id order, or with that entire document if it is shorter. The last document wraps around
    to the first.

    Texts are never truncated, and null texts are treated as empty. Null ids sort first. Ties on id are broken by text
    hash, so all but one row in a group of duplicates are followed by an identical row. Other columns are ignored.
    Empty input produces an empty result.
    """
    if not 0 <= replaced_share <= 1:
        raise ValueError("the replaced share must be from 0 to 1")
    window = Window.partitionBy("range").orderBy("guest", "place")
    n_replaced = (
        f"n_chars * {replaced_share.numerator} DIV {replaced_share.denominator}"
    )
    return (
        add_fingerprints(
            partition_by_range(
                select_id_and_text(docs, id_column, text_column).fillna({"text": ""})
            ),
            scheme,
        )
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(window)
                for name in ("text", "fingerprint")
            }
        )
        .where("NOT guest")
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn(
            "edited",
            F.expr(
                f"concat(left(text, n_chars - {n_replaced}), left(next_text, {n_replaced}))"
            ),
        )
        .withColumn("edited_fingerprint", scheme.fingerprint(F.col("edited")))
        .select(
            *("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint"),
            scheme.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias(
                "near_edited"
            ),
            scheme.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias(
                "near_next"
            ),
        )
    )
