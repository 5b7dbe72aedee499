"""Set similarity join using locality-sensitive hashing (LSH) to avoid comparing all pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import JoinGrid, fanout_join, skew_join
from broadsheet.operators.skew import find_hot_keys
from broadsheet.sources.scratch import materialize

_MAX_SIGNATURE_ITEMS = 6
# If any bucket has more sets than this, the buckets are subdivided before generating candidate pairs.
_LARGE_BUCKET_THRESHOLD = 64


def choose_signature_params(
    min_size: int, threshold: Fraction, miss_rate: float
) -> tuple[int, int]:
    """Return the signature size and number of signatures for a false negative rate of at most ``miss_rate``.

    A signature is a set's first ``k`` items under a random permutation (bottom-k MinHash). Two sets with
    intersection size ``i`` and union size ``u`` collide with probability ``C(i, k) / C(u, k)``, which is
    lowest for the smallest sets.
    """
    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    k = min(_MAX_SIGNATURE_ITEMS, min_overlap)
    collision_prob = math.prod(
        (min_overlap - i) / (min_overlap / threshold - i) for i in range(k)
    )
    return k, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )


def _prefix_filter_items(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's least frequent items, keeping just enough that any two similar sets share one."""
    items_df = materialize(
        sets_df.selectExpr("set_id", "size(items) AS size", "explode(items) AS item"),
        "crowded_items",
    )
    item_counts_df = skew_join(items_df, items_df.groupBy("item").count(), ["item"])
    ranked_df = item_counts_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY set_id ORDER BY count, item) - 1 AS rarer"
    )
    prefix_condition = (
        f"(size - rarer) * {threshold.denominator}L >= size * {threshold.numerator}L"
    )
    return ranked_df.where(prefix_condition).select("set_id", "item")


def candidate_buckets(
    sets_df: DataFrame, min_size: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return ``signature``, ``set_id`` and ``size`` rows in which similar sets very likely share a signature.

    Sets that share only frequent items can produce oversized buckets. In that case, buckets are subdivided by
    each set's least frequent items (prefix filtering), which separates such sets without losing similar pairs.
    """
    k, num_signatures = choose_signature_params(min_size, threshold, miss_rate)
    hashed_df = sets_df.selectExpr(
        "set_id", "items", f"explode(sequence(1, {num_signatures})) AS draw"
    ).selectExpr(
        f"xxhash64(slice(sort_array(transform(items, item -> xxhash64(draw, item))), 1, {k})) AS signature",
        "set_id",
        "size(items) AS size",
    )
    signatures_df = materialize(hashed_df, "signatures")
    bucket_sizes_df = signatures_df.groupBy("signature").count().where("count > 1")
    buckets_df = materialize(
        skew_join(signatures_df, bucket_sizes_df, ["signature"]), "buckets"
    )
    if buckets_df.where(f"count > {_LARGE_BUCKET_THRESHOLD}").isEmpty():
        return buckets_df.drop("count")
    prefix_items_df = _prefix_filter_items(
        sets_df.join(buckets_df, "set_id", "semi"), threshold
    )
    sub_buckets_df = buckets_df.join(prefix_items_df, "set_id").selectExpr(
        "xxhash64(signature, item) AS signature", "set_id", "size"
    )
    return materialize(sub_buckets_df, "buckets")


def _similar_distinct_sets(
    sets_df: DataFrame, min_size: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    signatures_df = candidate_buckets(sets_df, min_size, threshold, miss_rate)
    hot_keys = find_hot_keys(signatures_df, ["signature"])
    numerator = threshold.numerator
    denominator = threshold.denominator
    candidates_df = (
        JoinGrid(["signature"], hot_keys, hot_keys)
        .join(
            signatures_df.toDF("signature", "set_a", "size_a"),
            signatures_df.toDF("signature", "set_b", "size_b"),
        )
        .where(
            f"set_a < set_b AND least(size_a, size_b) * {denominator}L >= greatest(size_a, size_b) * {numerator}L"
        )
        .select("set_a", "set_b")
        .distinct()
    )
    set_items_df = sets_df.select("set_id", "items")
    return (
        candidates_df.join(set_items_df.toDF("set_a", "items_a"), "set_a")
        .join(set_items_df.toDF("set_b", "items_b"), "set_b")
        .selectExpr(
            "set_a",
            "set_b",
            "size(array_intersect(items_a, items_b)) AS shared",
            "size(items_a) + size(items_b) - shared AS combined",
        )
        .where(f"shared * {denominator}L >= combined * {numerator}L")
    )


def similar_sets(
    sets_df: DataFrame, min_size: int, threshold: Fraction, miss_rate: float = 0.01
) -> DataFrame:
    """Find owner pairs whose sets have at least ``min_size`` items and Jaccard similarity >= ``threshold``.

    ``sets_df`` has one row per ``owner`` with an array of distinct ``items``. The result has
    ``owner_a < owner_b``, the intersection size ``shared`` and the ``similarity``, both exact.

    Identical sets are deduplicated before the search, and their owners are always matched. Other candidates
    come from LSH signatures, which miss a pair right at the threshold with probability ``miss_rate`` and more
    similar pairs far less often. Buckets are never truncated: large ones are subdivided and spread across tasks.
    """
    if min_size < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "min_size must be positive, and threshold and miss_rate between 0 and 1"
        )
    eligible_df = sets_df.where(f"size(items) >= {min_size}").selectExpr(
        "owner", "sort_array(items) AS items"
    )
    owner_sets_df = materialize(eligible_df, "sets")
    grouped_df = owner_sets_df.groupBy("items").agg(
        F.expr("min(owner) AS set_id"), F.expr("count(*) AS owners")
    )
    distinct_sets_df = materialize(grouped_df, "distinct_sets")

    self_matches_df = distinct_sets_df.where("owners > 1").selectExpr(
        "set_id", "set_id", "size(items)", "size(items)"
    )
    matches_df = materialize(
        _similar_distinct_sets(distinct_sets_df, min_size, threshold, miss_rate).union(
            self_matches_df
        ),
        "matches",
    )

    matched_ids_df = matches_df.selectExpr(
        "explode(array(set_a, set_b)) AS set_id"
    ).distinct()
    owners_df = skew_join(
        owner_sets_df,
        distinct_sets_df.join(matched_ids_df, "set_id", "semi"),
        ["items"],
    ).select("set_id", "owner")
    owners_df = materialize(owners_df, "set_owners")
    with_first_owner_df = fanout_join(
        matches_df, owners_df.toDF("set_a", "first"), ["set_a"]
    )
    return (
        fanout_join(with_first_owner_df, owners_df.toDF("set_b", "second"), ["set_b"])
        .where("set_a != set_b OR first < second")
        .selectExpr(
            "least(first, second) AS owner_a",
            "greatest(first, second) AS owner_b",
            "CAST(shared AS BIGINT) AS shared",
            "shared / combined AS similarity",
        )
    )
