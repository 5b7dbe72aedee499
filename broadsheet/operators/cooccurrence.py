"""Exact item co-occurrence counts over baskets, computed without materializing a row per pair."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from broadsheet.operators import kernels


def _count_pairs_by_item(baskets: DataFrame) -> DataFrame:
    partial_counts = baskets.select("items").mapInArrow(
        kernels.partner_counts, "item int, partners array<int>, shared array<int>"
    )
    return partial_counts.repartition("item").sortWithinPartitions("item")


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with its co-occurring ``partners``, itself included, and their ``shared`` basket counts."""
    return _count_pairs_by_item(baskets).mapInArrow(
        kernels.partner_totals, "item int, partners array<int>, shared array<bigint>"
    )


def top_cooccurrences(baskets: DataFrame, keep: int) -> DataFrame:
    """For each ``item``, return the ``keep`` other items that co-occur with it most often.

    ``baskets`` has an ``items`` column of distinct integers. The result has ``item``, the 1-based rank ``place``,
    ``partner`` and the basket count ``shared``; ties go to the lower partner id.

    A self-join would shuffle a number of rows quadratic in basket size. Instead, each task pre-aggregates its own
    baskets and emits one sparse vector per item, so a popular item costs no more to shuffle than any other.
    """
    if keep < 1:
        raise ValueError("keep must be positive")
    return _count_pairs_by_item(baskets).mapInArrow(
        partial(kernels.best_partners, keep=keep),
        "item int, place int, partner int, shared bigint",
    )
