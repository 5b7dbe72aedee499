"""Pivot name/value rows into a fixed number of numbered column pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import format_column_list, quoted
from broadsheet.operators.limits import limit_per_key


def fill_slots(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    prefixes: Mapping[str, str],
    num_slots: int,
) -> DataFrame:
    """Pivot the first ``num_slots`` rows of each non-null key, sorted by ``order_by``, into a single row.

    ``prefixes`` maps an output prefix to the source column for ``<prefix>_1``, ``<prefix>_2`` and so on.
    Unused slots are null, and ``unplaced`` counts the overflow rows. Only rows assigned to a slot are
    collected, regardless of how many rows a key has.
    """
    slots_expr = f"sort_array(collect_list(struct(_slot, {format_column_list(dict.fromkeys(prefixes.values()))}))) AS _slots"
    slots_df = (
        limit_per_key(df, keys, order_by, num_slots, "_slot")
        .groupBy(*keys)
        .agg(F.expr(slots_expr))
    )
    overflow_df = (
        df.groupBy(*keys)
        .agg(F.expr(f"count(*) - {num_slots} AS unplaced"))
        .where("unplaced > 0")
    )
    slot_columns = [
        f"get(_slots, {slot}).{quoted(column)} AS {quoted(f'{prefix}_{slot + 1}')}"
        for prefix, column in prefixes.items()
        for slot in range(num_slots)
    ]
    return slots_df.join(overflow_df, list(keys), "left").selectExpr(
        *map(quoted, keys), *slot_columns, "coalesce(unplaced, 0) AS unplaced"
    )
