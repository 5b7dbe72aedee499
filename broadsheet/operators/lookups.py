"""Update columns from a lookup table, like an UPDATE with a correlated subquery.

Both lookup operators return every input row exactly once. Unmatched rows have their existing values
overwritten with null. Lookup columns are matched to the target by name and added if missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import format_column_list, quoted, text_literal
from broadsheet.operators.joins import skew_join
from broadsheet.operators.limits import limit_per_key


def _restore_column_order(df: DataFrame, updated_df: DataFrame) -> DataFrame:
    """Reorder the columns of ``updated_df`` to match ``df``, with new columns last."""
    column_names = {name.lower(): name for name in [*df.columns, *updated_df.columns]}
    return updated_df.selectExpr(*map(quoted, column_names.values()))


def _overwrite_columns(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Replace or add the non-key columns from ``lookup_df``, which must have one row per key."""
    return skew_join(df.drop(*lookup_df.drop(*keys).columns), lookup_df, keys, "left")


def combine_scalar_lookups(
    keys: Sequence[str], *lookup_dfs: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the lookups merged into one row per key, and a uniqueness check to apply after joining them.

    With the check applied, evaluating a value fails if its key has multiple lookup rows, even identical ones.
    """
    aggregated_lookups, checked_columns = {}, {}
    for index, lookup_df in enumerate(lookup_dfs):
        count_column, columns = f"_matches{index}", [
            name for name in lookup_df.columns if name not in keys
        ]
        first_exprs = (
            F.expr(f"first({quoted(name)}) AS {quoted(name)}") for name in columns
        )
        aggregated_lookups[count_column] = lookup_df.groupBy(*keys).agg(
            F.expr(f"count(*) AS {count_column}"), *first_exprs
        )
        error_message = text_literal(
            f"several rows supply {', '.join(columns)} for key "
        )
        error_expr = f"raise_error(concat({error_message}, CAST(struct({format_column_list(keys)}) AS STRING)))"
        checked_columns.update(
            {
                name: F.expr(f"IF({count_column} > 1, {error_expr}, {quoted(name)})")
                for name in columns
            }
        )
    combined_df = reduce(
        lambda left, right: left.join(right, list(keys), "full"),
        aggregated_lookups.values(),
    )
    return combined_df, lambda joined_df: joined_df.withColumns(checked_columns).drop(
        *aggregated_lookups
    )


def lookup_scalar(
    df: DataFrame, keys: Sequence[str], *lookup_dfs: DataFrame
) -> DataFrame:
    """Update ``df`` with the non-key columns from the single matching row of each lookup.

    Evaluating a value fails if its key has multiple rows in that lookup, even identical ones. Duplicate keys
    that don't appear in ``df`` are ignored. The lookups are independent of each other, but are merged
    first so that ``df`` is joined only once.
    """
    combined_df, check_uniqueness = combine_scalar_lookups(keys, *lookup_dfs)
    return _restore_column_order(
        df, check_uniqueness(_overwrite_columns(df, keys, combined_df))
    )


def lookup_first(
    df: DataFrame,
    keys: Sequence[str],
    lookup_df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Set all ``columns`` from the first matching lookup row, ordered by the SQL expressions ``order_by``."""
    first_match_df = limit_per_key(
        lookup_df, keys, order_by, place="_place"
    ).selectExpr(*map(quoted, [*keys, *columns]))
    return _restore_column_order(df, _overwrite_columns(df, keys, first_match_df))
