"""Equi-joins that salt hot keys across many tasks. Null keys never match, and duplicate keys multiply rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.errors import SchemaError
from broadsheet.functions.fragments import quoted
from broadsheet.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    fits_measured_broadcast,
)
from broadsheet.operators.skew import (
    SALT,
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    with_salt,
)

CELL = "_cell"

# Measuring a lookup table's size is worth an extra job only if the other side is this many times larger.
_SIZE_RATIO_THRESHOLD = 4


class JoinGrid:
    """A salted join on ``keys`` that splits each hot key across a grid of cells.

    A key with ``a`` salt buckets on the left and ``b`` on the right has ``a * b`` cells. A left row is
    replicated across one grid row and a right row across one grid column, so each pair is joined in
    exactly one cell. Any other key has a single cell and its rows are not replicated.
    """

    def __init__(
        self,
        keys: Sequence[str],
        left_hot: HotKeys = NO_HOT_KEYS,
        right_hot: HotKeys = NO_HOT_KEYS,
    ):
        self.keys = list(keys)
        self.left_hot = left_hot.crossed_with(right_hot)
        self.right_hot = right_hot.crossed_with(left_hot)

    @property
    def cell_keys(self) -> list[str]:
        """The join keys for the DataFrames returned by ``place``."""
        return [*self.keys, CELL] if self.left_hot or self.right_hot else self.keys

    @property
    def cells(self) -> HotKeys:
        """The number of cells for each hot key."""
        left_buckets = self.left_hot.pieces
        right_buckets = self.right_hot.pieces
        return HotKeys(
            {
                key: left_buckets.get(key, 1) * right_buckets.get(key, 1)
                for key in {*left_buckets, *right_buckets}
            }
        )

    def place(self, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign the rows of both sides to grid cells, replicating them as needed."""
        if self.left_hot or self.right_hot:
            if left.select(*self.keys).dtypes != right.select(*self.keys).dtypes:
                raise SchemaError(
                    f"the join keys {', '.join(self.keys)} must have equal types on both sides"
                )
            height = self.left_hot.pieces_sql(self.keys)
            width = self.right_hot.pieces_sql(self.keys)
            left_salt = self.left_hot.salt_sql(self.keys)
            right_salt = self.right_hot.salt_sql(self.keys)
            left_cell_expr = (
                f"explode(sequence({left_salt} * {width}, ({left_salt} + 1) * {width} - 1))"
                if self.right_hot
                else left_salt
            )
            right_cell_expr = (
                f"explode(sequence({right_salt}, {height} * {width} - 1, {width}))"
                if self.left_hot
                else right_salt
            )
            left = (with_salt(left) if self.left_hot else left).selectExpr(
                "*", f"{left_cell_expr} AS {CELL}"
            )
            right = (with_salt(right) if self.right_hot else right).selectExpr(
                "*", f"{right_cell_expr} AS {CELL}"
            )
        return _drop_salt(left), _drop_salt(right)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``left.join(right, keys, how)``.

        ``how`` is ``inner`` or ``left``; ``semi`` and ``anti`` are also supported if the right has no hot keys.
        For a left join, each key in ``right_hot`` must occur in ``right``, which holds if it was detected there.
        """
        if how not in (
            ("inner", "left") if self.right_hot else ("inner", "left", "semi", "anti")
        ):
            raise ValueError(f"a {how} join cannot be spread over these hot keys")
        left, right = self.place(left, right)
        if how == "left" and self.right_hot:
            # A replicated left row that is unmatched in one cell has matches in the others, unless its
            # key is null: then it never matches, and only its first replica is kept.
            width = self.right_hot.pieces_sql(self.keys)
            has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in self.keys)
            joined_df = left.join(
                right.selectExpr("*", "true AS _matched"), self.cell_keys, how
            )
            filtered_df = joined_df.where(
                f"_matched OR {width} = 1 OR (({has_null_key}) AND {CELL} % {width} = 0)"
            )
            return filtered_df.drop(CELL, "_matched")
        joined_df = left.join(right, self.cell_keys, how)
        return joined_df.drop(CELL) if CELL in self.cell_keys else joined_df


def _drop_salt(df: DataFrame) -> DataFrame:
    return df.drop(SALT) if SALT in df.columns else df


def _exceeds_size_ratio(large_df: DataFrame, lookup_df: DataFrame) -> bool:
    return estimated_bytes(large_df) > _SIZE_RATIO_THRESHOLD * estimated_bytes(
        lookup_df
    )


def skew_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table with a lookup table that has few rows per key.

    A lookup table that is estimated or measured to be small is broadcast to avoid shuffling ``large_df``.
    Otherwise the hot keys of ``large_df`` are salted. If it is expensive to compute, pass as ``profile`` a
    table that is cheap to read and has the same hot keys, such as its source.
    """
    if fits_broadcast(lookup_df) or (
        _exceeds_size_ratio(large_df, lookup_df) and fits_measured_broadcast(lookup_df)
    ):
        return large_df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = find_hot_keys(large_df if profile is None else profile, keys)
    return JoinGrid(keys, left_hot=hot_keys).join(large_df, lookup_df, how)


def fanout_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join in which either side may have hot keys."""
    return JoinGrid(keys, find_hot_keys(left, keys), find_hot_keys(right, keys)).join(
        left, right, how
    )


def select_join_columns(
    df: DataFrame, on: Mapping[str, str], columns: Mapping[str, str]
) -> DataFrame:
    """Select and alias the join keys and requested columns. Both mappings go from alias to column name in ``df``."""
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(alias)}"
            for alias, name in {**on, **columns}.items()
        )
    )


def enrich(
    df: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``dimension`` and append the selected dimension columns.

    ``on`` maps the join keys of ``df`` to those of the dimension, and ``columns`` maps each new column name
    to its source column in the dimension; a source column may be used more than once.
    """
    joined_df = skew_join(
        df, select_join_columns(dimension, on, columns), list(on), how
    )
    return joined_df.selectExpr(*map(quoted, [*df.columns, *columns]))
