"""Window functions over ordered groups of any size, up to a whole table.

A standard window sorts each group in a single task. Here large groups are range-partitioned into
slices and the window is evaluated per slice. Values needed from other slices (their totals, or the
adjacent row) come from a summary with one row per slice. Slice boundaries are sampled and affect
only load balancing, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from broadsheet.functions.fragments import format_column_list, quoted
from broadsheet.operators.sizing import is_small
from broadsheet.operators.skew import SALT, with_salt
from broadsheet.session import shuffle_partitions

SLICE = "_slice"

_SLICES_PER_TASK = 16
_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 16
# Duplicate boundaries merge their slices. Above this many, another sort field is used to distinguish them.
_MAX_DUPLICATE_BOUNDS = 3


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and then combined. Every method returns SQL."""

    def within(self, window: str) -> str:
        """Return the window expression over the rows of one slice."""

    def summary(self, sort_key: str) -> str:
        """Return the per-slice aggregate that other slices depend on; ``sort_key`` is a struct expression."""

    def carried(self, summary: str, window: str) -> str:
        """Return the value carried into a slice from the summaries of the group's other slices."""

    def combine(self, local_value: str, carry_value: str) -> str:
        """Return the final value; ``carry_value`` is null for a group that was not split."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null ``value``, including the current row. Counts rows by default."""

    value: str = "1"

    def within(self, window: str) -> str:
        return f"sum({self.value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def carried(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def combine(self, local_value: str, carry_value: str) -> str:
        return f"{local_value} + coalesce({carry_value}, 0)"


@dataclass(frozen=True)
class Lag:
    """The previous row's ``value``, or null for a group's first row. The sort order must have no ties."""

    value: str
    _shift = "lag"
    _edge = "max_by"

    def within(self, window: str) -> str:
        return f"{self._shift}(named_struct('value', {self.value})) OVER ({window})"

    def summary(self, sort_key: str) -> str:
        return f"{self._edge}(named_struct('value', {self.value}), {sort_key})"

    def carried(self, summary: str, window: str) -> str:
        return f"{self._shift}({summary}) OVER ({window})"

    def combine(self, local_value: str, carry_value: str) -> str:
        return f"coalesce({local_value}, {carry_value}).value"


class Lead(Lag):
    """The next row's ``value``, or null for a group's last row. The sort order must have no ties."""

    _shift = "lead"
    _edge = "min_by"


def nulls_last(column: str) -> list[str]:
    """Return sort expressions that order ``column`` ascending with nulls last."""
    return [f"{quoted(column)} IS NULL", quoted(column)]


def slice_count(df: DataFrame) -> int:
    """Return the number of slices needed to balance tasks. This also bounds the size of slice summaries."""
    return min(shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK, _MAX_SLICES)


def _struct_expr(exprs: Sequence[str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'f{index}', {expr}" for index, expr in enumerate(exprs))
        + ")"
    )


def _trim_boundary_fields(boundaries: pa.StructArray) -> pa.StructArray:
    """Keep only the leading fields needed to distinguish the boundaries, to avoid reading the rest."""
    fields, prefixes = [], [()] * len(boundaries)
    for values in boundaries.flatten():
        fields.append(values)
        prefixes = [(*prefix, value) for prefix, value in zip(prefixes, values)]
        if max(Counter(prefixes).values(), default=0) <= _MAX_DUPLICATE_BOUNDS:
            break
    return pa.StructArray.from_arrays(
        fields, fields=list(boundaries.type)[: len(fields)]
    )


def _compute_carry_values(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[WindowMeasure],
) -> DataFrame:
    """Return one row per group and slice, keyed by ``_key<i>``, with each measure's carry value in ``_carried<i>``."""
    # Without keys, partition by a constant: Spark warns about an empty PARTITION BY even for so few rows.
    cross_slice_window = (
        f"PARTITION BY {format_column_list(keys) or f'{SLICE} < 0'} ORDER BY {SLICE}"
    )
    summary_exprs = []
    output_exprs = [f"{quoted(key)} AS _key{i}" for i, key in enumerate([*keys, SLICE])]
    for i, measure in enumerate(measures):
        summary_exprs.append(
            F.expr(f"{measure.summary(_struct_expr(order_by))} AS _summary{i}")
        )
        output_exprs.append(
            f"{measure.carried(f'_summary{i}', cross_slice_window)} AS _carried{i}"
        )
    return sliced_df.groupBy(*keys, SLICE).agg(*summary_exprs).selectExpr(*output_exprs)


def apply_sliced_window(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
    split_condition: str = "true",
) -> DataFrame:
    """Add a column per measure, ordering each group by the ``SLICE`` column and then ``order_by``.

    ``split_condition`` is a SQL predicate matching the groups that may span several slices. Their slice count
    must be bounded by session settings, not by data size, so that the summary is safe to broadcast.
    """
    slice_window = f"PARTITION BY {format_column_list([*keys, SLICE])} ORDER BY {', '.join(order_by)}"
    window_exprs = ["*"]
    output_exprs = [quoted(name) for name in sliced_df.columns if name != SLICE]
    for i, (name, measure) in enumerate(measures.items()):
        window_exprs.append(f"{measure.within(slice_window)} AS _within{i}")
        output_exprs.append(
            f"{measure.combine(f'_within{i}', f'_carried{i}')} AS {quoted(name)}"
        )

    carry_df = _compute_carry_values(
        sliced_df.where(split_condition), keys, order_by, list(measures.values())
    )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> _key{i}" for i, key in enumerate([*keys, SLICE])
    )
    return (
        sliced_df.selectExpr(*window_exprs)
        .join(F.broadcast(carry_df), F.expr(join_condition), "left")
        .selectExpr(*output_exprs)
    )


class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by the SQL expressions ``order_by``, ascending, nulls first.

    Without keys the whole table is one group. ``profile`` is sampled to choose slice boundaries: pass the
    table itself or, if that is expensive to compute, a cheaper one with the same large groups. Ties are
    resolved deterministically by ``tie_breakers``, which may be wide because only their hash is sampled.
    """

    def __init__(
        self,
        profile: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        tie_breakers: Sequence[str] = (),
    ):
        order_by = (
            [*order_by, f"xxhash64({', '.join(tie_breakers)})"]
            if tie_breakers
            else order_by
        )
        self._keys = list(keys)
        self._order_by = [*order_by, *tie_breakers]
        self._group = f"xxhash64({format_column_list(keys)})" if keys else "0L"
        # Range partitioning key: group, sort order, then salt, so that even a run of equal rows can be split.
        self._place = [self._group, *order_by, SALT]
        self._cut_groups: list[int] = []
        if not (keys and is_small(profile)):
            self._choose_cuts(profile)

    def _choose_cuts(self, profile: DataFrame) -> None:
        """Use every n-th row of a sorted sample as a boundary if the row n positions earlier is in the same group."""
        step = _SAMPLES_PER_SLICE
        sample_rate = min(1.0, slice_count(profile) * step / max(profile.count(), 1))
        sample_df = with_salt(profile).sample(sample_rate, seed=0)
        boundaries_df = sample_df.selectExpr(
            f"sort_array(collect_list({_struct_expr(self._place)})) AS places"
        ).selectExpr(
            f"filter(places, (place, i) -> i % {step} = 0 AND place.f0 = get(places, i - {step}).f0) AS cuts"
        )
        # Collect the boundaries once so that every scan of the table is sliced identically.
        boundaries = _trim_boundary_fields(boundaries_df.toArrow()["cuts"][0].values)
        self._place = self._place[: boundaries.type.num_fields]
        self._cut_groups = boundaries.field(0).to_pylist()
        schema = StructType().add(
            "cuts",
            ArrayType(
                boundaries_df.schema["cuts"].dataType.elementType[: len(self._place)]
            ),
        )
        boundaries_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}
        )
        self._cuts = profile.sparkSession.createDataFrame(boundaries_table, schema)

    def _with_slices(self, df: DataFrame, split_condition: str) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before the row, using an unrolled binary search."""
        search_exprs = [
            f"IF({split_condition}, {_struct_expr(self._place)}, NULL) AS _place"
        ]
        index_expr = "0"
        for bit in reversed(range(len(self._cut_groups).bit_length())):
            stride = 1 << bit
            search_exprs.append(
                f"{index_expr} + IF(_place >= get(_cuts, {index_expr} + {stride - 1}), {stride}, 0) AS _found{bit}"
            )
            index_expr = f"_found{bit}"
        indexed_df = (
            with_salt(df)
            .withColumn("_cuts", self._cuts.scalar())
            .selectExpr("*", *search_exprs)
        )
        return indexed_df.selectExpr(
            *map(quoted, df.columns), f"{index_expr} AS {SLICE}"
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. ``df`` is read twice, so it must be deterministic."""
        if not self._cut_groups:
            window = f"PARTITION BY {format_column_list(self._keys) or 'true'} ORDER BY {', '.join(self._order_by)}"
            measure_exprs = (
                f"{m.combine(m.within(window), 'NULL')} AS {quoted(name)}"
                for name, m in measures.items()
            )
            return df.selectExpr("*", *measure_exprs)
        split_condition = f"{self._group} IN ({', '.join(f'{group_hash}L' for group_hash in sorted(set(self._cut_groups)))})"
        return apply_sliced_window(
            self._with_slices(df, split_condition),
            self._keys,
            self._order_by,
            measures,
            split_condition,
        )
