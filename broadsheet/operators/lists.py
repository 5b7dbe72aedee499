"""Build and parse ordered lists stored as delimited strings, such as ``|7|7|12|``.

Null and empty entries are skipped, duplicates are kept, and nothing is escaped. The leading and
trailing delimiters ensure that a search for ``|7|`` matches whole entries only.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted, text_literal
from broadsheet.operators.ordered import OrderedGroups, RunningSum

DELIMITER = "|"


def _list_entry_expr(column: str) -> str:
    return f"nullif(CAST({quoted(column)} AS STRING), '')"


def delimited_lists(
    df: DataFrame,
    keys: Sequence[str],
    list_columns: Mapping[str, str],
    order_by: Sequence[str],
    count_column: str | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Aggregate to one row per key with several identically ordered lists, each wrapped in delimiters.

    ``list_columns`` maps each output column to its source column; an empty list is two delimiters.
    ``order_by`` holds ascending SQL sort expressions, and ties are broken by entry value. If duplicate rows
    were pre-aggregated, ``count_column`` names their count, so they are collected and sorted only once.

    Each list is a single value and must fit in memory. Use ``paged_lists`` if it might not.
    """
    delimiter_sql = text_literal(delimiter)
    struct_fields = [
        *(f"{sort_expr} AS order{i}" for i, sort_expr in enumerate(order_by)),
        *(
            f"{_list_entry_expr(column)} AS entry{i}"
            for i, column in enumerate(list_columns.values())
        ),
    ]
    if count_column:
        struct_fields.append(f"CAST({quoted(count_column)} AS INT) AS repeats")
        entries_template = "transform(_members, m -> repeat(m.entry{i} || {mark}, m.repeats - 1) || m.entry{i})"
    else:
        entries_template = "_members.entry{i}"
    collected_df = df.groupBy(*keys).agg(
        F.expr(
            f"sort_array(collect_list(struct({', '.join(struct_fields)}))) AS _members"
        )
    )
    list_exprs = (
        f"array_join({entries_template.format(i=i, mark=delimiter_sql)}, {delimiter_sql})"
        for i in range(len(list_columns))
    )
    return collected_df.selectExpr(
        *map(quoted, keys),
        *(
            f"concat({delimiter_sql}, {expr}, {delimiter_sql}) AS {quoted(name)}"
            for name, expr in zip(list_columns, list_exprs)
        ),
    )


def list_agg(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order_by: Sequence[str],
    output_column: str,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Build one list per key like ``delimited_lists``, but without outer delimiters. Empty lists are null."""
    wrapped_df = delimited_lists(
        df, keys, {output_column: column}, order_by, delimiter=delimiter
    )
    return wrapped_df.withColumn(
        output_column,
        F.expr(f"nullif({_strip_delimiters_expr(output_column, delimiter)}, '')"),
    )


def paged_lists(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order_by: Sequence[str],
    output_column: str,
    page_size: int,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Paginate each group's list by ``page_size``, returning the keys, ``page_no``, ``entries`` and the list.

    No task has to hold or sort an entire large group, so groups may be of any size.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    delimiter_sql = text_literal(delimiter)
    non_empty_df = df.where(f"CAST({quoted(column)} AS STRING) != ''")
    numbered_df = OrderedGroups(
        non_empty_df, keys, [*order_by, quoted(column)]
    ).annotate(non_empty_df, _entry_no=RunningSum())
    page_expr = f"sort_array(collect_list(struct(_entry_no, CAST({quoted(column)} AS STRING) AS entry))).entry"
    return numbered_df.groupBy(
        *keys, F.expr(f"(_entry_no - 1) DIV {page_size} + 1 AS page_no")
    ).agg(
        F.expr("CAST(count(*) AS INT) AS entries"),
        F.expr(
            f"concat({delimiter_sql}, array_join({page_expr}, {delimiter_sql}), {delimiter_sql}) AS {quoted(output_column)}"
        ),
    )


def _strip_delimiters_expr(column: str, delimiter: str) -> str:
    return f"substring({quoted(column)}, {len(delimiter) + 1}, char_length({quoted(column)}) - {2 * len(delimiter)})"


def split_list(column: str, delimiter: str = DELIMITER) -> Column:
    """Parse a delimiter-wrapped list into an array, preserving empty entries."""
    stripped_expr = _strip_delimiters_expr(column, delimiter)
    return F.expr(
        f"IF({stripped_expr} != '', split({stripped_expr}, {text_literal(re.escape(delimiter))}, -1), array())"
    )
