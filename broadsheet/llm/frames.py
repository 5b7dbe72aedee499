"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.fragments import quoted

# Session config: maximum number of narrow rows, such as ids, to broadcast to avoid shuffling the texts.
BROADCAST_ROWS_SETTING = "spark.broadsheet.broadcastRows"
_BROADCAST_ROWS = 500_000


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the integer id and the text, as ``doc_id`` and ``text``, to avoid column name collisions."""
    return docs.select(
        column(id_column).cast("bigint"), column(text_column).cast("string")
    ).toDF("doc_id", "text")


def with_numbered_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ... to avoid collisions with temporary ones, and append ``extra_columns``."""
    numbered_names = (f"c{index}" for index in range(len(docs.columns)))
    return docs.select("*", *extra_columns.values()).toDF(
        *numbered_names, *extra_columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that is not already in ``df``, ignoring case."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether broadcast joins are enabled and a materialized table of fixed-width rows fits the row limit."""
    spark = materialized_df.sparkSession
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS)))
    return (
        spark._jconf.autoBroadcastJoinThreshold() >= 0
        and materialized_df.count() <= max_rows
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint ``materialized_df`` as the build side of a join with texts: broadcast if allowed, else shuffle hash."""
    return (
        F.broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df.hint("shuffle_hash")
    )


def filter_by_ids(
    docs: DataFrame, id_column: str, ids_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against a materialized single-column table of ids."""
    join_key = unique_column_name(docs, "listed_id")
    return docs.join(
        broadcast_if_small(ids_df.toDF(join_key)),
        column(id_column) == F.col(join_key),
        how,
    )


def hash_sample(key: Column, rate: Column | float) -> Column:
    """Return a predicate that deterministically samples a ``rate`` fraction of keys, regardless of partitioning."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 48)) < rate * float(
        1 << 48
    )
