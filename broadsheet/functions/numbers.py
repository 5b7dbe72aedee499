"""Exact arithmetic for chunk and batch ids, and strict validation of numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.fragments import as_column

# The export is split into chunks of CHUNK_SIZE rows, assigned round-robin to BATCH_COUNT loaders.
CHUNK_SIZE = 10_000
BATCH_COUNT = 8

_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"


def get_chunk_id(row_id: Column | str, chunk_size: int = CHUNK_SIZE) -> Column:
    """Return the ceiling of ``row_id / chunk_size``, using integer arithmetic to stay exact beyond 2**53."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    row_id = as_column(row_id)
    return F.call_function("div", row_id, F.lit(chunk_size)) + (
        row_id % chunk_size > 0
    ).cast("bigint")


def get_batch_id(chunk_id: Column | str, batch_count: int = BATCH_COUNT) -> Column:
    """Return a chunk's round-robin batch id. With eight batches, chunk 1 maps to batch 2 and chunk 8 to batch 1."""
    if batch_count < 1:
        raise ValueError("batch_count must be positive")
    return as_column(chunk_id) % batch_count + 1


def is_plain_decimal(text: Column | str) -> Column:
    """Check that ``text`` is ASCII digits with an optional sign and fraction. A cast would also accept exponents."""
    return as_column(text).rlike(_PLAIN_DECIMAL)


def is_plain_integer(text: Column | str) -> Column:
    """Check that ``text`` is ASCII digits with an optional sign. A cast would also accept surrounding whitespace."""
    return as_column(text).rlike(_PLAIN_INTEGER)
