"""String functions that match the source database, which treats the empty string as null."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

WidthUnit = Literal["chars", "bytes"]

# SQL length function for each unit: code points or UTF-8 bytes.
WIDTH_FUNCTIONS: dict[WidthUnit, str] = {
    "chars": "char_length",
    "bytes": "octet_length",
}


def concat_null_safe(*columns: Column | str) -> Column:
    """Concatenate columns, treating nulls as empty strings. Return null if the result is empty."""
    return F.nullif(F.concat_ws("", *columns), F.lit(""))


def join_fields(separator: str, *columns: Column | str) -> Column:
    """Join string columns with ``separator``, keeping nulls as empty fields where ``concat_ws`` would skip them."""
    return F.array_join(F.array(*columns), separator, null_replacement="")
