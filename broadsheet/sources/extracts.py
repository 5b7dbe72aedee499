"""Read and write source table extracts as UTF-8 CSV files with a header.

Fields are quoted where needed and embedded quotes are doubled. Strings are preserved exactly, including
whitespace, backslashes and line breaks, except that an empty field is read as null. Multiline CSV is not
splittable, so one task reads a whole file: deliver a large table as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from broadsheet.functions.fragments import quoted
from broadsheet.functions.numbers import is_plain_integer
from broadsheet.sources.increments import IncrementLog, consume_stream
from broadsheet.sources.snapshots import QUARANTINE, ROWS, Draft

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as a CSV extract that round-trips through ``load_extracts``."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)


def _try_cast_field(field: StructField) -> Column:
    """Cast a string column to the field's declared type, returning null for invalid values."""
    raw_value = F.col(quoted(field.name))
    value = raw_value.try_cast(field.dataType)
    return (
        F.when(is_plain_integer(raw_value), value)
        if isinstance(field.dataType, IntegralType)
        else value
    )


def _rejection_reason(schema: StructType, key: str | None) -> Column:
    """Return the first validation error for a record read as strings, or null if it is valid."""
    reason = F.when(F.col(RAW_RECORD).isNotNull(), "wrong number of fields")
    if key:
        reason = reason.when(F.col(quoted(key)).isNull(), f"no {key}")
    for field in schema:
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                F.col(quoted(field.name)).isNotNull() & _try_cast_field(field).isNull(),
                f"bad {field.name}",
            )
    return reason


def load_extracts(
    inbox: str,
    schema: StructType,
    table: IncrementLog,
    key: str | None = None,
    line_end: str = "\n",
) -> None:
    """Incrementally load new files under ``inbox`` into ``table``. Reruns are idempotent.

    Valid records are cast to ``schema``, with the raw ``key`` string, if any, kept as ``raw_id``. Records with the
    wrong number of fields, an empty key or a failed cast go to the ``QUARANTINE`` part as strings, with the
    rejection reason in the ``damage`` column. The load fails if a header does not match ``schema``.
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, RAW_RECORD]]
    )
    raw_stream = table.spark.readStream.options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=RAW_RECORD,
    ).csv(inbox, schema=raw_schema)

    typed_columns = [_try_cast_field(field).alias(field.name) for field in schema]
    if key:
        typed_columns.insert(0, F.col(quoted(key)).alias("raw_id"))

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        raw_df = batch_df.selectExpr(
            *(
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                for name in raw_schema.names
            )
        )
        checked_df = raw_df.withColumn("damage", _rejection_reason(schema, key))
        valid_df = checked_df.where("damage IS NULL")
        rejected_df = checked_df.where("damage IS NOT NULL")
        draft.write_all({ROWS: valid_df.select(typed_columns), QUARANTINE: rejected_df})

    consume_stream(raw_stream, table, write_batch)
