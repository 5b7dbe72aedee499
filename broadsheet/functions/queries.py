"""Entry points that run the column functions on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions import dates, text, tokens
from broadsheet.operators.sizing import ensure_parallelism
from broadsheet.sources.reader import Sources


def concat_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each client's name, phone and email, both with and without separators."""
    contact_columns = ("client_name", "phonecode", "email")
    return Sources.in_folder(spark, data_dir)["client_info"].select(
        "client_id",
        text.concat_null_safe(*contact_columns).alias("contact_text"),
        text.join_fields("|", *contact_columns).alias("contact_line"),
    )


def day_offset(
    spark: SparkSession, data_dir: str, days: float = dates.NIGHTLY_OFFSET_DAYS
) -> DataFrame:
    """Return the start of each account's opening day and the next run time scheduled from that day."""
    return Sources.in_folder(spark, data_dir)["client_account"].select(
        "fund_account",
        "open_date",
        dates.day_start("open_date").alias("day_start"),
        dates.day_offset("open_date", days).alias("next_run_at"),
    )


def random_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random placeholder token for each registered client."""
    return Sources.in_folder(spark, data_dir)["counter_client"].withColumn(
        "token", tokens.random_token()
    )


def keyed_token(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate a placeholder token for each registered client that is deterministic for a given ``seed``."""
    clients = ensure_parallelism(
        Sources.in_folder(spark, data_dir)["counter_client"], "client_id"
    )
    return clients.withColumn("token", tokens.keyed_token("client_id", seed))
