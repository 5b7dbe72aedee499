"""Populate the export's metric, extension and tag slots from the monthly ``client_fact`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import is_plain_decimal
from broadsheet.operators.slots import fill_slots
from broadsheet.plans.layout import (
    EXTENSION_SLOTS,
    QUOTA_SLOTS,
    QUOTA_TYPE,
    SLOT_WIDTH,
    TAG_NAME_WIDTH,
    TAG_WIDTH,
)
from broadsheet.sources.snapshots import QUARANTINE, SnapshotTable, Version


def validate_quotas(facts: DataFrame) -> DataFrame:
    """Validate each metric record against the slot schema, adding a ``verdict`` and, if valid, a typed ``quota``.

    The verdict is ``name_too_wide``, ``not_a_number``, ``overflow`` or ``ok``. A blank value is valid
    and yields a null quota. Numbers are rounded to two decimal places, with ties away from zero.
    """
    passthrough_columns = ("client_id", "fact_name", "fact_value", "recorded_at")
    metrics_df = facts.where("fact_kind = 'quota'").selectExpr(
        "*", "nullif(trim(fact_value), '') AS text"
    )
    return (
        metrics_df.withColumn("is_number", is_plain_decimal("text"))
        .selectExpr(
            "*", f"IF(is_number, try_cast(text AS {QUOTA_TYPE}), NULL) AS number"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN char_length(fact_name) > {SLOT_WIDTH} THEN 'name_too_wide'
                     WHEN NOT is_number THEN 'not_a_number'
                     WHEN is_number AND number IS NULL THEN 'overflow'
                     ELSE 'ok' END AS verdict""",
        )
        .selectExpr(
            *passthrough_columns, "IF(verdict = 'ok', number, NULL) AS quota", "verdict"
        )
    )


def store_conformed_quotas(
    facts: DataFrame, target: SnapshotTable, strict: bool = False
) -> Version:
    """Write valid metric records to ``target`` and invalid ones to its ``QUARANTINE`` part.

    With ``strict``, any invalid record fails the run instead and nothing is published.
    """
    validated_df = validate_quotas(facts)
    if strict:
        error_expr = "raise_error(concat_ws(' ', 'a metric of client', client_id, 'does not fit:', verdict))"
        validated_df = validated_df.withColumn(
            "verdict", F.expr(f"IF(verdict = 'ok', verdict, {error_expr})")
        )
    with target.draft() as draft:
        draft.write_split(validated_df, "verdict != 'ok'", QUARANTINE)
    return draft


def _latest_values(facts: DataFrame, column: str) -> DataFrame:
    """Return the latest ``column`` per client and fact name. Null timestamps rank oldest; ties take the greatest value."""
    return facts.groupBy("client_id", "fact_name").agg(
        F.expr(f"max(struct(recorded_at, {column})).{column} AS {column}")
    )


def quota_slots(facts: DataFrame) -> DataFrame:
    """Pivot each client's latest valid metrics into the ten metric slots, ordered by name."""
    valid_df = validate_quotas(facts).where("fact_name != '' AND quota IS NOT NULL")
    prefixes = {"quota": "quota", "quota_name": "fact_name"}
    return fill_slots(
        _latest_values(valid_df, "quota"),
        ["client_id"],
        ["fact_name"],
        prefixes,
        QUOTA_SLOTS,
    )


def _filter_valid_facts(
    facts: DataFrame, fact_kind: str, name_width: int, value_width: int
) -> DataFrame:
    return facts.where(f"""fact_kind = '{fact_kind}'
            AND char_length(fact_name) BETWEEN 1 AND {name_width}
            AND char_length(fact_value) BETWEEN 1 AND {value_width}""")


def extension_slots(facts: DataFrame) -> DataFrame:
    """Return the six extension slots, ordered by name, and the latest tag for clients that have either."""
    attributes_df = _latest_values(
        _filter_valid_facts(facts, "extend", SLOT_WIDTH, SLOT_WIDTH), "fact_value"
    )
    prefixes = {"extend_key": "fact_name", "extend_value": "fact_value"}
    tags_df = (
        _filter_valid_facts(facts, "tag", TAG_WIDTH, TAG_NAME_WIDTH)
        .groupBy("client_id")
        .agg(F.expr("max(struct(recorded_at, fact_name, fact_value)) AS tag"))
        .selectExpr(
            "client_id",
            "tag.fact_name AS elasticsearch_tag",
            "tag.fact_value AS elasticsearch_tag_name",
        )
    )
    return fill_slots(
        attributes_df, ["client_id"], ["fact_name"], prefixes, EXTENSION_SLOTS
    ).join(tags_df, "client_id", "full")


def fill_missing_clients(clients_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Left join ``slots_df`` onto ``clients_df``. Unmatched clients get null slots and an ``unplaced`` count of 0."""
    return clients_df.join(slots_df, "client_id", "left").fillna(0, ["unplaced"])
