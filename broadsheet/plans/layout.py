"""Schema of the client position export, in the column order that downstream loaders expect."""

from __future__ import annotations

from collections.abc import Iterable

from broadsheet.operators.columns import Field

TEAM_LIST_WIDTH = 1000
SLOT_WIDTH = 30
TAG_WIDTH = 10
TAG_NAME_WIDTH = 300
QUOTA_TYPE = "decimal(19,2)"
QUOTA_SLOTS = 10
EXTENSION_SLOTS = 6

DOCUMENT_ID = "elasticsearch_id"

# Maps each team list column to the staff column it aggregates.
TEAM_LISTS = {
    "user_id_str": "user_id",
    "login_id_str": "login_id",
    "user_name_str": "user_name",
}


def _slots(
    prefix: str, slot_numbers: Iterable[int], data_type: str, width: int | None = None
) -> list[Field]:
    return [Field(f"{prefix}_{number}", data_type, width) for number in slot_numbers]


WIDE_FIELDS = (
    Field("client_id", "bigint"),
    Field("fund_account", "bigint"),
    Field("client_org_id", "bigint"),
    Field("open_date", "timestamp_ntz"),
    Field("client_name", "string"),
    Field("client_telephone", "string"),
    Field("client_email", "string"),
    Field("client_org_name", "string"),
    Field("main_serv_org_id", "bigint"),
    Field("main_serv_org_name", "string"),
    Field("main_serv_id", "bigint"),
    Field("main_serv_hrid", "string"),
    Field("main_serv_name", "string"),
    Field("main_serv_telephone", "string"),
    Field("is_available", "string"),
    Field("product_code", "string"),
    Field("product_name", "string"),
)

# The sixth extension slot comes last, separate from the other five.
ADDED_FIELDS = (
    *(Field(name, "string", TEAM_LIST_WIDTH) for name in TEAM_LISTS),
    *_slots("quota", range(1, QUOTA_SLOTS + 1), QUOTA_TYPE),
    *_slots("quota_name", range(1, QUOTA_SLOTS + 1), "string", SLOT_WIDTH),
    *_slots("extend_value", range(1, EXTENSION_SLOTS), "string", SLOT_WIDTH),
    *_slots("extend_key", range(1, EXTENSION_SLOTS), "string", SLOT_WIDTH),
    Field("operate_type", "string", 10),
    Field("batch_id", "bigint"),
    Field(DOCUMENT_ID, "bigint"),
    Field("elasticsearch_tag", "string", TAG_WIDTH),
    Field("elasticsearch_tag_name", "string", TAG_NAME_WIDTH),
    Field("create_time", "timestamp_ntz"),
    Field("update_time", "timestamp_ntz"),
    Field("batch_sub_id", "bigint"),
    *_slots("extend_value", [EXTENSION_SLOTS], "string", SLOT_WIDTH),
    *_slots("extend_key", [EXTENSION_SLOTS], "string", SLOT_WIDTH),
)

EXPORT_FIELDS = (*WIDE_FIELDS, *ADDED_FIELDS)
WIDE_COLUMNS = tuple(field.name for field in WIDE_FIELDS)
