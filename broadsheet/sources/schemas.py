"""Declared schemas for the source tables delivered by the broker's client system."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from broadsheet.errors import SchemaError

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(19, 2)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "counter_client": _table(client_id=_LONG),
    "client_account": _table(
        fund_account=_LONG, client_id=_LONG, branch_no=_LONG, open_date=_TIME
    ),
    "client_info": _table(
        client_id=_LONG, client_name=_TEXT, phonecode=_TEXT, email=_TEXT
    ),
    "org_unit": _table(organization_id=_LONG, organization_name=_TEXT, parent_id=_LONG),
    "client_advisor": _table(client_id=_LONG, main_servuserid=_LONG),
    "staff": _table(
        user_id=_LONG,
        login_id=_TEXT,
        user_name=_TEXT,
        phonecode=_TEXT,
        rec_status=_TEXT,
        successor_id=_LONG,
    ),
    "client_status": _table(client_id=_LONG, valid_client=_TEXT),
    "holding": _table(
        client_id=_LONG,
        stock_code=_TEXT,
        quantity=_LONG,
        market_value=_MONEY,
        booked_at=_TIME,
    ),
    "stock": _table(stock_code=_TEXT, stock_name=_TEXT, exchange_type=_TEXT),
    "service_rel": _table(
        client_id=_LONG, user_id=_LONG, user_relatype=_TEXT, begin_date=_TIME
    ),
    "holding_feed": _table(
        change_id=_LONG,
        client_id=_LONG,
        stock_code=_TEXT,
        operate_type=_TEXT,
        quantity=_LONG,
        changed_at=_TIME,
        sent_at=_TIME,
    ),
    "client_fact": _table(
        client_id=_LONG,
        fact_kind=_TEXT,
        fact_name=_TEXT,
        fact_value=_TEXT,
        recorded_at=_TIME,
    ),
}

# Non-null primary key column for each table that has one.
RECORD_KEYS = {
    "counter_client": "client_id",
    "client_account": "fund_account",
    "client_info": "client_id",
    "org_unit": "organization_id",
    "staff": "user_id",
    "client_status": "client_id",
    "holding_feed": "change_id",
}

WIDE_TABLES = (
    "counter_client",
    "client_account",
    "client_info",
    "org_unit",
    "client_advisor",
    "staff",
    "client_status",
    "holding",
    "stock",
)
EXPORT_TABLES = (*WIDE_TABLES, "service_rel")


def require_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Name case and extra columns are ignored."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
