"""Declared schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CONTRACT_SCHEMA = _build_schema(
    id=LongType(),
    partner_id=LongType(),
    sign_date=DateType(),
    consent_date=DateType(),
    consent_option=StringType(),
    consent_status=StringType(),
    service_version=StringType(),
    state_id=LongType(),
    employee_count=IntegerType(),
    is_mandatory=BooleanType(),
)

LEASING_SCHEMA = _build_schema(
    id=LongType(),
    contract_id=LongType(),
    name=StringType(),
    create_date=TimestampNTZType(),
    start_date=DateType(),
    state=StringType(),
    config_id=LongType(),
    change_type_id=LongType(),
    changed=StringType(),
    previous_id=LongType(),
)

# A change feed row has these CDC metadata columns, followed by the full row after the change.
FEED_HEADER_SCHEMA = _build_schema(
    change_id=LongType(),
    op=StringType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

SCHEMAS = {
    "contract": CONTRACT_SCHEMA,
    "leasing": LEASING_SCHEMA,
    "partner": _build_schema(id=LongType(), name=StringType(), parent_id=LongType()),
    "config": _build_schema(id=LongType(), name=StringType()),
    "change_type": _build_schema(id=LongType(), name=StringType()),
    "contract_feed": StructType(FEED_HEADER_SCHEMA.fields + CONTRACT_SCHEMA.fields),
    "leasing_feed": StructType(FEED_HEADER_SCHEMA.fields + LEASING_SCHEMA.fields),
    "contract_export": _build_schema(
        line_id=LongType(), file_name=StringType(), line=StringType()
    ),
}

BASE_TABLES = ("contract", "leasing", "partner", "config", "change_type")
