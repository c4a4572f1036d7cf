"""Schemas for the change feed, topics, document collections and warehouse."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def struct_of(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


TOPIC_RECORD_SCHEMA = struct_of(
    record_offset=LONG,
    partition_id=LONG,
    topic=STRING,
    appended_at=TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# Rows with equal POSITION_COLUMNS are duplicates of the same record. Records are ordered either by
# topic arrival time or by change capture time.
POSITION_COLUMNS = ["partition_id", "record_offset"]
ARRIVAL_ORDER = ["appended_at", *POSITION_COLUMNS]
CAPTURE_ORDER = ["captured_at", *ARRIVAL_ORDER]

CHANGE_SCHEMA = struct_of(
    change_id=LONG,
    operation_type=STRING,
    wall_time=TIMESTAMP,
    ns=struct_of(db=STRING, coll=STRING),
    document_key=struct_of(_id=STRING),
    full_document=STRING,
)

# `absent_fields` distinguishes a field missing from the document from one that is explicitly null.
ORDER_DOCUMENT_SCHEMA = struct_of(
    document_id=STRING,
    order_id=STRING,
    customer_id=STRING,
    amount=DoubleType(),
    status=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    absent_fields=ArrayType(STRING),
)
CUSTOMER_DOCUMENT_SCHEMA = struct_of(
    document_id=STRING,
    customer_id=STRING,
    name=STRING,
    tier=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    absent_fields=ArrayType(STRING),
)

OFFSET_COMMIT_SCHEMA = struct_of(
    commit_id=LONG,
    group_id=STRING,
    topic=STRING,
    partition_id=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)
ORDER_REQUEST_SCHEMA = struct_of(
    request_id=LONG, customer_id=STRING, amount=DoubleType(), status=STRING
)
CUSTOMER_SIGNUP_SCHEMA = struct_of(
    signup_id=LONG, customer_id=STRING, name=STRING, tier=STRING
)
TIER_PROPOSAL_SCHEMA = struct_of(
    proposal_id=LONG, document_id=STRING, new_tier=STRING, proposed_at=TIMESTAMP
)


def _constrained_field(
    name: str, data_type: DataType, **constraints: int | bool
) -> StructField:
    return StructField(name, data_type, metadata=constraints)


# Parquet does not enforce constraints, so they are stored as column metadata and validated on load.
WAREHOUSE_ORDER_SCHEMA = StructType(
    [
        _constrained_field("order_id", STRING, width=50, required=True, key=True),
        _constrained_field("customer_id", STRING, width=50, required=True),
        _constrained_field("customer_name", STRING, width=255),
        _constrained_field("customer_tier", STRING, width=20),
        _constrained_field("amount", MONEY, required=True),
        _constrained_field("status", STRING, width=20, required=True),
        _constrained_field("order_created_at", TIMESTAMP),
        _constrained_field("order_updated_at", TIMESTAMP),
        _constrained_field("processed_at", TIMESTAMP),
        _constrained_field("cdc_operation", STRING, width=20),
    ]
)
WAREHOUSE_COLUMNS = WAREHOUSE_ORDER_SCHEMA.fieldNames()
MAX_LENGTHS = {
    field.name: field.metadata["width"]
    for field in WAREHOUSE_ORDER_SCHEMA
    if "width" in field.metadata
}
REQUIRED_COLUMNS = [
    field.name for field in WAREHOUSE_ORDER_SCHEMA if field.metadata.get("required")
]

# Set by an order's first event and never updated. Later events overwrite all other columns.
INSERT_ONLY_COLUMNS = ["customer_id", "order_created_at"]


def document_fields(schema: StructType) -> list[StructField]:
    """Return the data fields of a document schema, excluding metadata columns."""
    return [
        field for field in schema if field.name not in ("document_id", "absent_fields")
    ]


ORDER_FIELDS = tuple(field.name for field in document_fields(ORDER_DOCUMENT_SCHEMA))
CUSTOMER_FIELDS = tuple(
    field.name for field in document_fields(CUSTOMER_DOCUMENT_SCHEMA)
)
