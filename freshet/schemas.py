"""Schema definitions for orders, topic messages and the order feed's source tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(38, 12)
STRING = StringType()
TIMESTAMP = TimestampType()

ORDER_TOPIC = "ODS_ORDER_LOG"
RETRY_TOPIC = "ODS_ORDER_RETRY"


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Concatenate the schemas in `bases` and append `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


# Order wire format: every message is a full row image with these eleven fields.
ORDER = build_schema(
    order_id=STRING,
    user_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    quantity=INT,
    order_date=DATE,
    order_status=STRING,
    delivery_date=DATE,
    updated_time=TIMESTAMP,
)
ORDER_FIELDS = tuple(ORDER.fieldNames())

# Additional order fields sent by newer producers.
ORDER_EXTENSIONS = build_schema(
    channel=STRING, shipping=build_schema(carrier=STRING, fee=DOUBLE)
)

POSITION = build_schema(msg_partition=LONG, msg_offset=LONG)
MESSAGE = build_schema(
    build_schema(msg_key=BINARY, msg_value=BINARY, topic=STRING),
    POSITION,
    msg_time=TIMESTAMP,
)

# A message with its producer's sequence number, which is sent in an optional header.
NUMBERED_MESSAGE = build_schema(MESSAGE, msg_serial=LONG)

CHANGE = build_schema(
    build_schema(change_id=LONG, batch_id=LONG, arrival_time=TIMESTAMP), ORDER
)

TABLES = {
    "order_messages": MESSAGE,
    "order_changes": CHANGE,
    "stored_orders": ORDER,
    "batch_triggers": build_schema(batch_id=LONG, trigger_time=TIMESTAMP),
    "order_files": build_schema(
        file_id=LONG, file_name=STRING, landed_time=TIMESTAMP, file_text=STRING
    ),
    "offset_commits": build_schema(
        commit_id=LONG,
        group_name=STRING,
        topic=STRING,
        msg_partition=LONG,
        next_offset=LONG,
        commit_time=TIMESTAMP,
    ),
    "order_lookups": build_schema(
        lookup_id=LONG,
        lookup_kind=STRING,
        asked_time=TIMESTAMP,
        order_id=STRING,
        product_name=STRING,
        order_ids=ArrayType(STRING),
    ),
    "events": build_schema(
        event_id=LONG,
        ts=TIMESTAMP,
        user_id=LONG,
        event_type=STRING,
        value=DOUBLE,
        props=STRING,
    ),
}
