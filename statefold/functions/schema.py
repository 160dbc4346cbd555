"""The order event schema, the stored table layout and the message envelope.

Every order event carries the same ten fields. The stored table adds ``updated_time``,
the time a merge last touched the row. On a known key only the overwritten fields change;
the kept fields stay as first stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic the order events are published to.
ORDER_TOPIC = "shop.order-events"

# The ten order fields, in declaration order, with their Spark types and column comments.
ORDER_FIELD_SPECS: list[tuple[str, T.DataType, str]] = [
    ("order_id", T.StringType(), "Order key; events and rows of one order share it"),
    ("user_id", T.StringType(), "Customer who placed the order"),
    ("product_id", T.StringType(), "Product ordered"),
    ("product_name", T.StringType(), "Product name as ordered"),
    ("category", T.StringType(), "Product category; the partition column"),
    ("price", T.DoubleType(), "Price per unit"),
    ("quantity", T.IntegerType(), "Units ordered"),
    ("order_date", T.DateType(), "Day the order was placed"),
    ("order_status", T.StringType(), "Latest status the order reported"),
    ("delivery_date", T.DateType(), "Day the order was, or is due to be, delivered"),
]
UPDATED_TIME_COMMENT = "When a merge last wrote the row"

ORDER_KEY = "order_id"
ORDER_FIELDS: list[str] = [name for name, _, _ in ORDER_FIELD_SPECS]
DATE_FIELDS: list[str] = ["order_date", "delivery_date"]
# Fields a later event of a known key overwrites; all others are kept from the first event.
OVERWRITTEN_FIELDS: list[str] = ["order_status", "delivery_date"]
KEPT_FIELDS: list[str] = [f for f in ORDER_FIELDS if f != ORDER_KEY and f not in OVERWRITTEN_FIELDS]
TABLE_COLUMNS: list[str] = ORDER_FIELDS + ["updated_time"]
PARTITION_COLUMN = "category"
# Second partition level of large orders tables: a hash of the order id.
KEY_BUCKET = "key_bucket"

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in ORDER_FIELD_SPECS])
TABLE_SCHEMA = T.StructType(list(ORDER_SCHEMA.fields) + [T.StructField("updated_time", T.TimestampType(), True)])

# Columns of the stream source's message envelope, as Spark's Kafka source yields them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS: list[str] = [f.name for f in ENVELOPE_SCHEMA.fields]

# Position of an event in the log; events of one key apply in this order.
POSITION_TYPE = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def column_ddl(with_updated_time: bool = True, time_type: str = "TIMESTAMP") -> str:
    """Column list with comments for CREATE TABLE."""
    parts = [f"{n} {t.simpleString().upper()} COMMENT '{c}'" for n, t, c in ORDER_FIELD_SPECS]
    if with_updated_time:
        parts.append(f"updated_time {time_type} COMMENT '{UPDATED_TIME_COMMENT}'")
    return ",\n  ".join(parts)
