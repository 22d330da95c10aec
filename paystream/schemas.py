"""Declared schemas of the payment stream.

Schemas are fixed and declared, never inferred: a stream has to know its
columns before the first record arrives, and a declared schema lets the JSON
reader skip fields no query uses.
"""

from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType, VariantType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Records as a stream consumer receives them from the raw topic.
MESSAGE_SCHEMA = _schema(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("broker_time", TimestampType()),
    ("msg_key", BinaryType()),
    ("msg_value", BinaryType()),
)

# Typed payments: the decoded form of a message and the backfill table.
PAYMENT_SCHEMA = _schema(
    ("payment_id", StringType()),
    ("bank_code", StringType()),
    ("amount", DoubleType()),
    ("payment_type", StringType()),
    ("status", StringType()),
    ("event_time", TimestampNTZType()),
)

# The JSON value of a raw message as it is read off the wire. Text fields stay
# text so that unusual values survive exactly; amount is kept as a variant so
# that a JSON number can be told apart from a string that looks like one;
# event_time stays text so that only the accepted ISO-8601 form is converted.
WIRE_VALUE_SCHEMA = _schema(
    ("payment_id", StringType()),
    ("bank_code", StringType()),
    ("amount", VariantType()),
    ("payment_type", StringType()),
    ("status", StringType()),
    ("event_time", StringType()),
)

# One row per bank and window: the metrics table and the stream's output.
METRICS_SCHEMA = _schema(
    ("bank_code", StringType()),
    ("window_start", TimestampNTZType()),
    ("window_end", TimestampNTZType()),
    ("total_amount", DoubleType()),
    ("success_count", LongType()),
    ("failed_count", LongType()),
)

# Debug rows: every bank-window with its failure rate.
DEBUG_SCHEMA = _schema(
    ("bank_code", StringType()),
    ("window_end", TimestampNTZType()),
    ("success_count", LongType()),
    ("failed_count", LongType()),
    ("failure_rate", DoubleType()),
)

# Alerts: bank-windows whose failure rate is above the threshold.
ALERT_SCHEMA = _schema(
    ("bank_code", StringType()),
    ("window_end", TimestampNTZType()),
    ("failure_rate", DoubleType()),
)

# Records written to, or read back from, a topic.
TOPIC_RECORD_SCHEMA = _schema(
    ("topic", StringType()),
    ("msg_key", BinaryType()),
    ("msg_value", BinaryType()),
)

METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]
