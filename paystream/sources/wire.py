"""Decoding and encoding of raw topic records.

A raw record is a bank-code key and a UTF-8 JSON value. Decoding is lenient
the way a stream consumer has to be: a record that cannot be used as a payment
is dropped (and can be kept aside by ``rejected_messages``) instead of failing
the job, and a field that cannot be converted becomes NULL.

Everything here is a Spark SQL expression evaluated in the JVM; nothing
goes through Python per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from paystream.functions.codec import (
    alert_json, decode_amount, payment_json, utf8_bytes, valid_json_object_text,
)
from paystream.functions.time import parse_wire_time
from paystream.schemas import PAYMENT_COLUMNS, WIRE_VALUE_SCHEMA

RAW_TOPIC = "payments.raw"
ALERT_TOPIC = "payments.alerts"

_PARSED = "__parsed"
_KEPT = "__kept"

# Strict JSON: single-quoted strings and bare NaN or Infinity are not JSON,
# so a value written that way is not a usable record.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Ends the list that a value is parsed in, see ``json_object``.
_END = "__end"

# A number with a fraction or an exponent in a text field. The parser would
# write it anew (12.50 as 12.5), so it is put in quotes first.
_TEXT_FIELDS = "|".join(f.name for f in WIRE_VALUE_SCHEMA.fields if isinstance(f.dataType, StringType) and f.name != "event_time")
_TEXT_NUMBER = (rf'("(?:{_TEXT_FIELDS})"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}}])')


def json_object(text: Column, schema: DataType) -> Column:
    """One JSON object as ``schema`` (a struct, or a map from names to values), or NULL if the text is anything else.

    A parser stops at the end of the first object, whatever follows. The text
    is therefore read as the first of two list elements; the second holds a
    hash of the text, which no text can contain itself. Only a text that is one
    object from end to end leaves both in place.
    """
    mark = F.xxhash64(text).cast("string")
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_END, StringType())])
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), ArrayType(schema), STRICT_JSON)
    return F.transform(F.array(listed), lambda x: F.when(
        (F.size(x) == 2) & (F.get(x, F.lit(1))[_END].cast("string") == mark), x[0]))[0]


def _with_decoded(messages: DataFrame, value_col: str) -> DataFrame:
    """Every record with the six decoded columns and a keep flag.

    The JSON value is parsed once per record. The parsed struct is expanded
    with ``inline`` so it becomes the output of a generator: a filter on the
    decoded columns then stays above the parse instead of being pushed below
    it with a second copy of ``from_json``.
    """
    raw = F.col(value_col)
    text = F.regexp_replace(F.when(valid_json_object_text(raw), raw.cast("string")), _TEXT_NUMBER, '$1"$2"')
    wire_fields = [f"{_PARSED}_{f.name}" for f in WIRE_VALUE_SCHEMA.fields] + [_END]
    wire_schema = StructType([StructField(n, f.dataType) for n, f in zip(
        wire_fields, [*WIRE_VALUE_SCHEMA.fields, StructField(_END, StringType())])])
    parsed = F.array(json_object(text, WIRE_VALUE_SCHEMA).cast(wire_schema))
    expanded = messages.select("*", F.inline(parsed))

    def field(name: str):
        return F.col(f"{_PARSED}_{name}")

    decoded = expanded.select(
        *[F.col(c) for c in messages.columns],
        field("payment_id").alias("payment_id"),
        field("bank_code").alias("bank_code"),
        decode_amount(field("amount")).alias("amount"),
        field("payment_type").alias("payment_type"),
        field("status").alias("status"),
        parse_wire_time(field("event_time")).alias("event_time"),
    )
    return decoded.withColumn(_KEPT, F.col("event_time").isNotNull())


def decode_with_source(messages: DataFrame, value_col: str = "msg_value",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded payments plus the source columns named in ``keep``.

    Dropped records (no usable JSON object or no usable event time) are
    filtered out; every kept record gives one row, repeats included.
    """
    decoded = _with_decoded(messages.select(value_col, *keep), value_col)
    return decoded.where(F.col(_KEPT)).select(*keep, *PAYMENT_COLUMNS)


def decode_payments(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Six typed payment columns from raw records, malformed ones dropped.

    A record is dropped when its value is NULL, empty, not UTF-8, not a JSON
    object, or has no event time of the form ``yyyy-MM-ddTHH:mm:ss[.f]``
    without a zone. Text fields keep their exact text (a JSON number becomes
    its digits); amount is a JSON number or a plain decimal string.
    """
    return decode_with_source(messages, value_col)


def decode_flags(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Every record with its decoded columns and a boolean ``kept``."""
    return _with_decoded(messages, value_col).withColumnRenamed(_KEPT, "kept")


def rejected_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """The records decoding drops, exactly as they arrived."""
    columns = messages.columns
    return (_with_decoded(messages, value_col)
            .where(~F.col(_KEPT)).select(*columns))


def encode_payments(payments: DataFrame) -> DataFrame:
    """Wire records for payments: key = bank code bytes, value = JSON text."""
    c = F.col
    return payments.select(
        utf8_bytes(c("bank_code")).alias("msg_key"),
        payment_json(c("payment_id"), c("bank_code"), c("amount"),
                     c("payment_type"), c("status"), c("event_time")).alias("msg_value"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert-topic records: no key and a JSON value, with the alert's identity."""
    c = F.col
    return alerts.select(
        "bank_code", "window_end",
        F.lit(None).cast("binary").alias("msg_key"),
        alert_json(c("bank_code"), c("window_end"), c("failure_rate")).alias("msg_value"),
    )
