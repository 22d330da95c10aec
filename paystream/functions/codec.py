"""Column expressions for the wire format: JSON payments and alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.functions.time import format_alert_time, format_wire_time

# A string amount is accepted only as a plain decimal number such as "812.40".
PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Variant types a JSON number can take.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def valid_json_object_text(raw: Column) -> Column:
    """Whether raw bytes are non-empty UTF-8 text that starts a JSON object.

    Whether the object itself is well formed is left to ``from_json``, which
    yields NULL fields for anything it cannot read.
    """
    return (raw.isNotNull() & F.is_valid_utf8(raw.cast("string"))
            & raw.cast("string").rlike(r"^\s*\{"))


def decode_amount(amount: Column) -> Column:
    """Amount from the variant parsed off the wire.

    A JSON number becomes a double; a JSON string becomes a double only when
    it holds a plain decimal number; anything else (other text, booleans,
    objects, null) gives NULL.
    """
    kind = F.schema_of_variant(amount)
    as_text = F.try_variant_get(amount, "$", "string")
    return (F.when(kind.rlike(_NUMERIC_VARIANT), F.try_variant_get(amount, "$", "double"))
             .when((kind == "STRING") & as_text.rlike(PLAIN_DECIMAL_PATTERN),
                   as_text.try_cast("double")))


def payment_json(payment_id: Column, bank_code: Column, amount: Column,
                 payment_type: Column, status: Column, event_time: Column) -> Column:
    """A payment as its JSON wire value; NULL fields are left out."""
    return F.to_json(F.struct(
        payment_id.alias("payment_id"),
        bank_code.alias("bank_code"),
        amount.alias("amount"),
        payment_type.alias("payment_type"),
        status.alias("status"),
        format_wire_time(event_time).alias("event_time"),
    ))


def alert_json(bank_code: Column, window_end: Column, failure_rate: Column) -> Column:
    """An alert as JSON with exactly bank_code, window_end and failure_rate.

    NULL values are written as JSON null, so every message has all three.
    """
    return F.to_json(
        F.struct(bank_code.alias("bank_code"),
                 format_alert_time(window_end).alias("window_end"),
                 failure_rate.alias("failure_rate")),
        {"ignoreNullFields": "false"},
    )


def utf8_bytes(text: Column) -> Column:
    """Text as UTF-8 bytes; NULL stays NULL."""
    return text.cast("binary")
