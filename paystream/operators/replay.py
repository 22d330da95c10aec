"""Repair of quarantined records whose only fault is how their event time is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from paystream.functions.codec import valid_json_object_text
from paystream.functions.time import micros_to_ntz
from paystream.schemas import MESSAGE_SCHEMA, PAYMENT_COLUMNS
from paystream.sources.wire import decode_flags, json_object

# Date, time, fraction and zone of a written time.
WRITTEN_TIME = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?"
                r"(?:Z|([+-])([0-9]{2}):([0-9]{2}))?\z")
LAST_MILLIS = 253_402_300_799_999  # the end of the year 9999


def repaired_time(value: Column) -> Column:
    """The UTC time, in whole milliseconds, that a JSON value names; NULL if it names none.

    Accepted are ISO-8601 text with a 'T' or one space and an optional
    zone, and whole numbers, which count milliseconds since 1970.
    """
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    part = lambda k: F.regexp_extract(text, WRITTEN_TIME, k)
    local = F.concat(part(1), F.lit(" "), part(2), F.lit("."), F.rpad(F.substring(part(3), 1, 3), 3, "0")).try_cast("timestamp_ntz")
    hours, minutes = part(5).try_cast("int"), part(6).try_cast("int")
    east = F.when(part(4) == "", 0).when((hours < 24) & (minutes < 60), (hours * 60 + minutes) * F.when(part(4) == "-", -1).otherwise(1))
    millis = F.try_variant_get(value, "$", "bigint")
    return (F.when((kind == "STRING") & text.rlike(WRITTEN_TIME), F.timestamp_add("MINUTE", -east, local))
            .when((kind == "BIGINT") & F.abs(millis).between(0, LAST_MILLIS), micros_to_ntz(millis * 1000)))


def split_quarantine(rejected: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Rejected records with their payment columns; ``event_time`` is the repaired time or NULL.

    All raw columns stay, so records that can't be repaired can be put back.
    """
    raw = F.col(value_col)
    fields = json_object(F.when(valid_json_object_text(raw), raw.cast("string")), MapType(StringType(), VariantType()))
    decoded = decode_flags(rejected, value_col).drop("event_time", "kept")
    return decoded.withColumn("event_time", F.transform(F.array(fields["event_time"]), repaired_time)[0])


def repaired_payments(split: DataFrame) -> DataFrame:
    """The repaired payments with their place in the topic, each record once however often it was landed."""
    return (split.where("event_time is not null").select("kafka_partition", "kafka_offset", *PAYMENT_COLUMNS)
            .dropDuplicates(["kafka_partition", "kafka_offset"]))


def still_quarantined(split: DataFrame) -> DataFrame:
    """The records that stay in quarantine, as they arrived."""
    return split.where("event_time is null").select(*MESSAGE_SCHEMA.names)
