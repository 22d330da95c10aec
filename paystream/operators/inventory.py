"""Which fields arrive in the raw topic's JSON values, and with which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from paystream.functions.codec import valid_json_object_text
from paystream.schemas import PAYMENT_COLUMNS
from paystream.sources.wire import json_object

FIELDS_BY_NAME = MapType(StringType(), VariantType())


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | F.is_variant_null(value), "null").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array").otherwise("number"))


def topic_fields(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """One row per top-level field name and JSON type: how many records have it, and since and until when.

    No schema is declared: each value is read as a map from names to variants,
    so a field that a single record has is found too. Records that are not
    one valid JSON object are left out; a name that an object repeats with the
    same type counts once for that record.
    """
    text = F.when(valid_json_object_text(F.col(value_col)), F.col(value_col).cast("string"))
    fields = F.map_entries(json_object(text, FIELDS_BY_NAME))
    kinds = F.array_distinct(F.transform(fields, lambda field: F.struct(
        field.key.alias("field"), json_type(field.value).alias("json_type"))))
    return (messages.select("broker_time", F.inline(kinds)).groupBy("field", "json_type")
            .agg(F.count("*").alias("records"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
            .withColumn("declared", F.col("field").isin(PAYMENT_COLUMNS)))
