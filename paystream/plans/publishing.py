"""Publishing typed payments to the raw topic, and checking the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.plans.reports import payments
from paystream.session import work_folder
from paystream.sources.topics import FolderTopic, publish, read_messages_as_text
from paystream.sources.wire import RAW_TOPIC, decode_payments, encode_payments


def encode_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wire records (bank-code key, JSON value text) for every payment."""
    return encode_payments(payments(spark, folder))


def encode_decode_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments encoded as wire records and decoded again."""
    return decode_payments(encode_payments(payments(spark, folder)))


def payment_publish_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Publish every payment to the raw topic keyed by bank; read the topic back.

    Against Kafka the write uses the publisher's producer settings (all
    replicas acknowledge, 5 retries, 5 ms linger, 16 KB batches) and each
    task flushes before it finishes.
    """
    target = target or FolderTopic(work_folder(spark, "raw-topic"), RAW_TOPIC)
    publish(encode_payments(payments(spark, folder)), target)
    return read_messages_as_text(spark, target)
