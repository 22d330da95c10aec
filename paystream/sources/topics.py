"""Topics: where raw payments are read from and alerts are published to.

A topic target is either a Kafka topic or a Parquet folder that stands in for
one when no broker is reachable (offline replays, tests). Both take the same
records, ``msg_key`` and ``msg_value`` bytes, and read back the same columns,
so a job does not care which one it is given.

Kafka needs the ``spark-sql-kafka`` package on the classpath; the folder form
needs nothing beyond Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.schemas import TOPIC_RECORD_SCHEMA
from paystream.sources.folders import read_folder, write_once

# Producer settings of the payment publisher: wait for all in-sync replicas,
# retry five times, linger 5 ms and batch up to 16,384 bytes per partition.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
}

# Consumer group of the stream job.
CONSUMER_GROUP = "paystream-payments"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through ``bootstrap_servers``."""
    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet folder that holds a topic's records."""
    path: str
    topic: str


def kafka_read_options(target: KafkaTopic, starting_offsets: str = "earliest",
                       min_partitions: int | None = None,
                       max_offsets_per_trigger: int | None = None) -> dict:
    """Options of a Kafka scan of ``target`` from ``starting_offsets``.

    ``min_partitions`` splits large topic partitions into more Spark tasks,
    so decoding is not limited to the topic's partition count;
    ``max_offsets_per_trigger`` bounds a micro-batch when a backlog is
    replayed.
    """
    options = {
        "kafka.bootstrap.servers": target.bootstrap_servers,
        "subscribe": target.topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": CONSUMER_GROUP,
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return {**options, **target.options}


def kafka_write_options(target: KafkaTopic, producer_options: dict | None = None) -> dict:
    """Options of a Kafka write to ``target`` with the publisher's settings."""
    return {
        "kafka.bootstrap.servers": target.bootstrap_servers,
        "topic": target.topic,
        **(PRODUCER_OPTIONS if producer_options is None else producer_options),
        **target.options,
    }


def kafka_as_messages(frame: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the landed-message columns."""
    return frame.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_messages(spark: SparkSession, target, starting_offsets: str = "earliest",
                    min_partitions: int | None = None,
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw records of a topic as a stream, in the landed-message columns.

    A folder topic is read as a file stream of the Parquet files published
    under it; its records have no partition, offset or broker time, which
    stay NULL.
    """
    if isinstance(target, KafkaTopic):
        options = kafka_read_options(target, starting_offsets, min_partitions, max_offsets_per_trigger)
        return kafka_as_messages(spark.readStream.format("kafka").options(**options).load())
    records = (spark.readStream.schema(TOPIC_RECORD_SCHEMA)
               .option("recursiveFileLookup", "true").parquet(target.path))
    return records.select(
        "topic",
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        "msg_key", "msg_value",
    )


def read_records(spark: SparkSession, target) -> DataFrame:
    """Everything published to a topic, as a batch: topic, msg_key, msg_value."""
    if isinstance(target, KafkaTopic):
        frame = (spark.read.format("kafka")
                 .options(**kafka_read_options(target, "earliest"))
                 .option("endingOffsets", "latest").load())
        return frame.select("topic", F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    return read_folder(spark, target.path, TOPIC_RECORD_SCHEMA).select("topic", "msg_key", "msg_value")


def publish(records: DataFrame, target, batch_tag: str | None = None,
            producer_options: dict | None = None) -> None:
    """Publish records with ``msg_key`` (may be NULL) and ``msg_value``.

    Values are sent as UTF-8 bytes. Kafka delivery is at-least-once: a task
    retried after a broker error may send a record twice. For a folder topic,
    each publish is a committed sub-folder, and of those tagged with the same
    micro-batch readers take one, so a replayed micro-batch counts once.
    """
    frame = records.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )
    if isinstance(target, KafkaTopic):
        frame.write.format("kafka").options(**kafka_write_options(target, producer_options)).save()
        return
    out = frame.select(F.lit(target.topic).alias("topic"),
                       F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    write_once(out, target.path, batch_tag)


def read_messages_as_text(spark: SparkSession, target) -> DataFrame:
    """Published records with the value as text, as a reader inspects them."""
    return read_records(spark, target).select(
        "topic", "msg_key", F.col("msg_value").cast("string").alias("msg_value"))

