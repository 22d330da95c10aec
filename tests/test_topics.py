"""Topic targets: Kafka options, Kafka record frames, folder topics."""

from __future__ import annotations

import json

from conftest import ts

from paystream.sources.topics import (
    PRODUCER_OPTIONS, FolderTopic, KafkaTopic, kafka_as_messages, kafka_read_options,
    kafka_write_options, publish, read_messages_as_text,
)
from paystream.sources.wire import decode_payments, encode_payments
from paystream.schemas import PAYMENT_SCHEMA

TOPIC = KafkaTopic("broker-1:9092,broker-2:9092", "payments.raw")


def test_read_options_start_from_earliest():
    options = kafka_read_options(TOPIC)
    assert options["subscribe"] == "payments.raw"
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert "minPartitions" not in options
    scaled = kafka_read_options(TOPIC, min_partitions=4000, max_offsets_per_trigger=50_000_000)
    assert scaled["minPartitions"] == "4000" and scaled["maxOffsetsPerTrigger"] == "50000000"


def test_write_options_carry_producer_settings():
    options = kafka_write_options(KafkaTopic("b:9092", "payments.alerts", {"kafka.compression.type": "zstd"}))
    assert options["topic"] == "payments.alerts"
    for key, value in PRODUCER_OPTIONS.items():
        assert options[key] == value
    assert PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "5",
                                "kafka.linger.ms": "5", "kafka.batch.size": "16384"}
    assert options["kafka.compression.type"] == "zstd"


def test_kafka_frame_decodes_like_landed_records(spark):
    # A record shaped like Spark's Kafka source output; values made up for the test.
    value = json.dumps({"payment_id": "p1", "bank_code": "HDFC", "amount": 10.5, "payment_type": "IMPS",
                        "status": "SUCCESS", "event_time": "2026-03-02T00:00:01.250"}).encode()
    frame = spark.createDataFrame(
        [(b"HDFC", value, "payments.raw", 3, 42, ts("2026-03-02 00:00:01.300"), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    messages = kafka_as_messages(frame)
    assert messages.columns == ["topic", "kafka_partition", "kafka_offset", "broker_time", "msg_key", "msg_value"]
    (row,) = decode_payments(messages).collect()
    assert tuple(row) == ("p1", "HDFC", 10.5, "IMPS", "SUCCESS", ts("2026-03-02 00:00:01.25"))


def test_folder_topic_publish_once_per_tag(spark, tmp_path):
    # Payments made up for the test.
    rows = [("p1", "HDFC", 1.0, "IMPS", "SUCCESS", ts("2026-03-02 00:00:01")),
            ("p2", None, 2.0, "NEFT", "FAILED", ts("2026-03-02 00:00:02"))]
    records = encode_payments(spark.createDataFrame(rows, PAYMENT_SCHEMA))
    topic = FolderTopic(str(tmp_path / "topic"), "payments.raw")
    assert read_messages_as_text(spark, topic).count() == 0
    publish(records, topic, batch_tag="t-1")
    publish(records, topic, batch_tag="t-1")
    publish(records, topic)
    back = read_messages_as_text(spark, topic).collect()
    assert len(back) == 4
    assert {r.topic for r in back} == {"payments.raw"}
    assert sorted(json.loads(r.msg_value)["payment_id"] for r in back) == ["p1", "p1", "p2", "p2"]
