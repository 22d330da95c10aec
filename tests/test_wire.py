"""Decoding raw records leniently, and encoding payments for the wire."""

from __future__ import annotations

import json

import pytest
from conftest import rows_of, ts
from pyspark.sql import functions as F

from paystream.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA
from paystream.sources.wire import (
    decode_flags, decode_payments, encode_payments, rejected_messages,
)

# A well-formed message; the cases below alter it. Values are made up for the test.
SAMPLE = {"payment_id": "p1", "bank_code": "HDFC", "amount": 1250.75, "payment_type": "IMPS",
          "status": "SUCCESS", "currency": "INR", "event_time": "2024-01-01T00:00:01.123"}


def message(value, key=b"HDFC", offset=0):
    raw = value if isinstance(value, (bytes, type(None))) else value.encode("utf-8")
    return ("payments.raw", 0, offset, ts("2024-01-01 00:00:02"), key, raw)


def decode_one(spark, value):
    rows = decode_payments(spark.createDataFrame([message(value)], MESSAGE_SCHEMA)).collect()
    return rows[0] if rows else None


def altered(**changes):
    body = dict(SAMPLE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_well_formed(spark):
    row = decode_one(spark, json.dumps(SAMPLE))
    assert tuple(row) == ("p1", "HDFC", 1250.75, "IMPS", "SUCCESS", ts("2024-01-01 00:00:01.123"))


@pytest.mark.parametrize("value,field,expected", [
    (altered(extra_field=1), "amount", 1250.75),
    (altered(amount="12.5"), "amount", 12.5),
    (altered(amount="812.40"), "amount", 812.4),
    (altered(amount=12), "amount", 12.0),
    (altered(amount=1.0e7), "amount", 1.0e7),
    (altered(amount=1.5e20), "amount", 1.5e20),
    (altered(amount="abc"), "amount", None),
    (altered(amount="n/a"), "amount", None),
    (altered(amount=""), "amount", None),
    (altered(amount="12,50"), "amount", None),
    (altered(amount="1e5"), "amount", None),
    (altered(amount="NaN"), "amount", None),
    (altered(amount=True), "amount", None),
    (altered(amount={"v": 1}), "amount", None),
    (altered(amount=None), "amount", None),
    (altered(amount=...), "amount", None),
    (altered(bank_code=7), "bank_code", "7"),
    (altered(bank_code=7).replace(": 7", ": 12.50"), "bank_code", "12.50"),
    (altered(payment_id=7, note='"payment_id": 1.50,').replace(": 7", " : 1e3 "), "payment_id", "1e3"),
    (altered(bank_code="hdfc "), "bank_code", "hdfc "),
    (altered(bank_code="ÅLBK"), "bank_code", "ÅLBK"),
    (altered(bank_code=None), "bank_code", None),
    (altered(status="failed"), "status", "failed"),
    (altered(status=...), "status", None),
    (altered(event_time="2024-01-01T00:00:01"), "event_time", ts("2024-01-01 00:00:01")),
    (altered(event_time="2024-01-01T00:00:01.123456"), "event_time", ts("2024-01-01 00:00:01.123")),
    (altered(event_time="2024-01-01T00:00:01.123456789"), "event_time", ts("2024-01-01 00:00:01.123")),
    (altered(event_time="2024-01-01T00:00:01.5"), "event_time", ts("2024-01-01 00:00:01.5")),
])
def test_kept_with_field(spark, value, field, expected):
    row = decode_one(spark, value)
    assert row is not None
    assert row[field] == expected


@pytest.mark.parametrize("value", [
    altered(event_time=...),
    altered(event_time="nope"),
    altered(event_time=1704067201123),
    altered(event_time="2024-01-01 00:00:01.123"),
    altered(event_time="2024-01-01T00:00:01.123Z"),
    altered(event_time="2024-01-01T00:00:01.123+05:30"),
    altered(event_time="2024-02-30T00:00:01"),
    altered(event_time=None),
    json.dumps(SAMPLE)[:40],
    "",
    None,
    "null",
    "{}",
    "[" + json.dumps(SAMPLE) + "]",
    json.dumps(SAMPLE) + ",{}]",
    json.dumps(SAMPLE) + ",{}] junk",
    json.dumps(SAMPLE) + ',{"__end":"0"}]',
    altered(bank_code=7).replace(": 7", ": 012.50"),
    "plain text",
    b"\xff\xfe" + json.dumps(SAMPLE).encode("utf-8"),
    json.dumps(SAMPLE).replace('"', "'"),
    json.dumps(SAMPLE).replace("1250.75", "NaN"),
])
def test_dropped(spark, value):
    assert decode_one(spark, value) is None


def test_kept_and_rejected_partition_the_input(spark):
    values = [json.dumps(SAMPLE), "", None, "{}", altered(event_time="nope"), json.dumps(SAMPLE)]
    frame = spark.createDataFrame([message(v, offset=i) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    kept = decode_payments(frame).count()
    rejected = rejected_messages(frame)
    assert kept == 2
    assert sorted(r.kafka_offset for r in rejected.collect()) == [1, 2, 3, 4]
    assert rejected.columns == [f.name for f in MESSAGE_SCHEMA.fields]
    flags = decode_flags(frame)
    assert flags.where("kept").count() == kept


def odd_payments(spark):
    """Payments with the kinds of values the table holds; all made up for the test."""
    rows = [
        ("a1", "HDFC", 1250.75, "IMPS", "SUCCESS", ts("2026-03-02 00:00:01.123")),
        ("a2", " sbi", 0.1, "neft", "success", ts("2026-03-02 00:00:02")),
        ("a3", "ÅLBK", 49999.99, "RTGS", "FAILED", ts("2026-03-02 23:59:59.999")),
        ("a4", None, None, None, None, ts("2026-03-02 00:00:03")),
        ('quote"and\\slash', "tab\tcode", 12345678.9, "IMPS", "PENDING", ts("2026-03-02 00:00:04")),
        ("a5", "HDFC", 1e-7, "IMPS", "SUCCESS", ts("2026-03-02 00:00:05")),
        ("a6", "HDFC", 3.0, "IMPS", "SUCCESS", None),
        ("TXN-000000000000000000001", "ZEÑA", -0.0, "NEFT", "REVERSED", ts("1999-12-31 23:59:59.5")),
    ]
    return spark.createDataFrame(rows + rows[:2], PAYMENT_SCHEMA)


def test_encode_fields(spark):
    records = encode_payments(odd_payments(spark)).collect()
    first = records[0]
    assert bytes(first.msg_key) == b"HDFC"
    assert json.loads(first.msg_value) == {
        "payment_id": "a1", "bank_code": "HDFC", "amount": 1250.75, "payment_type": "IMPS",
        "status": "SUCCESS", "event_time": "2026-03-02T00:00:01.123"}
    null_bank = [r for r in records if json.loads(r.msg_value)["payment_id"] == "a4"][0]
    assert null_bank.msg_key is None
    assert "ÅLBK".encode("utf-8") in [bytes(r.msg_key) for r in records if r.msg_key is not None]


def test_decode_undoes_encode(spark):
    payments = odd_payments(spark)
    encoded = encode_payments(payments).select(
        "msg_key", F.col("msg_value").cast("binary").alias("msg_value"))
    back = decode_payments(encoded)
    assert rows_of(back) == rows_of(payments.where("event_time IS NOT NULL"))


def test_wire_time_ignores_session_time_zone(spark):
    rows = [("a", "B", 1.0, "IMPS", "SUCCESS", ts("2026-03-08 02:30:00.25"))]
    frame = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (record,) = encode_payments(frame).collect()
        back = decode_payments(encode_payments(frame).select(
            "msg_key", F.col("msg_value").cast("binary").alias("msg_value"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert json.loads(record.msg_value)["event_time"] == "2026-03-08T02:30:00.250"
    assert back[0].event_time == ts("2026-03-08 02:30:00.25")


def test_text_behind_the_object_or_a_value_drops_it(spark):
    # Deliberately corrupted records, made up for this test.
    good = '{"bank_code": "HDFC", "amount": "1.5", "event_time": "2026-03-02T00:00:00"}'
    bad = [good + tail for tail in (" garbage", "{}", "}", "]", ",{}", "] [")]
    bad.append(good.replace("00:00\"}", "00:00\\n\"}"))
    rows = spark.createDataFrame([(v.encode(),) for v in [good, good + " \n", *bad]], "msg_value binary")
    assert decode_payments(rows).count() == 2
    assert {bytes(r.msg_value).decode() for r in rejected_messages(rows).collect()} == set(bad)
    newline = spark.createDataFrame([(good.replace("1.5", "1.5\\n").encode(),)], "msg_value binary")
    assert decode_payments(newline).first().amount is None
