"""The dated archive and the delivery report, on made-up records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from conftest import rows_of

from paystream.operators.archive import archive_records, delivery_report, missing_ranges, read_archive
from paystream.schemas import MESSAGE_SCHEMA

START = datetime(2026, 3, 1, 23, 59, tzinfo=timezone.utc)


def records(offsets, partition=0):
    return [("payments.raw", partition, k, START + timedelta(seconds=k), None, f"value {k}".encode()) for k in offsets]


def test_an_archive_holds_each_record_once_under_its_date(spark, tmp_path):
    path, old = str(tmp_path / "archive"), spark.conf.get("spark.sql.session.timeZone")
    first = spark.createDataFrame(records([0, 1, 1, 59, 60, 200]) + records([1], 1), MESSAGE_SCHEMA)
    second = spark.createDataFrame(records([60, 61, 61]) + [("payments.raw", 2, 0, None, None, None)], MESSAGE_SCHEMA)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        for batch in (first, second, first, second):
            archive_records(batch, path)
        days = {r.archive_date and r.archive_date.day: r["count"] for r in read_archive(spark, path).groupBy("archive_date").count().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == {1: 4, 2: 3, None: 1}
    assert rows_of(read_archive(spark, path).drop("archive_date")) == rows_of(first.union(second).distinct())


def test_missing_ranges_are_found_inside_and_between_blocks(spark):
    draw = random.Random(2)
    held = {p: sorted(draw.sample(range(1000 * p, 1000 * p + 400), 150)) for p in range(3)} | {7: [5], 8: [0, 399]}
    rows = [row for p, offsets in held.items() for row in records(offsets + offsets[:p], p)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    missing = {(r.kafka_partition, k) for r in missing_ranges(messages, 16).collect() for k in range(r.first_missing, r.last_missing + 1)}
    assert missing == {(p, k) for p, own in held.items() for k in range(own[0], own[-1]) if k not in own}
    assert {tuple(r) for r in delivery_report(messages).collect()} == {
        (p, own[0], own[-1], len(own), len(own[:p]), own[-1] - own[0] + 1 - len(own)) for p, own in held.items()}
    assert missing_ranges(messages.limit(0)).count() == delivery_report(messages.limit(0)).count() == 0
