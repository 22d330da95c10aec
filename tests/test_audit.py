"""Audits of the raw topic against brute-force versions on built records."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

from conftest import ts

from paystream.operators.audit import (
    decode_quality_by_partition, duplicate_payment_ids, late_arrivals, late_arrivals_by_bank,
)
from paystream.schemas import MESSAGE_SCHEMA
from paystream.sources.wire import decode_with_source

START = ts("2026-03-02 00:00:00")


def built_records(seed: int = 7, n: int = 600):
    """Records with resends, copies landed twice, late and malformed rows; made up for the test."""
    rng = random.Random(seed)
    rows, offsets = [], defaultdict(int)
    broker = START
    for i in range(n):
        part = rng.randrange(3)
        broker += timedelta(milliseconds=rng.randrange(1, 400))
        lag = rng.choice([0.05] * 8 + [3.0, 12.0, 45.0, 700.0])
        event = broker - timedelta(seconds=lag)
        pid = f"id-{rng.randrange(n // 2)}"
        body = {"payment_id": pid, "bank_code": rng.choice(["HDFC", "SBI", None, "x "]),
                "amount": rng.choice([10.5, "7.25", "abc", None]),
                "status": rng.choice(["SUCCESS", "FAILED", "PENDING"]),
                "payment_type": "IMPS", "event_time": event.isoformat(timespec="milliseconds")}
        value = json.dumps(body).encode() if rng.random() > 0.05 else rng.choice([b"", b"{}", None, b"[1]"])
        key = None if body["bank_code"] is None else body["bank_code"].encode()
        row = ("payments.raw", part, offsets[part], broker, key, value)
        offsets[part] += 1
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def decoded_rows(spark, rows):
    kept = decode_with_source(frame(spark, rows), keep=("kafka_partition", "kafka_offset", "broker_time"))
    return kept.collect()


def test_decode_quality_laws(spark):
    rows = built_records()
    counts = decode_quality_by_partition(frame(spark, rows)).collect()
    assert sum(r.records for r in counts) == len(rows)
    for r in counts:
        assert r.kept + r.rejected == r.records
    kept = decoded_rows(spark, rows)
    assert sum(r.kept for r in counts) == len(kept)
    assert sum(r.null_bank for r in counts) == sum(1 for k in kept if k.bank_code is None)
    assert sum(r.null_amount for r in counts) == sum(1 for k in kept if k.amount is None)


def test_duplicate_payment_ids_brute_force(spark):
    rows = built_records()
    kept = [k for k in decoded_rows(spark, rows) if k.payment_id is not None]
    by_id = defaultdict(list)
    for k in kept:
        by_id[k.payment_id].append(k)
    expected = {}
    for pid, ks in by_id.items():
        if len(ks) > 1:
            expected[pid] = (len(ks), len({(k.kafka_partition, k.kafka_offset) for k in ks}),
                             len({(k.bank_code, k.amount, k.payment_type, k.status, k.event_time) for k in ks}))
    got = {r.payment_id: (r.copies, r.records, r.variants)
           for r in duplicate_payment_ids(frame(spark, rows)).collect()}
    assert got == expected
    for copies, records, variants in got.values():
        assert 1 <= variants <= copies and 1 <= records <= copies


def brute_force_late(kept, size_s=10, delay_s=5):
    positions = {}
    for k in kept:
        positions[(k.kafka_partition, k.kafka_offset)] = k
    ordered = sorted(positions.values(), key=lambda k: (k.broker_time, k.kafka_partition, k.kafka_offset))
    out, newest = {}, None
    for k in ordered:
        epoch = datetime(1970, 1, 1)
        micros = (k.event_time - epoch) // timedelta(microseconds=1)
        end = epoch + timedelta(microseconds=micros - micros % (size_s * 10**6) + size_s * 10**6)
        if newest is not None:
            watermark = newest - timedelta(seconds=delay_s)
            if end <= watermark:
                out[(k.kafka_partition, k.kafka_offset)] = (k.bank_code, k.event_time, end, watermark)
        newest = k.event_time if newest is None else max(newest, k.event_time)
    return out


def test_late_arrivals_brute_force_across_range_partitions(spark):
    rows = built_records(seed=11, n=900)
    kept = decoded_rows(spark, rows)
    expected = brute_force_late(kept)
    assert expected, "the built records should contain late rows"
    decoded = decode_with_source(frame(spark, rows),
                                 keep=("kafka_partition", "kafka_offset", "broker_time"))
    for partitions in (1, 4, 13):
        got = {(r.kafka_partition, r.kafka_offset): (r.bank_code, r.event_time, r.window_end, r.watermark)
               for r in late_arrivals(decoded, partitions=partitions).collect()}
        assert got == expected, partitions


def test_late_arrivals_by_bank_brute_force(spark):
    rows = built_records(seed=5, n=700)
    kept = decoded_rows(spark, rows)
    late = brute_force_late(kept)
    positions = {(k.kafka_partition, k.kafka_offset): k.bank_code for k in kept}
    expected = {}
    for key, bank in positions.items():
        records, late_count, worst = expected.get(bank, (0, 0, None))
        if key in late:
            _, _, end, watermark = late[key]
            overrun = (watermark - end).total_seconds()
            worst = overrun if worst is None else max(worst, overrun)
            late_count += 1
        expected[bank] = (records + 1, late_count, worst)
    decoded = decode_with_source(frame(spark, rows),
                                 keep=("kafka_partition", "kafka_offset", "broker_time"))
    got = {r.bank_code: (r.records, r.late_records,
                         None if r.max_overrun_seconds is None else round(r.max_overrun_seconds, 6))
           for r in late_arrivals_by_bank(decoded, partitions=5).collect()}
    assert got == {b: (n, k, None if w is None else round(w, 6)) for b, (n, k, w) in expected.items()}
