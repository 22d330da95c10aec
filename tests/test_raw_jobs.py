"""Field inventory and quarantine repair on made-up records."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from conftest import ts

from paystream.operators.inventory import topic_fields
from paystream.operators.replay import repaired_payments, split_quarantine, still_quarantined
from paystream.schemas import MESSAGE_SCHEMA
from paystream.sources.wire import rejected_messages


def messages(spark, values):
    rows = [("payments.raw", 0, k, datetime(2026, 3, 2, k % 24, tzinfo=timezone.utc), None,
             value if value is None or isinstance(value, bytes) else value.encode()) for k, value in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_every_field_and_type_has_its_row(spark):
    values = ['{"amount": 1, "Amount": "1", "a b": {"x": 1}, "n": null}', '{"amount": 2.5, "é.\\"$": [1], "n": true}',
              '{"amount": 1e3, "amount": "x", "amount": "y"}', "{}", "null", "[1]", '{"cut": 1', '{"a": 1} {"b": 1}',
              '{"a": 1},{}]', b'{"bad": "\xff"}', "", None]
    found = {(r.field, r.json_type): (r.records, r.declared) for r in topic_fields(messages(spark, values)).collect()}
    assert found == {
        ("amount", "number"): (3, True), ("amount", "string"): (1, True), ("Amount", "string"): (1, False),
        ("a b", "object"): (1, False), ("n", "null"): (1, False), ("n", "boolean"): (1, False), ('é."$', "array"): (1, False)}
    assert topic_fields(messages(spark, values).limit(0)).count() == 0


def test_only_faults_of_writing_are_repaired(spark):
    times = {
        "2026-03-02T01:02:03Z": "2026-03-02 01:02:03", "2026-03-02 01:02:03.123987": "2026-03-02 01:02:03.123",
        "2026-03-02T01:02:03.5+05:30": "2026-03-01 19:32:03.500", "2026-03-01 23:00:00-01:30": "2026-03-02 00:30:00",
        1772413323123: "2026-03-02 01:02:03.123", 0: "1970-01-01 00:00:00",
        # Not real, not whole, or not written in an accepted way.
        "2026-02-30T00:00:00Z": None, "2026-03-02T24:00:00Z": None, "2026-03-02T01:02:03+0530": None,
        "2026-03-02  01:02:03": None, "1772413323123": None, 1.5: None, 10**30: None, "nope": None, None: None, True: None}
    values = [json.dumps({"payment_id": f"p{k}", "amount": "7.5", "event_time": t}) for k, t in enumerate(times)]
    rejected = rejected_messages(messages(spark, [*values, "{}", "[]", None]))
    split = split_quarantine(rejected.union(rejected))
    repaired = {r.kafka_offset: (r.payment_id, r.amount, r.event_time) for r in repaired_payments(split).collect()}
    assert repaired == {k: (f"p{k}", 7.5, ts(t)) for k, t in enumerate(times.values()) if t}
    assert still_quarantined(split).count() == 2 * (len(values) + 3 - len(repaired))
