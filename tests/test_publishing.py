"""Wire records over whole tables, compared as parsed JSON."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from conftest import norm, rows_of

from paystream.operators.windows import failure_alerts, window_metrics
from paystream.plans import publishing, reports


def payment_tuples(df):
    out = Counter()
    for r in df.collect():
        out[(r.payment_id, r.bank_code, norm(r.amount), r.payment_type, r.status,
             None if r.event_time is None else r.event_time.isoformat(timespec="milliseconds"))] += 1
    return out


def json_tuples(values):
    out = Counter()
    for text in values:
        v = json.loads(text)
        out[(v.get("payment_id"), v.get("bank_code"), norm(v.get("amount")), v.get("payment_type"),
             v.get("status"), v.get("event_time"))] += 1
    return out


def test_encode_payments_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    records = publishing.encode_payments_job(spark, folder).collect()
    payments = reports.payments(spark, folder)
    assert len(records) == payments.count()
    assert json_tuples(r.msg_value for r in records) == payment_tuples(payments)
    for r in records:
        bank = json.loads(r.msg_value).get("bank_code")
        assert (r.msg_key is None) == (bank is None)
        if bank is not None:
            assert bytes(r.msg_key).decode("utf-8") == bank


def test_encode_decode_round_trip_whole_table(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = str(data_root / scale)
        back = publishing.encode_decode_roundtrip_job(spark, folder)
        expected = reports.payments(spark, folder).where("event_time IS NOT NULL")
        assert rows_of(back) == rows_of(expected), scale


def test_publish_job_reads_back_every_row(spark, data_root):
    folder = str(data_root / "sf0.01")
    records = publishing.payment_publish_job(spark, folder).collect()
    assert {r.topic for r in records} == {"payments.raw"}
    assert json_tuples(r.msg_value for r in records) == payment_tuples(reports.payments(spark, folder))


def test_alert_messages_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    messages = reports.alert_messages_job(spark, folder).collect()
    expected = Counter(
        (r.bank_code, r.window_end, norm(r.failure_rate))
        for r in failure_alerts(window_metrics(reports.payments(spark, folder))).collect())
    got = Counter()
    for m in messages:
        assert m.msg_key is None
        v = json.loads(m.msg_value)
        assert set(v) == {"bank_code", "window_end", "failure_rate"}
        end = datetime.strptime(v["window_end"], "%Y-%m-%d %H:%M:%S")
        assert (m.bank_code, m.window_end) == (v["bank_code"], end)
        got[(v["bank_code"], end, norm(v["failure_rate"]))] += 1
    assert got == expected
