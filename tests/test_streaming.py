"""The stream job: watermark, append-once emission, restart, fan-out, replay."""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import rows_of, ts

from paystream.operators.windows import window_metrics
from paystream.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA
from paystream.sources import tables
from paystream.sources.store import ParquetTable, ensure_metrics_table, read_metrics
from paystream.sources.tables import land, stream_parquet
from paystream.sources.topics import FolderTopic, read_records
from paystream.streaming.job import (
    run_until_done, start_exactly_once_stream, start_metrics_folder_stream, start_metrics_stream, start_payment_stream,
)
from paystream.streaming.jobs import in_arrivals, stream_lost_payments_job
from paystream.streaming.late import LateRouter, reconcile, start_late_routing
from paystream.streaming.sinks import AlertSink, DebugSink, MetricsSink

BASE = datetime(2024, 1, 1)

# Event times (seconds after midnight) of each micro-batch, one file per batch;
# the payments are made up for the test.
BATCHES = [[1, 9.999], [14.999], [2], [15], [3], [4], [11, 27], [28], [12]]


def land_payment_files(folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, seconds in enumerate(batches, start=first):
        table = pa.table({
            "payment_id": [f"p{i}-{j}" for j in range(len(seconds))],
            "bank_code": ["HDFC"] * len(seconds),
            "amount": [1.0] * len(seconds),
            "payment_type": ["IMPS"] * len(seconds),
            "status": ["SUCCESS"] * len(seconds),
            "event_time": pa.array([BASE + timedelta(seconds=s) for s in seconds], pa.timestamp("us")),
        })
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))


def run_payments(spark, landing, store, checkpoint):
    stream = stream_parquet(spark, landing, PAYMENT_SCHEMA, max_files_per_trigger=1)
    run_until_done(start_metrics_stream(stream, [MetricsSink(store)], checkpoint))


def at(seconds):
    return BASE + timedelta(seconds=seconds)


EXPECTED_WINDOWS = {("HDFC", at(0), at(10), 4.0, 4, 0), ("HDFC", at(10), at(20), 3.0, 3, 0)}


def test_watermark_emits_each_window_once_and_drops_late_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_payment_files(landing, BATCHES)
    store = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, store)
    run_payments(spark, landing, store, str(tmp_path / "checkpoint"))
    got = rows_of(read_metrics(spark, store))
    assert set(got) == EXPECTED_WINDOWS
    assert all(n == 1 for n in got.values())


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    store = ParquetTable(str(tmp_path / "metrics"))
    checkpoint = str(tmp_path / "checkpoint")
    ensure_metrics_table(spark, store)
    land_payment_files(landing, BATCHES[:3])
    run_payments(spark, landing, store, checkpoint)
    assert read_metrics(spark, store).count() == 0
    land_payment_files(landing, BATCHES[3:], first=3)
    run_payments(spark, landing, store, checkpoint)
    got = rows_of(read_metrics(spark, store))
    assert set(got) == EXPECTED_WINDOWS
    assert all(n == 1 for n in got.values())


def raw_records(spark, n=400, banks=("HDFC", "SBI", None)):
    """A backlog of raw records, one bad value in twenty; made up for the test."""
    rows = []
    for i in range(n):
        event = BASE + timedelta(milliseconds=137 * i)
        bank = banks[i % len(banks)]
        body = {"payment_id": f"p{i}", "bank_code": bank, "amount": 10.0 + i,
                "payment_type": "IMPS", "status": "FAILED" if i % 7 == 0 else "SUCCESS",
                "event_time": event.isoformat(timespec="milliseconds")}
        value = b"{broken" if i % 20 == 3 else json.dumps(body).encode()
        rows.append(("payments.raw", i % 2, i // 2, event, None if bank is None else bank.encode(), value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def closed_batch_windows(spark, records):
    from paystream.sources.wire import decode_payments
    decoded = decode_payments(records)
    metrics = window_metrics(decoded)
    newest = decoded.agg({"event_time": "max"}).first()[0]
    return metrics.where(metrics.window_end <= newest - timedelta(seconds=5))


def test_stream_equals_batch_on_closed_windows_with_three_sinks(spark, tmp_path):
    records = raw_records(spark)
    landing = str(tmp_path / "landing")
    records.write.parquet(landing)
    store = ParquetTable(str(tmp_path / "metrics"))
    alerts = FolderTopic(str(tmp_path / "alerts"), "payments.alerts")
    ensure_metrics_table(spark, store)
    printed = spark.sparkContext.accumulator(0)
    stream = stream_parquet(spark, landing, MESSAGE_SCHEMA)
    sinks = [MetricsSink(store), DebugSink(printed), AlertSink(alerts)]
    run_until_done(start_payment_stream(stream, sinks, str(tmp_path / "checkpoint")))
    expected = closed_batch_windows(spark, records)
    got = read_metrics(spark, store)
    assert rows_of(got) == rows_of(expected)
    assert printed.value == expected.count()
    alert_values = [json.loads(bytes(r.msg_value)) for r in read_records(spark, alerts).collect()]
    expected_alerts = expected.where("failed_count * 20 > failed_count + success_count").count()
    assert len(alert_values) == expected_alerts > 0
    assert all(set(v) == {"bank_code", "window_end", "failure_rate"} for v in alert_values)


class FailAfterWrites:
    """Fails once, behind the other sinks, in the first batch or in the first with rows."""
    name = "failure"

    def __init__(self, with_rows):
        self.with_rows, self.failed = with_rows, False

    def write(self, metrics, batch_id, tag):
        if not self.failed and (not self.with_rows or not metrics.isEmpty()):
            self.failed = True
            raise RuntimeError("failure injected after the writes")


@pytest.mark.parametrize("with_rows", [False, True])
@pytest.mark.parametrize("count", [1, 2, 3])
def test_batch_replayed_after_its_writes_counts_once(spark, tmp_path, with_rows, count):
    records = raw_records(spark)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    records.write.parquet(landing)
    store, alerts = ParquetTable(str(tmp_path / "metrics")), FolderTopic(str(tmp_path / "alerts"), "payments.alerts")
    ensure_metrics_table(spark, store)
    sinks, failure = [MetricsSink(store), AlertSink(alerts), DebugSink()][:count], FailAfterWrites(with_rows)

    def run(chosen, folder):
        run_until_done(start_payment_stream(stream_parquet(spark, landing, MESSAGE_SCHEMA), chosen, folder))

    with pytest.raises(Exception):
        run([*sinks, failure], checkpoint)
    assert failure.failed
    run(sinks, checkpoint)
    expected = closed_batch_windows(spark, records)
    assert rows_of(read_metrics(spark, store)) == rows_of(expected)
    if count > 1:
        alerting = expected.where("failed_count * 20 > failed_count + success_count").count()
        assert read_records(spark, alerts).count() == alerting > 0


def test_metrics_folder_holds_a_replayed_batch_once(spark, tmp_path):
    records, landing, out = raw_records(spark), str(tmp_path / "landing"), str(tmp_path / "metrics")
    records.write.parquet(landing)
    stream = lambda: stream_parquet(spark, landing, MESSAGE_SCHEMA)
    run_until_done(start_metrics_folder_stream(stream(), out, str(tmp_path / "checkpoint")))
    # A checkpoint as a failure leaves it: every batch is planned, and none is marked as done.
    before = tmp_path / "before"
    shutil.copytree(tmp_path / "checkpoint", before, ignore=lambda folder, names: (
        names if folder.endswith(("commits", "state")) else []))
    run_until_done(start_metrics_folder_stream(stream(), out, str(before)))
    expected = closed_batch_windows(spark, records)
    assert expected.count() > 0
    assert rows_of(spark.read.parquet(out)) == rows_of(expected)


def test_new_checkpoint_writes_everything_again(spark, tmp_path):
    records, store = raw_records(spark), ParquetTable(str(tmp_path / "metrics"))
    landing = str(tmp_path / "landing")
    records.write.parquet(landing)
    for checkpoint in ("one", "two"):
        run_until_done(start_payment_stream(stream_parquet(spark, landing, MESSAGE_SCHEMA), [MetricsSink(store)],
                                            str(tmp_path / checkpoint)))
    assert set(rows_of(read_metrics(spark, store)).values()) == {2}


def test_one_minute_stream_windows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_payment_files(landing, [[1, 59, 61, 130]])
    store = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, store)
    from paystream.streaming.job import StreamSettings
    stream = stream_parquet(spark, landing, PAYMENT_SCHEMA)
    run_until_done(start_metrics_stream(stream, [MetricsSink(store)], str(tmp_path / "checkpoint"),
                                        StreamSettings(window="1 minute")))
    got = set(rows_of(read_metrics(spark, store)))
    assert got == {("HDFC", at(0), at(60), 2.0, 2, 0), ("HDFC", at(60), at(120), 1.0, 1, 0)}
    assert ts("2024-01-01 00:02:00") == at(120)


def test_state_partitions_are_pinned_for_the_run_and_restored(spark):
    from paystream.streaming.job import state_partitions
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        with state_partitions(spark):
            inside = int(spark.conf.get(key))
        assert inside == spark.sparkContext.defaultParallelism
        assert spark.conf.get(key) == "200"
        with state_partitions(spark, 3):
            assert spark.conf.get(key) == "3"
    finally:
        spark.conf.set(key, before)


def test_lost_payments_include_those_that_arrive_after_their_window_closed(spark, tmp_path):
    # Made up for the test: seconds of the event and of its arrival. The third payment is late.
    rows = []
    for i, (event, arrival) in enumerate([(1, 1), (31, 31), (2, 59), (58, 60)]):
        body = {"payment_id": f"p{i}", "bank_code": "HDFC", "amount": 10.0 + i, "payment_type": "IMPS",
                "status": "SUCCESS", "event_time": at(event).isoformat(timespec="milliseconds")}
        rows.append(("payments.raw", 0, i, at(arrival), b"HDFC", json.dumps(body).encode()))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "payment_messages.parquet"))
    assert set(rows_of(stream_lost_payments_job(spark, str(tmp_path)))) == {
        ("HDFC", at(0), at(10), True, 1, 0, 12.0), ("HDFC", at(50), at(60), False, 1, 0, 13.0)}


@pytest.mark.parametrize("count", [1, 3])
def test_arrivals_of_one_file_land_in_files_that_several_cores_read(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr(tables, "LANDED_ROWS", 10)
    times = [None, *(datetime(2026, 3, 2) + timedelta(seconds=k) for k in range(90))]
    spark.createDataFrame([(k, t) for k, t in enumerate(times)], "k int, broker_time timestamp").coalesce(1).write.parquet(str(tmp_path / "records"))
    parts = in_arrivals(spark.read.parquet(str(tmp_path / "records")), count)
    assert [sorted(r.k for r in part.collect()) for part in parts] == [
        [k for k in range(91) if max(k - 1, 0) * count // 90 == part] for part in range(count)]
    for part in parts:
        land(part, str(tmp_path / "landing"))
    files = list((tmp_path / "landing").glob("*.parquet"))
    assert sum(pq.read_metadata(f).num_rows for f in files) == 91
    assert max(pq.read_metadata(f).num_rows for f in files) == 10


def land_records(spark, landing, rows):
    """Made-up raw records: (offset, payment id, second, status)."""
    spark.createDataFrame([("payments.raw", 0, offset, None, b"HDFC", json.dumps(
        {"payment_id": payment, "bank_code": "HDFC", "amount": 1.0, "status": status,
         "event_time": at(second).isoformat(timespec="milliseconds")}).encode())
        for offset, payment, second, status in rows], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_resend_in_a_later_batch_counts_once(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, store)
    # Sent again and landed again; changed content; no id, once landed twice and once sent twice; then the end.
    batches = [[(0, "p1", 1, "SUCCESS"), (1, None, 2, "SUCCESS"), (2, "p2", 3, "FAILED")],
               [(3, "p1", 1, "SUCCESS"), (1, None, 2, "SUCCESS"), (4, None, 2, "SUCCESS"), (5, "p2", 3, "SUCCESS")],
               [(6, "p1", 1, "SUCCESS"), (7, "p9", 30, "SUCCESS")], [(8, "p1", 1, "SUCCESS")]]
    for rows in batches:
        land_records(spark, landing, rows)
        run_until_done(start_exactly_once_stream(stream_parquet(spark, landing, MESSAGE_SCHEMA), [MetricsSink(store)],
                                                 str(tmp_path / "checkpoint")))
    assert rows_of(read_metrics(spark, store)) == {("HDFC", at(0), at(10), 5.0, 4, 1): 1}


class _StopOnce(LateRouter):
    """Fails after the first batch's tables are written, before the stream commits it."""

    def write(self, batch, batch_id):
        super().write(batch, batch_id)
        raise RuntimeError("stopped before the commit")


def test_late_payments_are_kept_and_a_replayed_batch_counts_once(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = ParquetTable(str(tmp_path / "metrics"))
    ensure_metrics_table(spark, store)
    router = LateRouter(str(tmp_path / "routed"), store)
    stream = lambda: stream_parquet(spark, landing, MESSAGE_SCHEMA)
    land_records(spark, landing, [(0, "a", 1, "SUCCESS"), (1, "b", 15, "FAILED")])
    with pytest.raises(Exception, match="stopped before the commit"):
        run_until_done(start_late_routing(stream(), _StopOnce(router.folder, store), checkpoint))
    for rows in ([], [(2, "c", 2, "FAILED"), (3, "d", 12, "SUCCESS"), (4, "e", 26, "SUCCESS")], [(5, "f", 19, "SUCCESS")]):
        if rows:
            land_records(spark, landing, rows)
        run_until_done(start_late_routing(stream(), router, checkpoint))
    late, in_time = (rows_of(router.payments(spark, kept).select("payment_id")) for kept in (True, False))
    assert late == {("c",): 1, ("f",): 1} and in_time == {(name,): 1 for name in "abde"}
    windows = {("HDFC", at(0), at(10), 1.0, 1, 0): 1, ("HDFC", at(10), at(20), 2.0, 1, 1): 1}
    assert rows_of(read_metrics(spark, store)) == windows

    repaired = ParquetTable(str(tmp_path / "repaired"))
    lost = reconcile(router, spark.read.schema(MESSAGE_SCHEMA).parquet(landing), repaired)
    assert rows_of(lost) == {("HDFC", at(0), at(10), True, 1, 0, 1, 1.0): 1, ("HDFC", at(10), at(20), True, 1, 1, 0, 1.0): 1}
    assert rows_of(read_metrics(spark, repaired)) == {
        ("HDFC", at(0), at(10), 2.0, 1, 1): 1, ("HDFC", at(10), at(20), 3.0, 2, 1): 1}
