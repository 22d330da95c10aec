"""Physical plans: pruned scans, one shuffle per aggregate, no Python rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import ts
from pyspark.sql import functions as F

from paystream.functions.time import instant_to_ntz, ntz_micros, ntz_to_instant, truncate_to_millis
from paystream.operators.audit import MAX_RANGE_PARTITIONS, late_arrivals
from paystream.operators.windows import failure_alerts, window_metrics
from paystream.plans import raw, reports
from paystream.sources.wire import decode_payments


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_metrics_scan_is_pruned_and_aggregates_partially(spark, data_root):
    df = reports.window_metrics_job(spark, str(data_root / "sf0.01"))
    plan = plan_text(df)
    assert "ReadSchema: struct<bank_code:string,amount:double,status:string,event_time:timestamp_ntz>" in plan
    assert "payment_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_alerts_filter_runs_after_the_single_aggregate(spark, data_root):
    df = failure_alerts(window_metrics(reports.payments(spark, str(data_root / "sf0.01"))))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "isnotnull(event_time" in plan


def test_decoding_parses_each_record_once_in_the_jvm(spark, data_root):
    df = decode_payments(raw.messages(spark, str(data_root / "sf0.01")))
    plan = plan_text(df)
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_helpers_ignore_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    values = [ts("2026-03-08 02:30:00.123456"), ts("2026-07-01 00:00:00.5"), ts("1960-01-01 00:00:00.25")]
    frame = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = frame.select(
            ntz_micros(F.col("t")).alias("m"),
            instant_to_ntz(ntz_to_instant(F.col("t"))).alias("back"),
            truncate_to_millis(F.col("t")).alias("ms"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = datetime(1970, 1, 1)
    for value, row in zip(values, rows):
        assert row.m == (value - epoch) // timedelta(microseconds=1)
        assert row.back == value
        assert row.ms == value.replace(microsecond=value.microsecond // 1000 * 1000)


def test_prefix_scan_broadcast_is_bounded(spark):
    decoded = spark.createDataFrame(
        [(0, 1, datetime(2026, 3, 2, 0, 0, 1), "B", datetime(2026, 3, 2, 0, 0, 1))],
        "kafka_partition int, kafka_offset bigint, broker_time timestamp, bank_code string, "
        "event_time timestamp_ntz")
    with pytest.raises(ValueError):
        late_arrivals(decoded, partitions=MAX_RANGE_PARTITIONS + 1)
