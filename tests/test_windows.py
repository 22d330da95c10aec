"""Window metrics, failure rates and alerts on small built payments."""

from __future__ import annotations

import json
from fractions import Fraction

import pytest
from conftest import rows_of, ts

from paystream.operators.windows import (
    bank_alert_summary, failure_alerts, failure_rates, outage_episodes, register_metrics_view,
    window_metrics,
)
from paystream.schemas import PAYMENT_SCHEMA
from paystream.sources.wire import alert_messages

BASE = "2024-01-01 00:00:"


def at(seconds: str):
    return ts(BASE + seconds)


def golden_payments(spark):
    """One group per rule of the window aggregate, made up for the test; times are seconds after midnight."""
    rows = []
    rows += [("g1-%d" % i, "HDFC", 100.0, "IMPS", "SUCCESS", at("01")) for i in range(19)]
    rows += [("g1-f", "HDFC", 100.0, "IMPS", "FAILED", at("01"))]
    rows += [("g2-%d" % i, "ICICI", 100.0, "NEFT", "SUCCESS", at("01")) for i in range(18)]
    rows += [("g2-f", "ICICI", 100.0, "NEFT", "FAILED", at("01"))]
    rows += [("g3", "SBI", 250.5, "RTGS", "PENDING", at("02"))]
    rows += [("g4", "AXIS", None, "RTGS", "FAILED", at("09.999"))]
    rows += [("g5", "AXIS", 300.25, "RTGS", "SUCCESS", at("10"))]
    rows += [("g6", None, 10.0, "IMPS", "SUCCESS", at("05"))]
    rows += [("g7", "HDFC", 50.0, "IMPS", "SUCCESS", at("12"))] * 2
    rows += [("g8", "HDFC", 5.0, "IMPS", "failed", at("21"))]
    rows += [("no-time", "HDFC", 1.0, "IMPS", "FAILED", None)]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


EXPECTED_METRICS = {
    ("HDFC", at("00"), at("10"), 2000.0, 19, 1),
    ("ICICI", at("00"), at("10"), 1900.0, 18, 1),
    ("SBI", at("00"), at("10"), 250.5, 0, 0),
    ("AXIS", at("00"), at("10"), None, 0, 1),
    ("AXIS", at("10"), at("20"), 300.25, 1, 0),
    (None, at("00"), at("10"), 10.0, 1, 0),
    ("HDFC", at("10"), at("20"), 100.0, 2, 0),
    ("HDFC", at("20"), at("30"), 5.0, 0, 0),
}


def test_window_metrics_golden(spark):
    got = rows_of(window_metrics(golden_payments(spark)))
    assert set(got) == EXPECTED_METRICS
    assert all(n == 1 for n in got.values())


def test_failure_rates_golden(spark):
    got = {(r.bank_code, r.window_end): r.failure_rate
           for r in failure_rates(window_metrics(golden_payments(spark))).collect()}
    assert got[("HDFC", at("10"))] == pytest.approx(0.05)
    assert got[("ICICI", at("10"))] == pytest.approx(1 / 19)
    assert got[("SBI", at("10"))] is None
    assert got[("AXIS", at("10"))] == 1.0
    assert got[("HDFC", at("30"))] is None
    assert len(got) == len(EXPECTED_METRICS)


def test_failure_alerts_golden(spark):
    alerts = failure_alerts(window_metrics(golden_payments(spark)))
    got = {(r.bank_code, r.window_end) for r in alerts.collect()}
    # Exactly 1 in 20 does not alert; 1 in 19 and 1 in 1 do.
    assert got == {("ICICI", at("10")), ("AXIS", at("10"))}


def test_alert_message_format(spark):
    alerts = failure_alerts(window_metrics(golden_payments(spark)))
    messages = {r.bank_code: r for r in alert_messages(alerts).collect()}
    axis = messages["AXIS"]
    assert axis.msg_key is None
    assert json.loads(axis.msg_value) == {
        "bank_code": "AXIS", "window_end": "2024-01-01 00:00:10", "failure_rate": 1.0}
    assert list(json.loads(axis.msg_value)) == ["bank_code", "window_end", "failure_rate"]


def test_null_bank_alert_message_keeps_null_field(spark):
    rows = [("x", None, 1.0, "IMPS", "FAILED", at("03"))]
    alerts = failure_alerts(window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA)))
    (msg,) = alert_messages(alerts).collect()
    assert json.loads(msg.msg_value) == {
        "bank_code": None, "window_end": "2024-01-01 00:00:10", "failure_rate": 1.0}


@pytest.mark.parametrize("failed,success,alerts", [
    (1, 19, False), (1, 18, True), (1, 0, True), (0, 0, False), (0, 5, False),
    (5, 95, False), (6, 94, True), (50, 950, False), (51, 949, True),
])
def test_threshold_is_strict_and_exact(spark, failed, success, alerts):
    rows = [("p", "B", 1.0, "IMPS", "FAILED", at("01"))] * failed
    rows += [("p", "B", 1.0, "IMPS", "SUCCESS", at("01"))] * success
    rows += [("p", "B", 1.0, "IMPS", "PENDING", at("01"))]
    got = failure_alerts(window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA))).count()
    assert got == (1 if alerts else 0)


def test_threshold_parameter(spark):
    rows = [("p", "B", 1.0, "IMPS", "FAILED", at("01"))] * 1
    rows += [("p", "B", 1.0, "IMPS", "SUCCESS", at("01"))] * 9
    metrics = window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA))
    assert failure_alerts(metrics, 0.1).count() == 0
    assert failure_alerts(metrics, Fraction(1, 11)).count() == 1


def test_one_minute_windows(spark):
    rows = [("a", "B", 1.0, "IMPS", "SUCCESS", at("01")),
            ("b", "B", 2.0, "IMPS", "FAILED", at("59.999")),
            ("c", "B", 4.0, "IMPS", "SUCCESS", ts("2024-01-01 00:01:00"))]
    got = rows_of(window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA), "1 minute"))
    assert set(got) == {("B", at("00"), ts("2024-01-01 00:01:00"), 3.0, 1, 1),
                        ("B", ts("2024-01-01 00:01:00"), ts("2024-01-01 00:02:00"), 4.0, 1, 0)}


def test_windows_do_not_depend_on_session_time_zone(spark):
    rows = [("a", "B", 1.0, "IMPS", "SUCCESS", ts("2026-03-08 02:30:00.5"))]
    frame = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    before = rows_of(window_metrics(frame))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows_of(window_metrics(frame)) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert set(before) == {("B", ts("2026-03-08 02:30:00"), ts("2026-03-08 02:30:10"), 1.0, 1, 0)}


def test_bank_alert_summary_laws(spark):
    summary = {r.bank_code: r for r in bank_alert_summary(window_metrics(golden_payments(spark))).collect()}
    assert set(summary) == {"HDFC", "ICICI", "SBI", "AXIS", None}
    assert summary["HDFC"].windows == 3 and summary["HDFC"].alert_windows == 0
    assert summary["HDFC"].max_failure_rate == pytest.approx(0.05)
    assert summary["HDFC"].first_alert_end is None
    assert summary["AXIS"].alert_windows == 1
    assert summary["AXIS"].first_alert_end == summary["AXIS"].last_alert_end == at("10")
    assert summary["SBI"].max_failure_rate is None
    for r in summary.values():
        assert r.alert_windows <= r.windows


def test_view_serves_sql_consumers(spark):
    view = register_metrics_view(golden_payments(spark))
    assert set(rows_of(view)) == EXPECTED_METRICS
    alerts = spark.sql("SELECT bank_code FROM payment_aggregates "
                       "WHERE failed_count * 20 > failed_count + success_count")
    assert {r.bank_code for r in alerts.collect()} == {"ICICI", "AXIS"}


def test_outage_episodes_join_back_to_back_windows(spark):
    rows = []
    for second, failed in [("01", 1), ("11", 2), ("21", 1), ("41", 1)]:
        rows += [("p", "B", 1.0, "IMPS", "FAILED", at(second))] * failed
        rows += [("p", "B", 1.0, "IMPS", "SUCCESS", at(second))]
    rows += [("p", None, 1.0, "IMPS", "FAILED", at("05"))]
    rows += [("p", "C", 1.0, "IMPS", "SUCCESS", at("15"))] * 30
    episodes = {tuple(r) for r in outage_episodes(window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA))).collect()}
    assert episodes == {
        ("B", at("00"), at("30"), 3, 4, 7, 2 / 3),
        ("B", at("40"), at("50"), 1, 1, 2, 0.5),
        (None, at("00"), at("10"), 1, 1, 1, 1.0),
    }
