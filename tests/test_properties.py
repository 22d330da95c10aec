"""Properties: alerts are debug rows, partitioning changes nothing, exact threshold."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from conftest import rows_of
from hypothesis import given, settings
from hypothesis import strategies as st

from paystream.operators.windows import failure_alerts, failure_rates, window_metrics
from paystream.plans import raw, reports
from paystream.schemas import PAYMENT_SCHEMA
from paystream.sources.wire import decode_payments


def test_alerts_are_debug_rows(spark, data_root):
    metrics = window_metrics(reports.payments(spark, str(data_root / "sf0.01")))
    alerts = rows_of(failure_alerts(metrics))
    debug = rows_of(failure_rates(metrics).select("bank_code", "window_end", "failure_rate"))
    assert alerts and not (alerts - debug)
    for bank, end, rate in alerts:
        assert 0.05 < rate <= 1


def test_partitioning_does_not_change_results(spark, data_root):
    payments = reports.payments(spark, str(data_root / "odd"))
    expected = rows_of(window_metrics(payments))
    for n in (1, 3, 17):
        assert rows_of(window_metrics(payments.repartition(n))) == expected
        assert rows_of(window_metrics(payments.repartition(n, "event_time"))) == expected
    messages = raw.messages(spark, str(data_root / "odd"))
    decoded = rows_of(decode_payments(messages))
    assert rows_of(decode_payments(messages.repartition(5))) == decoded


@settings(max_examples=25, deadline=None)
@given(failed=st.integers(0, 60), success=st.integers(0, 400), other=st.integers(0, 3),
       threshold=st.sampled_from([Fraction(1, 20), Fraction(1, 10), Fraction(1, 3), 0.05, 0.2]))
def test_alert_iff_rate_strictly_above_threshold(spark, failed, success, other, threshold):
    # One window of payments made up for the test.
    at = datetime(2026, 3, 2) + timedelta(seconds=3)
    rows = ([("p", "B", 1.0, "IMPS", "FAILED", at)] * failed
            + [("p", "B", 1.0, "IMPS", "SUCCESS", at)] * success
            + [("p", "B", 1.0, "IMPS", "PENDING", at)] * other)
    if not rows:
        return
    metrics = window_metrics(spark.createDataFrame(rows, PAYMENT_SCHEMA))
    alerted = failure_alerts(metrics, threshold).count() == 1
    limit = threshold if isinstance(threshold, Fraction) else Fraction(str(threshold))
    assert alerted == (failed + success > 0 and Fraction(failed, failed + success) > limit)
