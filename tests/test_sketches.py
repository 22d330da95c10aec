"""Rolling distinct counts against exact ones, over whole tables and made-up rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from conftest import ts

from paystream.operators.sketches import payment_summaries, rolling_distinct, summary_error
from paystream.plans.reports import payments, rolling_distinct_payments_job
from paystream.schemas import PAYMENT_SCHEMA


def exact(rows, hours=24):
    found = {}
    for bank, end in {(r.bank_code, r.event_time.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)) for r in rows}:
        own = [r for r in rows if r.bank_code == bank and end - timedelta(hours=hours) <= r.event_time < end]
        found[bank, end] = (len(own), len({r.payment_id for r in own} - {None}))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_is_close_to_the_exact_number(spark, data_root, scale):
    folder = str(data_root / scale)
    expected = exact([r for r in payments(spark, folder).collect() if r.event_time])
    found = {(r.bank_code, r.span_end): r for r in rolling_distinct_payments_job(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, (count, distinct) in expected.items():
        assert found[key].payments == count and found[key].span_start == key[1] - timedelta(hours=24)
        assert abs(found[key].distinct_payments - distinct) <= 0.05 * distinct


def test_ids_count_as_written_and_once_a_span(spark):
    rows = [(name, "B", 1.0, None, None, ts(f"2026-03-02 {hour:02d}:10:00")) for name, hour in
            [("a", 0), ("a", 3), ("a ", 3), ("A", 3), ("", 3), (None, 3), ("a", 3)]] + [(None, None, 1.0, None, None, ts("2026-03-02 00:00:00"))]
    made = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    summaries = payment_summaries(made)
    assert {(r.bank_code, r.span_end.hour): (r.payments, r.distinct_payments) for r in rolling_distinct(summaries).collect()} == {
        ("B", 1): (1, 1.0), ("B", 4): (7, 4.0), (None, 1): (1, 0.0)}
    assert {(r.bank_code, r.exact, r.estimate, r.error) for r in summary_error(made, summaries).collect()} == {("B", 4, 4, 0.0), (None, 0, 0, 0.0)}
