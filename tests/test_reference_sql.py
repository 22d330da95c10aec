"""Each job over whole tables equals its DuckDB reference SQL.

Run on the 0.01 scale tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from paystream.plans import raw, reports, store_jobs
from paystream.streaming import jobs as stream_jobs

CASES = [
    (reports.window_metrics_job, reports.WINDOW_METRICS_10S_SQL),
    (reports.window_metrics_1min_job, reports.WINDOW_METRICS_1MIN_SQL),
    (reports.payment_aggregates_view_job, reports.WINDOW_METRICS_10S_SQL),
    (lambda s, f: reports.failure_rates_job(s, f, print_rows=False), reports.FAILURE_RATES_10S_SQL),
    (reports.failure_alerts_job, reports.FAILURE_ALERTS_10S_SQL),
    (reports.failure_alerts_1min_job, reports.FAILURE_ALERTS_1MIN_SQL),
    (reports.bank_alert_summary_job, reports.BANK_ALERT_SUMMARY_SQL),
    (reports.bank_outage_episodes_job, reports.BANK_OUTAGE_EPISODES_SQL),
    (raw.decode_payments_job, raw.DECODED_PAYMENTS_SQL),
    (raw.rejected_messages_job, raw.REJECTED_RECORDS_SQL),
    (raw.decode_quality_by_partition_job, raw.DECODE_QUALITY_BY_PARTITION_SQL),
    (raw.duplicate_payment_ids_job, raw.DUPLICATE_PAYMENT_IDS_SQL),
    (raw.late_arrivals_job, raw.LATE_ARRIVALS_SQL),
    (raw.late_arrivals_by_bank_job, raw.LATE_ARRIVALS_BY_BANK_SQL),
    (lambda s, f: raw.payment_backfill_job(s, f, print_rows=False), raw.DECODED_WINDOW_METRICS_SQL),
    (raw.raw_archive_job, raw.DELIVERY_REPORT_SQL),
    (raw.topic_field_inventory_job, raw.TOPIC_FIELDS_SQL),
    (raw.quarantine_replay_job, raw.REPAIRED_PAYMENTS_SQL),
    (stream_jobs.exactly_once_stream_job, raw.DISTINCT_CLOSED_WINDOW_METRICS_SQL),
    (store_jobs.stored_failure_rates_job, store_jobs.STORED_FAILURE_RATES_SQL),
    (store_jobs.stored_failure_alerts_job, store_jobs.STORED_FAILURE_ALERTS_SQL),
    (store_jobs.stored_metrics_duplicates_job, store_jobs.STORED_DUPLICATE_WINDOWS_SQL),
    (reports.daily_payment_report_job, reports.DAILY_REPORT_SQL),
    (store_jobs.metrics_store_compaction_job, store_jobs.STORED_ROWS_BY_DAY_SQL),
    (store_jobs.stored_metrics_distinct_job, store_jobs.STORED_DISTINCT_ROWS_SQL),
    (store_jobs.stored_metrics_resolved_job, store_jobs.STORED_RESOLVED_SQL),
    (store_jobs.stored_metrics_load_check_job, store_jobs.STORED_ROW_COUNT_SQL),
    (store_jobs.metrics_table_init_job, store_jobs.STORED_ROWS_SQL),
    (store_jobs.metrics_merge_upsert_job, store_jobs.MERGED_STORE_SQL),
    (store_jobs.metrics_sink_roundtrip_job, reports.WINDOW_METRICS_10S_SQL),
    (stream_jobs.stream_window_metrics_job, stream_jobs.CLOSED_WINDOW_METRICS_10S_SQL),
    (stream_jobs.stream_window_metrics_1min_job, stream_jobs.CLOSED_WINDOW_METRICS_1MIN_SQL),
    (stream_jobs.stream_failure_alerts_job, stream_jobs.CLOSED_FAILURE_ALERTS_10S_SQL),
    (stream_jobs.payment_stream_job, raw.DECODED_CLOSED_WINDOW_METRICS_SQL),
    (stream_jobs.stream_lost_payments_job, raw.DECODED_LOST_PAYMENTS_SQL),
    (stream_jobs.payment_stream_fanout_job, raw.DECODED_FANOUT_COUNTS_SQL),
    (stream_jobs.metrics_folder_sink_job, raw.DECODED_CLOSED_WINDOW_METRICS_SQL),
    (stream_jobs.orchestrated_payment_run_job, stream_jobs.CLOSED_WINDOW_COUNT_10S_SQL),
]

IDS = [getattr(job, "__name__", "job") if job.__name__ != "<lambda>" else sql_name
       for (job, _), sql_name in zip(CASES, [f"case{i}" for i in range(len(CASES))])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = data_root / scale
    assert_matches_sql(job(spark, str(folder)), folder, sql)
