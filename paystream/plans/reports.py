"""Batch reports over the typed payments table.

Each job reads ``<folder>/payments.parquet`` and returns a DataFrame; the
window size and threshold are the stream job's defaults (10 seconds, 5%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.rates import DEFAULT_THRESHOLD
from paystream.operators.sketches import payment_summaries, rolling_distinct, summary_error
from paystream.operators.windows import (
    DEFAULT_WINDOW, bank_alert_summary, daily_report, failure_alerts, failure_rates, outage_episodes,
    register_metrics_view, window_metrics,
)
from paystream.schemas import ALERT_SCHEMA
from paystream.session import work_folder
from paystream.sources.tables import PAYMENTS, materialize, read_table
from paystream.sources.topics import FolderTopic, publish, read_records
from paystream.sources.wire import ALERT_TOPIC, alert_messages
from paystream.streaming.sinks import print_debug_rows

ONE_MINUTE = "1 minute"


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENTS)


def window_metrics_job(spark: SparkSession, folder: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per-bank window metrics of every payment."""
    return window_metrics(payments(spark, folder), size)


def window_metrics_1min_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bank window metrics with one-minute windows."""
    return window_metrics_job(spark, folder, ONE_MINUTE)


def payment_aggregates_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ``payment_aggregates`` view and select everything from it."""
    return register_metrics_view(payments(spark, folder))


def failure_rates_job(spark: SparkSession, folder: str, print_rows: bool = True) -> DataFrame:
    """Every bank-window with its failure rate; the rows are also printed.

    The rates are written once to a work table, which both the printer and
    the caller read, so the payments are aggregated once.
    """
    rates = failure_rates(window_metrics(payments(spark, folder)))
    if not print_rows:
        return rates
    rates = materialize(rates, work_folder(spark, "debug-rates"))
    print_debug_rows(rates)
    return rates


def failure_alerts_job(spark: SparkSession, folder: str, size: str = DEFAULT_WINDOW,
                       threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Bank-windows whose failure rate is above the threshold."""
    return failure_alerts(window_metrics(payments(spark, folder), size), threshold)


def failure_alerts_1min_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over one-minute windows."""
    return failure_alerts_job(spark, folder, ONE_MINUTE)


def bank_alert_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bank overview of windows, alerts and the worst failure rate."""
    return bank_alert_summary(window_metrics(payments(spark, folder)))


def bank_outage_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank, consecutive alerting 10-second windows merged into episodes."""
    return outage_episodes(window_metrics(payments(spark, folder)))


def parse_alert_records(records: DataFrame) -> DataFrame:
    """Alert-topic records with the alert's bank and window end read back."""
    text = F.col("msg_value").cast("string")
    parsed = F.from_json(text, "bank_code string, window_end string, failure_rate double")
    return records.select(
        parsed.bank_code.alias("bank_code"),
        F.to_timestamp_ntz(parsed.window_end, F.lit("yyyy-MM-dd HH:mm:ss")).alias("window_end"),
        F.col("msg_key"),
        text.alias("msg_value"),
    )


def alert_messages_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Publish every alert as JSON without a key, and read the topic back."""
    target = target or FolderTopic(work_folder(spark, "alerts-topic"), ALERT_TOPIC)
    alerts = failure_alerts(window_metrics(payments(spark, folder)))
    publish(alert_messages(alerts), target)
    return parse_alert_records(read_records(spark, target))


def alerts_from_records(records: DataFrame) -> DataFrame:
    """Alerts (bank, window end, rate) parsed from alert-topic records."""
    parsed = F.from_json(F.col("msg_value").cast("string"),
                         "bank_code string, window_end string, failure_rate double")
    return records.select(
        parsed.bank_code.alias("bank_code"),
        F.to_timestamp_ntz(parsed.window_end, F.lit("yyyy-MM-dd HH:mm:ss")).alias("window_end"),
        parsed.failure_rate.alias("failure_rate"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in ALERT_SCHEMA.fields])


def daily_payment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payments of each day per bank and type, with subtotals."""
    return daily_report(payments(spark, folder))


def rolling_distinct_payments_job(spark: SparkSession, folder: str, summaries: str | None = None,
                                  errors: str | None = None) -> DataFrame:
    """Distinct payments of each bank's last 24 hours, hour by hour, from stored summaries.

    The summaries and their measured error are written as tables of their own.
    """
    landed = payments(spark, folder)
    stored = materialize(payment_summaries(landed), summaries or work_folder(spark, "payment-summaries"))
    summary_error(landed, stored).write.parquet(errors or work_folder(spark, "summary-errors"))
    return rolling_distinct(stored)


# Reference SQL (DuckDB, tables registered as views under their names).

WINDOW_METRICS_10S_SQL = """
-- Per-bank totals and outcome counts over 10-second epoch-aligned windows.
SELECT bank_code,
       make_timestamp(w) AS window_start,
       make_timestamp(w + 10000000) AS window_end,
       SUM(amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
      FROM payments WHERE event_time IS NOT NULL)
GROUP BY bank_code, w
"""

WINDOW_METRICS_1MIN_SQL = """
-- Per-bank totals and outcome counts over 1-minute epoch-aligned windows.
SELECT bank_code,
       make_timestamp(w) AS window_start,
       make_timestamp(w + 60000000) AS window_end,
       SUM(amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS w
      FROM payments WHERE event_time IS NOT NULL)
GROUP BY bank_code, w
"""

FAILURE_RATES_10S_SQL = """
-- Every 10-second bank-window with its counts and failure rate (NULL when undecided).
SELECT bank_code, window_end, success_count, failed_count,
       CAST(failed_count AS DOUBLE) / NULLIF(failed_count + success_count, 0) AS failure_rate
FROM (
SELECT bank_code,
       make_timestamp(w + 10000000) AS window_end,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
      FROM payments WHERE event_time IS NOT NULL)
GROUP BY bank_code, w)
"""

FAILURE_ALERTS_10S_SQL = """
-- 10-second bank-windows whose failure rate is strictly above 5%.
SELECT bank_code, window_end,
       CAST(failed_count AS DOUBLE) / (failed_count + success_count) AS failure_rate
FROM (
SELECT bank_code,
       make_timestamp(w + 10000000) AS window_end,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_count
FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
      FROM payments WHERE event_time IS NOT NULL)
GROUP BY bank_code, w)
WHERE failed_count + success_count > 0 AND failed_count * 20 > failed_count + success_count
"""

FAILURE_ALERTS_1MIN_SQL = """
-- 1-minute bank-windows whose failure rate is strictly above 5%.
SELECT bank_code, window_end,
       CAST(failed_count AS DOUBLE) / (failed_count + success_count) AS failure_rate
FROM (
SELECT bank_code,
       make_timestamp(w + 60000000) AS window_end,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_count
FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 60000000) + 60000000) % 60000000 AS w
      FROM payments WHERE event_time IS NOT NULL)
GROUP BY bank_code, w)
WHERE failed_count + success_count > 0 AND failed_count * 20 > failed_count + success_count
"""

BANK_ALERT_SUMMARY_SQL = """
-- Per bank: 10-second windows with traffic, alerting windows, worst rate, first and last alert.
WITH m AS (
  SELECT bank_code,
         make_timestamp(w + 10000000) AS window_end,
         COUNT(*) FILTER (WHERE status = 'SUCCESS') AS s,
         COUNT(*) FILTER (WHERE status = 'FAILED') AS f
  FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
        FROM payments WHERE event_time IS NOT NULL)
  GROUP BY bank_code, w)
SELECT bank_code,
       CAST(COUNT(*) AS BIGINT) AS windows,
       CAST(COUNT(*) FILTER (WHERE s + f > 0 AND f * 20 > s + f) AS BIGINT) AS alert_windows,
       MAX(CAST(f AS DOUBLE) / NULLIF(s + f, 0)) AS max_failure_rate,
       MIN(window_end) FILTER (WHERE s + f > 0 AND f * 20 > s + f) AS first_alert_end,
       MAX(window_end) FILTER (WHERE s + f > 0 AND f * 20 > s + f) AS last_alert_end
FROM m GROUP BY bank_code
"""

BANK_OUTAGE_EPISODES_SQL = """
-- Runs of back-to-back alerting 10-second windows per bank.
WITH m AS (
  SELECT bank_code, w,
         COUNT(*) FILTER (WHERE status = 'SUCCESS') AS s,
         COUNT(*) FILTER (WHERE status = 'FAILED') AS f
  FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
        FROM payments WHERE event_time IS NOT NULL)
  GROUP BY bank_code, w),
a AS (SELECT * FROM m WHERE s + f > 0 AND f * 20 > s + f),
n AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR prev + 10000000 <> w THEN 1 ELSE 0 END)
              OVER (PARTITION BY bank_code ORDER BY w ROWS UNBOUNDED PRECEDING) AS episode
  FROM (SELECT *, LAG(w) OVER (PARTITION BY bank_code ORDER BY w) AS prev FROM a))
SELECT bank_code,
       make_timestamp(MIN(w)) AS episode_start,
       make_timestamp(MAX(w) + 10000000) AS episode_end,
       CAST(COUNT(*) AS BIGINT) AS windows,
       CAST(SUM(f) AS BIGINT) AS failed_count,
       CAST(SUM(f + s) AS BIGINT) AS decided_count,
       MAX(CAST(f AS DOUBLE) / (f + s)) AS max_failure_rate
FROM n GROUP BY bank_code, episode
"""

DAILY_REPORT_SQL = """
SELECT CASE WHEN GROUPING(bank_code) = 1 THEN 'day' WHEN GROUPING(payment_type) = 1 THEN 'bank' ELSE 'type' END AS level,
       CAST(event_time AS DATE) AS day, bank_code, payment_type,
       COUNT(*) AS payments, SUM(amount) AS total_amount,
       SUM(amount) FILTER (WHERE status = 'SUCCESS') AS success_amount,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') / NULLIF(COUNT(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')), 0) AS failure_rate
FROM payments WHERE event_time IS NOT NULL
GROUP BY GROUPING SETS ((CAST(event_time AS DATE), bank_code, payment_type), (CAST(event_time AS DATE), bank_code),
                        (CAST(event_time AS DATE)))
"""
