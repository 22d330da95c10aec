"""Stream jobs over the landed tables, each run to completion.

A landed table is read as a file stream (the stand-in for the Kafka topic
when no broker is reachable) with ``availableNow``: everything present is one
micro-batch, then the watermark advances once more and the windows it closes
are emitted. The jobs return what their sinks received, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.stored import lost_payments, row_count
from paystream.operators.windows import failure_rates, window_metrics
from paystream.plans.raw import messages
from paystream.plans.reports import alerts_from_records, payments
from paystream.schemas import DEBUG_SCHEMA, MESSAGE_SCHEMA, METRICS_SCHEMA
from paystream.session import work_folder
from paystream.sources.store import ParquetTable, ensure_metrics_table, read_metrics
from paystream.sources.tables import MESSAGES, PAYMENTS, land, stream_parquet, stream_table
from paystream.sources.topics import FolderTopic, publish, read_records, stream_messages
from paystream.sources.wire import ALERT_TOPIC, RAW_TOPIC, decode_payments, encode_payments
from paystream.streaming.job import (
    StreamSettings, run_until_done, start_exactly_once_stream, start_metrics_folder_stream, start_metrics_stream,
    start_payment_stream, state_partitions,
)
from paystream.streaming.sinks import AlertSink, DebugSink, MetricsSink

ONE_MINUTE = StreamSettings(window="1 minute")


def landed_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw records as a stream."""
    return stream_table(spark, folder, MESSAGES)


def _metrics_stream_of_payments(spark: SparkSession, folder: str,
                                settings: StreamSettings = StreamSettings()) -> DataFrame:
    store = ParquetTable(work_folder(spark, "stream-metrics"))
    ensure_metrics_table(spark, store)
    with state_partitions(spark):
        run_until_done(start_metrics_stream(stream_table(spark, folder, PAYMENTS), [MetricsSink(store)],
                                            work_folder(spark, "stream-checkpoint"), settings))
    return read_metrics(spark, store)


def stream_window_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 10-second window metrics of the payments table read as a stream."""
    return _metrics_stream_of_payments(spark, folder)


def stream_window_metrics_1min_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-minute window metrics of the payments table read as a stream."""
    return _metrics_stream_of_payments(spark, folder, ONE_MINUTE)


def stream_failure_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows printed with their failure rates as the stream runs.

    The printed rows are also kept in a metrics table, from which the
    returned debug rows are derived.
    """
    store = ParquetTable(work_folder(spark, "stream-debug"))
    ensure_metrics_table(spark, store)
    with state_partitions(spark):
        run_until_done(start_metrics_stream(stream_table(spark, folder, PAYMENTS),
                                            [DebugSink(), MetricsSink(store)],
                                            work_folder(spark, "stream-checkpoint")))
    return failure_rates(read_metrics(spark, store)).select(*DEBUG_SCHEMA.fieldNames())


def stream_failure_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of closed windows published as JSON, read back from the topic."""
    topic = FolderTopic(work_folder(spark, "stream-alerts"), ALERT_TOPIC)
    with state_partitions(spark):
        run_until_done(start_metrics_stream(stream_table(spark, folder, PAYMENTS), [AlertSink(topic)],
                                            work_folder(spark, "stream-checkpoint")))
    return alerts_from_records(read_records(spark, topic))


def run_three_sinks(spark: SparkSession, records: DataFrame, checkpoint: str,
                    store, alerts_topic, counter=None) -> None:
    """Run the full job over ``records`` into metrics, debug and alert sinks."""
    sinks = [MetricsSink(store), DebugSink(counter), AlertSink(alerts_topic)]
    with state_partitions(spark):
        run_until_done(start_payment_stream(records, sinks, checkpoint))


def payment_stream_job(spark: SparkSession, folder: str, store=None, alerts_topic=None,
                       checkpoint: str | None = None) -> DataFrame:
    """The stream job over the landed raw records; returns the metrics table."""
    store = store or ParquetTable(work_folder(spark, "stream-metrics"))
    alerts_topic = alerts_topic or FolderTopic(work_folder(spark, "stream-alerts"), ALERT_TOPIC)
    ensure_metrics_table(spark, store)
    run_three_sinks(spark, landed_records_stream(spark, folder),
                    checkpoint or work_folder(spark, "stream-checkpoint"), store, alerts_topic)
    return read_metrics(spark, store)


def exactly_once_stream_job(spark: SparkSession, folder: str, store=None, alerts_topic=None,
                            checkpoint: str | None = None) -> DataFrame:
    """The stream job with resends and records landed twice counted once; returns the metrics table."""
    store = store or ParquetTable(work_folder(spark, "once-metrics"))
    alerts_topic = alerts_topic or FolderTopic(work_folder(spark, "once-alerts"), ALERT_TOPIC)
    ensure_metrics_table(spark, store)
    with state_partitions(spark):
        run_until_done(start_exactly_once_stream(
            landed_records_stream(spark, folder), [MetricsSink(store), AlertSink(alerts_topic)],
            checkpoint or work_folder(spark, "once-checkpoint")))
    return read_metrics(spark, store)


def in_arrivals(records: DataFrame, count: int) -> list[DataFrame]:
    """Raw records cut into ``count`` equal spans of broker time; those without a time are in the first."""
    micros = F.unix_micros("broker_time")
    first, last = records.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        return [records]
    # Plain bounds on the column let a reader skip the row groups of other arrivals.
    time, span = F.col("broker_time"), last - first + 1
    bounds = [F.timestamp_micros(F.lit(first - -k * span // count)) for k in range(count + 1)]
    spans = [(time >= start) & (time < end) for start, end in zip(bounds, bounds[1:])]
    return [records.where(spans[0] | time.isNull()), *map(records.where, spans[1:])]


def stream_lost_payments_job(spark: SparkSession, folder: str, arrivals: int = 6) -> DataFrame:
    """What the stream job's metrics lack, compared with a batch run over the same records.

    No payment is late within one micro-batch, so the records land in several
    ``arrivals`` and the stream job runs after each, on one checkpoint. More
    arrivals come closer to a job that runs all the time, which drops more.
    """
    records = messages(spark, folder)
    landing, checkpoint = work_folder(spark, "lost-landing"), work_folder(spark, "lost-checkpoint")
    store = ParquetTable(work_folder(spark, "lost-metrics"))
    ensure_metrics_table(spark, store)
    for part in in_arrivals(records, arrivals):
        land(part, landing)
        with state_partitions(spark):
            run_until_done(start_payment_stream(stream_parquet(spark, landing, MESSAGE_SCHEMA),
                                                [MetricsSink(store)], checkpoint))
    return lost_payments(read_metrics(spark, store), window_metrics(decode_payments(records)))


def payment_stream_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each of the three sinks received from one run of the stream job."""
    store = ParquetTable(work_folder(spark, "fanout-metrics"))
    alerts_topic = FolderTopic(work_folder(spark, "fanout-alerts"), ALERT_TOPIC)
    ensure_metrics_table(spark, store)
    printed = spark.sparkContext.accumulator(0)
    run_three_sinks(spark, landed_records_stream(spark, folder),
                    work_folder(spark, "fanout-checkpoint"), store, alerts_topic, printed)
    metrics_rows = read_metrics(spark, store).count()
    alert_rows = read_records(spark, alerts_topic).count()
    return spark.createDataFrame(
        [("metrics", metrics_rows), ("debug", int(printed.value)), ("alerts", alert_rows)],
        "sink string, row_count bigint")


def metrics_folder_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows streamed into a Parquet folder that any Spark reader can use; a replayed batch counts once."""
    out = work_folder(spark, "metrics-folder")
    with state_partitions(spark):
        run_until_done(start_metrics_folder_stream(landed_records_stream(spark, folder), out,
                                                   work_folder(spark, "folder-checkpoint")))
    return spark.read.schema(METRICS_SCHEMA).parquet(out)


def orchestrated_payment_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish payments to the raw topic, stream the backlog, count stored rows."""
    raw_topic = FolderTopic(work_folder(spark, "raw-topic"), RAW_TOPIC)
    publish(encode_payments(payments(spark, folder)), raw_topic)
    store = ParquetTable(work_folder(spark, "run-metrics"))
    alerts_topic = FolderTopic(work_folder(spark, "run-alerts"), ALERT_TOPIC)
    ensure_metrics_table(spark, store)
    run_three_sinks(spark, stream_messages(spark, raw_topic),
                    work_folder(spark, "run-checkpoint"), store, alerts_topic)
    return row_count(read_metrics(spark, store))


# Reference SQL (DuckDB, tables registered as views under their names).

def _closed_payment_windows(micros: int) -> str:
    return f"""
WITH timed AS (
  SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % {micros}) + {micros}) % {micros} AS w
  FROM payments WHERE event_time IS NOT NULL),
m AS (
  SELECT bank_code,
         make_timestamp(w) AS window_start,
         make_timestamp(w + {micros}) AS window_end,
         SUM(amount) AS total_amount,
         CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
  FROM timed GROUP BY bank_code, w)
SELECT * FROM m
WHERE window_end <= (SELECT MAX(event_time) FROM payments) - INTERVAL 5 SECOND
"""


# Payment windows a stream has closed: 10-second and 1-minute windows.
CLOSED_WINDOW_METRICS_10S_SQL = _closed_payment_windows(10_000_000)
CLOSED_WINDOW_METRICS_1MIN_SQL = _closed_payment_windows(60_000_000)

CLOSED_FAILURE_RATES_10S_SQL = f"""
SELECT bank_code, window_end, success_count, failed_count,
       CAST(failed_count AS DOUBLE) / NULLIF(failed_count + success_count, 0) AS failure_rate
FROM ({CLOSED_WINDOW_METRICS_10S_SQL})
"""

CLOSED_FAILURE_ALERTS_10S_SQL = f"""
SELECT bank_code, window_end,
       CAST(failed_count AS DOUBLE) / (failed_count + success_count) AS failure_rate
FROM ({CLOSED_WINDOW_METRICS_10S_SQL})
WHERE failed_count + success_count > 0 AND failed_count * 20 > failed_count + success_count
"""

# Rows the orchestrated run leaves in the metrics table.
CLOSED_WINDOW_COUNT_10S_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM ({CLOSED_WINDOW_METRICS_10S_SQL})
"""
