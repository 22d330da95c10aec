"""Batch jobs over the landed raw topic (``payment_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators.archive import archive_records, delivery_report, missing_ranges
from paystream.operators.audit import (
    decode_quality_by_partition, duplicate_payment_ids, late_arrivals, late_arrivals_by_bank,
)
from paystream.operators.inventory import topic_fields
from paystream.operators.replay import repaired_payments, split_quarantine, still_quarantined
from paystream.operators.windows import failure_alerts, failure_rates, window_metrics
from paystream.schemas import MESSAGE_SCHEMA
from paystream.session import work_folder
from paystream.sources.store import ParquetTable, append_metrics, ensure_metrics_table, read_metrics
from paystream.sources.tables import (
    MESSAGES, materialize, read_table,
)
from paystream.sources.topics import FolderTopic, publish
from paystream.sources.wire import (
    ALERT_TOPIC, RAW_TOPIC, alert_messages, decode_payments, decode_with_source, encode_payments, rejected_messages,
)
from paystream.streaming.sinks import print_debug_rows


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw records."""
    return read_table(spark, folder, MESSAGES)


def decode_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments decoded from every landed record; unusable ones dropped."""
    return decode_payments(messages(spark, folder))


def rejected_messages_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the records decoding drops to a quarantine table and read it back."""
    quarantine = quarantine or work_folder(spark, "quarantine")
    rejected_messages(messages(spark, folder)).write.mode("append").parquet(quarantine)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(quarantine)


def decode_quality_by_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records, kept, rejected and missing-field counts per topic partition."""
    return decode_quality_by_partition(messages(spark, folder))


def duplicate_payment_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids delivered more than once, with copies, records and variants."""
    return duplicate_payment_ids(messages(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records that arrived after the watermark had passed their window."""
    decoded = decode_with_source(
        messages(spark, folder), keep=("kafka_partition", "kafka_offset", "broker_time"))
    return late_arrivals(decoded)


def late_arrivals_by_bank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank, kept records, late records and the worst watermark overrun."""
    decoded = decode_with_source(
        messages(spark, folder), keep=("kafka_partition", "kafka_offset", "broker_time"))
    return late_arrivals_by_bank(decoded)


def payment_backfill_job(spark: SparkSession, folder: str, store=None, alerts_topic=None,
                         print_rows: bool = True) -> DataFrame:
    """Backfill every window from the landed records, open ones included.

    Decodes all records once and writes their window metrics to a work
    table, which then feeds the metrics table, the debug printer and the
    alert topic without recomputing; returns the metrics table.
    """
    store = store or ParquetTable(work_folder(spark, "backfill-metrics"))
    alerts_topic = alerts_topic or FolderTopic(work_folder(spark, "backfill-alerts"), ALERT_TOPIC)
    metrics = materialize(window_metrics(decode_payments(messages(spark, folder))),
                          work_folder(spark, "backfill-windows"))
    ensure_metrics_table(spark, store)
    append_metrics(metrics, store)
    if print_rows:
        print_debug_rows(failure_rates(metrics))
    publish(alert_messages(failure_alerts(metrics)), alerts_topic)
    return read_metrics(spark, store)


def raw_archive_job(spark: SparkSession, folder: str, archive: str | None = None, missing: str | None = None) -> DataFrame:
    """Archive the landed records by date, write the missing offset ranges, and report on each partition."""
    landed = messages(spark, folder)
    archive_records(landed, archive or work_folder(spark, "raw-archive"))
    missing_ranges(landed).write.parquet(
        missing or work_folder(spark, "missing-offsets"))
    return delivery_report(landed)


def topic_field_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name and JSON type found in the landed records."""
    return topic_fields(messages(spark, folder))


def quarantine_replay_job(spark: SparkSession, folder: str, topic=None, quarantine: str | None = None) -> DataFrame:
    """Publish the rejected records whose event time can be repaired; the others go to the quarantine table."""
    topic = topic or FolderTopic(work_folder(spark, "replayed"), RAW_TOPIC)
    split = materialize(split_quarantine(rejected_messages(messages(spark, folder))), work_folder(spark, "quarantine-split"))
    still_quarantined(split).write.mode("append").parquet(quarantine or work_folder(spark, "quarantine"))
    repaired = repaired_payments(split)
    publish(encode_payments(repaired), topic)
    return repaired


# Reference SQL (DuckDB, tables registered as views under their names).

# Every landed record with its decoded fields and whether decoding keeps it.
DECODED_RECORDS_CTE = r"""
texts AS (
  SELECT *, try(decode(msg_value)) AS __txt FROM payment_messages
), objects AS (
  SELECT *, CASE WHEN __txt IS NOT NULL AND regexp_matches(__txt, '^\s*\{') AND json_valid(__txt)
                 THEN __txt::JSON END AS __js
  FROM texts
), fields AS (
  SELECT *,
         json_extract_string(__js, '$.payment_id') AS payment_id,
         json_extract_string(__js, '$.bank_code') AS bank_code,
         json_type(__js, '$.amount') AS __amount_type,
         json_extract_string(__js, '$.amount') AS __amount_text,
         json_extract_string(__js, '$.payment_type') AS payment_type,
         json_extract_string(__js, '$.status') AS status,
         CASE WHEN json_type(__js, '$.event_time') = 'VARCHAR'
              THEN json_extract_string(__js, '$.event_time') END AS __et
  FROM objects
), decoded AS (
  SELECT *,
         CASE WHEN __amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                   THEN TRY_CAST(__amount_text AS DOUBLE)
              WHEN __amount_type = 'VARCHAR' AND regexp_full_match(__amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(__amount_text AS DOUBLE) END AS amount,
         CASE WHEN regexp_full_match(__et, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN TRY_CAST(substr(__et, 1, 10) || ' ' || substr(__et, 12, 8) AS TIMESTAMP)
                   + to_milliseconds(CAST(rpad(substr(__et, 21, 3), 3, '0') AS INTEGER)) END AS event_time
  FROM fields
), flagged AS (
  SELECT *, event_time IS NOT NULL AS __kept FROM decoded
)
"""

DECODED_PAYMENTS_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT payment_id, bank_code, amount, payment_type, status, event_time
FROM flagged WHERE __kept
"""

REJECTED_RECORDS_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT topic, kafka_partition, kafka_offset, broker_time, msg_key, msg_value
FROM flagged WHERE NOT __kept
"""

DECODE_QUALITY_BY_PARTITION_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT kafka_partition,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE __kept) AS BIGINT) AS kept,
       CAST(COUNT(*) FILTER (WHERE NOT __kept) AS BIGINT) AS rejected,
       CAST(COUNT(*) FILTER (WHERE __kept AND bank_code IS NULL) AS BIGINT) AS null_bank,
       CAST(COUNT(*) FILTER (WHERE __kept AND amount IS NULL) AS BIGINT) AS null_amount
FROM flagged GROUP BY kafka_partition
"""

DUPLICATE_PAYMENT_IDS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
kept AS (SELECT * FROM flagged WHERE __kept AND payment_id IS NOT NULL),
copies AS (
  SELECT payment_id, COUNT(*) AS copies FROM kept GROUP BY payment_id HAVING COUNT(*) > 1),
records AS (
  SELECT payment_id, COUNT(*) AS records
  FROM (SELECT DISTINCT payment_id, kafka_partition, kafka_offset FROM kept) GROUP BY payment_id),
variants AS (
  SELECT payment_id, COUNT(*) AS variants
  FROM (SELECT DISTINCT payment_id, bank_code, amount, payment_type, status, event_time FROM kept)
  GROUP BY payment_id)
SELECT c.payment_id, CAST(c.copies AS BIGINT) AS copies, CAST(r.records AS BIGINT) AS records,
       CAST(v.variants AS BIGINT) AS variants
FROM copies c JOIN records r USING (payment_id) JOIN variants v USING (payment_id)
"""

LATE_ARRIVALS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
positions AS (
  SELECT kafka_partition, kafka_offset, any_value(broker_time) AS broker_time,
         any_value(bank_code) AS bank_code, any_value(event_time) AS event_time
  FROM flagged WHERE __kept GROUP BY kafka_partition, kafka_offset),
marked AS (
  SELECT *,
         make_timestamp(epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000
                        + 10000000) AS window_end,
         MAX(event_time) OVER (ORDER BY broker_time, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM positions)
SELECT kafka_partition, kafka_offset, bank_code, event_time, window_end, watermark
FROM marked WHERE window_end <= watermark
"""

LATE_ARRIVALS_BY_BANK_SQL = f"""
WITH {DECODED_RECORDS_CTE},
positions AS (
  SELECT kafka_partition, kafka_offset, any_value(broker_time) AS broker_time,
         any_value(bank_code) AS bank_code, any_value(event_time) AS event_time
  FROM flagged WHERE __kept GROUP BY kafka_partition, kafka_offset),
marked AS (
  SELECT *,
         make_timestamp(epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000
                        + 10000000) AS window_end,
         MAX(event_time) OVER (ORDER BY broker_time, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM positions)
SELECT bank_code,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE window_end <= watermark) AS BIGINT) AS late_records,
       MAX((epoch_us(watermark) - epoch_us(window_end)) / 1000000.0)
         FILTER (WHERE window_end <= watermark) AS max_overrun_seconds
FROM marked GROUP BY bank_code
"""

# Window metrics over decoded records, every window (the backfill's output).
DECODED_WINDOW_METRICS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
kept AS (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
         FROM flagged WHERE __kept)
SELECT bank_code,
       make_timestamp(w) AS window_start,
       make_timestamp(w + 10000000) AS window_end,
       SUM(amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
FROM kept GROUP BY bank_code, w
"""

# The same windows restricted to those a stream has closed: window_end at or
# before the greatest decoded event time minus 5 seconds.
DECODED_CLOSED_WINDOW_METRICS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
kept AS (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
         FROM flagged WHERE __kept),
m AS (
  SELECT bank_code,
         make_timestamp(w) AS window_start,
         make_timestamp(w + 10000000) AS window_end,
         SUM(amount) AS total_amount,
         CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
  FROM kept GROUP BY bank_code, w)
SELECT * FROM m
WHERE window_end <= (SELECT MAX(event_time) FROM kept) - INTERVAL 5 SECOND
"""

# The same, over payments counted once: copies agree in id and content or, without an id, in their place.
DISTINCT_CLOSED_WINDOW_METRICS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
once AS (
  SELECT DISTINCT payment_id, bank_code, amount, payment_type, status, event_time,
         CASE WHEN payment_id IS NULL THEN kafka_partition END AS p,
         CASE WHEN payment_id IS NULL THEN kafka_offset END AS o
  FROM flagged WHERE __kept),
m AS (
  SELECT bank_code,
         time_bucket(INTERVAL 10 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
         time_bucket(INTERVAL 10 SECOND, event_time, TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND AS window_end,
         SUM(amount) AS total_amount,
         CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
  FROM once GROUP BY ALL)
SELECT * FROM m WHERE window_end <= (SELECT MAX(event_time) FROM once) - INTERVAL 5 SECOND
"""

# What the raw topic delivered, per partition.
DELIVERY_REPORT_SQL = """
SELECT kafka_partition, MIN(kafka_offset) AS first_offset, MAX(kafka_offset) AS last_offset,
       COUNT(DISTINCT kafka_offset) AS records, COUNT(*) - COUNT(DISTINCT kafka_offset) AS repeated_rows,
       MAX(kafka_offset) - MIN(kafka_offset) + 1 - COUNT(DISTINCT kafka_offset) AS missing_offsets
FROM payment_messages GROUP BY kafka_partition
"""

# Names and types of the top-level fields of all valid JSON objects.
TOPIC_FIELDS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
named AS (SELECT broker_time, __js, unnest(json_keys(__js)) AS field FROM flagged WHERE __js IS NOT NULL),
typed AS (
  SELECT broker_time, field,
         CASE json_type(__js, '$."' || replace(field, '"', '\"') || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM named)
SELECT field, json_type, COUNT(*) AS records, MIN(broker_time) AS first_seen, MAX(broker_time) AS last_seen,
       field IN ('payment_id', 'bank_code', 'amount', 'payment_type', 'status', 'event_time') AS declared
FROM typed GROUP BY field, json_type
"""

# Rejected records whose event time can be repaired, each once.
REPAIRED_PAYMENTS_SQL = rf"""
WITH {DECODED_RECORDS_CTE},
times AS (
  SELECT *, json_type(__js, '$.event_time') AS kind, json_extract_string(__js, '$.event_time') AS t
  FROM flagged WHERE NOT __kept AND __js IS NOT NULL),
parts AS (
  SELECT *, regexp_extract(t, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[T ]([0-9:]{{8}})(\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$',
                           ['day', 'clock', 'fraction', 'zone']) AS x
  FROM times),
repaired AS (
  SELECT *, CASE
    WHEN kind IN ('UBIGINT', 'BIGINT') THEN make_timestamp(CAST(t AS BIGINT) * 1000)
    WHEN kind = 'VARCHAR' AND x.day <> '' THEN
      TRY_CAST(x.day || ' ' || x.clock AS TIMESTAMP)
      + to_milliseconds(CAST(rpad(substr(x.fraction, 2, 3), 3, '0') AS INTEGER))
      - CASE WHEN length(x.zone) = 6
             THEN to_minutes(CAST(x.zone[1] || '1' AS INTEGER) * (CAST(x.zone[2:3] AS INTEGER) * 60 + CAST(x.zone[5:6] AS INTEGER)))
             ELSE to_minutes(0) END END AS repaired_time
  FROM parts)
SELECT DISTINCT kafka_partition, kafka_offset, payment_id, bank_code, amount, payment_type, status, repaired_time AS event_time
FROM repaired WHERE repaired_time IS NOT NULL
"""

# What a stream over six equal spans of broker time has not stored: payments whose
# window an earlier span has closed, and windows still open at its end.
DECODED_LOST_PAYMENTS_SQL = f"""
WITH {DECODED_RECORDS_CTE},
span AS (SELECT MIN(epoch_us(broker_time)) AS first_us, MAX(epoch_us(broker_time)) AS last_us FROM payment_messages),
kept AS (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w,
                COALESCE((epoch_us(broker_time) - first_us) * 6 // (last_us - first_us + 1), 0) AS arrival
         FROM flagged, span WHERE __kept),
marks AS (SELECT arrival, MAX(MAX(event_time)) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 5 SECOND AS watermark FROM kept GROUP BY arrival),
judged AS (
  SELECT *, make_timestamp(w + 10000000) <= (SELECT MAX(event_time) FROM kept) - INTERVAL 5 SECOND
            AND (watermark IS NULL OR make_timestamp(w + 10000000) > watermark) AS counted
  FROM kept JOIN marks USING (arrival)),
lost AS (
  SELECT bank_code,
         make_timestamp(w) AS window_start,
         make_timestamp(w + 10000000) AS window_end,
         BOOL_OR(counted) AS stored,
         CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS' AND NOT counted) AS BIGINT) AS lost_success,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED' AND NOT counted) AS BIGINT) AS lost_failed,
         ROUND(COALESCE(SUM(amount) FILTER (WHERE NOT counted), 0), 2) AS lost_amount
  FROM judged GROUP BY bank_code, w)
SELECT * FROM lost WHERE NOT stored OR lost_success <> 0 OR lost_failed <> 0 OR lost_amount <> 0
"""

# Rows each sink of the three-sink stream receives.
DECODED_FANOUT_COUNTS_SQL = f"""
WITH closed AS ({DECODED_CLOSED_WINDOW_METRICS_SQL})
SELECT 'metrics' AS sink, CAST(COUNT(*) AS BIGINT) AS row_count FROM closed
UNION ALL SELECT 'debug', CAST(COUNT(*) AS BIGINT) FROM closed
UNION ALL SELECT 'alerts', CAST(COUNT(*) AS BIGINT) FROM closed
  WHERE failed_count + success_count > 0 AND failed_count * 20 > failed_count + success_count
"""
