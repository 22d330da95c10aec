"""Jobs over the stored metrics table (``payment_metrics``).

The table given in the folder is treated as read-only input. Jobs that
rewrite the store (deduplication, merge) write the new content as a new
metrics table, by default a new folder under the checkpoint root (or a JDBC
table, which is truncated and refilled), and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators.stored import (
    distinct_metrics, merge_metrics, resolved_metrics, stored_duplicates,
    stored_failure_alerts, stored_failure_rates,
)
from paystream.operators.windows import window_metrics
from paystream.plans.reports import payments
from paystream.session import work_folder
from paystream.sources.store import (
    ParquetTable, append_metrics, compact_metrics, count_metrics_rows, ensure_metrics_table, read_metrics,
    read_metrics_by_day, write_metrics_table,
)
from paystream.sources.tables import METRICS, materialize, table_path


def stored_table(folder: str) -> ParquetTable:
    return ParquetTable(table_path(folder, METRICS))


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_metrics(spark, stored_table(folder))


def stored_failure_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """A failure rate for every stored row, replayed rows included."""
    return stored_failure_rates(stored(spark, folder))


def stored_failure_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for stored rows whose failure rate is above 5%."""
    return stored_failure_alerts(stored(spark, folder))


def stored_metrics_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows stored more than once, with copies and distinct value sets."""
    return stored_duplicates(stored(spark, folder))


def stored_metrics_resolved_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored window: the copy that saw the most payments."""
    return resolved_metrics(stored(spark, folder))


def stored_metrics_load_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the stored metrics table, read as a batch."""
    return count_metrics_rows(spark, stored_table(folder))


def metrics_table_init_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the metrics table if absent, then return its rows."""
    table = stored_table(folder)
    ensure_metrics_table(spark, table)
    return read_metrics(spark, table)


def stored_metrics_distinct_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Write the store without exact repeats as the metrics table; read it back."""
    target = target or ParquetTable(work_folder(spark, "metrics-distinct"))
    write_metrics_table(spark, distinct_metrics(stored(spark, folder)), target)
    return read_metrics(spark, target)


def metrics_store_compaction_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Compact a metrics table into one partition per day and read it back with the day.

    Without a ``target``, the landed table is copied into a new one first,
    since tables in ``folder`` are only read.
    """
    if target is None:
        target = ParquetTable(work_folder(spark, "metrics-compact"))
        append_metrics(stored(spark, folder), target)
    compact_metrics(spark, target)
    return read_metrics_by_day(spark, target)


def metrics_merge_upsert_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Upsert fresh 10-second window metrics of the payments into the store.

    The fresh metrics are written once to a work table, so the payments are
    scanned and aggregated once although the merge reads them twice.
    """
    target = target or ParquetTable(work_folder(spark, "metrics-merged"))
    fresh = materialize(window_metrics(payments(spark, folder)), work_folder(spark, "metrics-fresh"))
    merged = merge_metrics(stored(spark, folder), fresh)
    write_metrics_table(spark, merged, target)
    return read_metrics(spark, target)


def metrics_sink_roundtrip_job(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Append window metrics to a new metrics table and read the table back."""
    target = target or ParquetTable(work_folder(spark, "metrics-table"))
    ensure_metrics_table(spark, target)
    append_metrics(window_metrics(payments(spark, folder)), target)
    return read_metrics(spark, target)


# Reference SQL (DuckDB, tables registered as views under their names).

STORED_ROWS_SQL = """
SELECT bank_code, window_start, window_end, total_amount, success_count, failed_count
FROM payment_metrics
"""

STORED_FAILURE_RATES_SQL = """
SELECT bank_code, window_end, success_count, failed_count,
       CAST(failed_count AS DOUBLE) / NULLIF(failed_count + success_count, 0) AS failure_rate
FROM payment_metrics
"""

STORED_FAILURE_ALERTS_SQL = """
SELECT bank_code, window_end,
       CAST(failed_count AS DOUBLE) / (failed_count + success_count) AS failure_rate
FROM payment_metrics
WHERE failed_count + success_count > 0 AND failed_count * 20 > failed_count + success_count
"""

STORED_DUPLICATE_WINDOWS_SQL = """
SELECT bank_code, window_start, window_end,
       CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT bank_code, window_start, window_end, total_amount, success_count, failed_count,
             COUNT(*) AS n
      FROM payment_metrics
      GROUP BY bank_code, window_start, window_end, total_amount, success_count, failed_count)
GROUP BY bank_code, window_start, window_end
HAVING SUM(n) >= 2
"""

STORED_DISTINCT_ROWS_SQL = """
SELECT DISTINCT bank_code, window_start, window_end, total_amount, success_count, failed_count
FROM payment_metrics
"""

STORED_RESOLVED_SQL = """
SELECT bank_code, window_start, window_end, total_amount, success_count, failed_count
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY bank_code, window_start, window_end
        ORDER BY success_count + failed_count DESC, success_count DESC, total_amount DESC NULLS LAST) AS rn
      FROM payment_metrics)
WHERE rn = 1
"""

STORED_ROW_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM payment_metrics
"""

MERGED_STORE_SQL = """
WITH fresh AS (
  SELECT bank_code,
         make_timestamp(w) AS window_start,
         make_timestamp(w + 10000000) AS window_end,
         SUM(amount) AS total_amount,
         CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
         CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
  FROM (SELECT *, epoch_us(event_time) - ((epoch_us(event_time) % 10000000) + 10000000) % 10000000 AS w
        FROM payments WHERE event_time IS NOT NULL)
  GROUP BY bank_code, w)
SELECT s.bank_code, s.window_start, s.window_end, s.total_amount, s.success_count, s.failed_count
FROM payment_metrics s
WHERE NOT EXISTS (SELECT 1 FROM fresh f
                  WHERE f.bank_code IS NOT DISTINCT FROM s.bank_code
                    AND f.window_start = s.window_start AND f.window_end = s.window_end)
UNION ALL
SELECT * FROM fresh
"""

# Every stored row with the day its window begins on.
STORED_ROWS_BY_DAY_SQL = """
SELECT *, CAST(window_start AS DATE) AS window_date FROM payment_metrics
"""
