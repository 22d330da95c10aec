"""Per-bank tumbling-window metrics, failure rates and alerts.

These transforms take a DataFrame of payments and return a DataFrame, so the
same code serves a batch backfill and a streaming job. The window aggregate is
one ``groupBy`` on (bank, window): Spark aggregates partially before the
shuffle, so a bank that carries a large share of the traffic sends one partial
row per task and window, not its raw payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from paystream.functions.rates import (
    DEFAULT_THRESHOLD, FAILED, SUCCESS, above_threshold, failure_rate,
)
from paystream.functions.time import instant_to_ntz

DEFAULT_WINDOW = "10 seconds"
VIEW_NAME = "payment_aggregates"


def _ntz(col: Column, is_ntz: bool) -> Column:
    return col if is_ntz else instant_to_ntz(col)


def window_metrics(payments: DataFrame, size: str = DEFAULT_WINDOW,
                   time_col: str = "event_time") -> DataFrame:
    """Totals and outcome counts per bank and epoch-aligned tumbling window.

    Windows are ``[window_start, window_end)``. Rows with a NULL time fall in
    no window; a NULL bank is its own group; empty windows give no row.
    total_amount sums every status and skips NULL amounts; success_count and
    failed_count count exactly 'SUCCESS' and 'FAILED'.

    ``time_col`` may be zone-less or an instant; a streaming caller passes the
    instant column it set the watermark on. Window bounds come out zone-less.
    """
    is_ntz = isinstance(payments.schema[time_col].dataType, TimestampNTZType)
    status = F.col("status")
    return (
        payments
        .groupBy(F.col("bank_code"), F.window(F.col(time_col), size).alias("window"))
        .agg(F.sum("amount").alias("total_amount"),
             F.count_if(status == SUCCESS).alias("success_count"),
             F.count_if(status == FAILED).alias("failed_count"))
        .select(
            "bank_code",
            _ntz(F.col("window.start"), is_ntz).alias("window_start"),
            _ntz(F.col("window.end"), is_ntz).alias("window_end"),
            "total_amount", "success_count", "failed_count",
        )
    )


def failure_rates(metrics: DataFrame) -> DataFrame:
    """Debug rows: every bank-window with its counts and failure rate."""
    return metrics.select(
        "bank_code", "window_end", "success_count", "failed_count",
        failure_rate(F.col("failed_count"), F.col("success_count")).alias("failure_rate"),
    )


def failure_alerts(metrics: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Bank-windows whose failure rate is strictly above ``threshold``.

    No minimum volume and no repeat suppression: every qualifying window
    alerts, a NULL bank included.
    """
    failed, success = F.col("failed_count"), F.col("success_count")
    return (metrics.where(above_threshold(failed, success, threshold))
            .select("bank_code", "window_end",
                    failure_rate(failed, success).alias("failure_rate")))


def daily_report(payments: DataFrame) -> DataFrame:
    """Payments, amounts and failure rate per day, bank and type, with subtotals per bank and per day.

    ``level`` tells a subtotal ('bank', 'day') from a group whose bank or type
    is NULL itself. Payments are added up once, per 'type'; the subtotals come
    from those few rows.
    """
    amount, status, keys = F.col("amount"), F.col("status"), ["day", "bank_code", "payment_type"]
    counts = (payments.where("event_time is not null")
              .groupBy(F.to_date("event_time").alias("day"), "bank_code", "payment_type")
              .agg(F.count("*").alias("payments"), F.sum(amount).alias("total_amount"),
                   F.sum(F.when(status == SUCCESS, amount)).alias("success_amount"),
                   F.count_if(status == SUCCESS).alias("success_count"), F.count_if(status == FAILED).alias("failed_count")))
    values = [c for c in counts.columns if c not in keys]
    level = F.when(F.grouping("bank_code") == 1, "day").when(F.grouping("payment_type") == 1, "bank").otherwise("type")
    columns = [F.col(key) for key in keys]
    return (counts.groupingSets([columns, columns[:2], columns[:1]], *columns)
            .agg(level.alias("level"), *[F.sum(c).alias(c) for c in values])
            .select("level", *keys, *values, failure_rate(F.col("failed_count"), F.col("success_count")).alias("failure_rate")))


def bank_alert_summary(metrics: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per bank: windows with traffic, alerting windows, worst rate, first and last alert.

    The input is already one row per bank-window, so this second aggregate is
    small whatever the payment volume.
    """
    failed, success = F.col("failed_count"), F.col("success_count")
    alerting = above_threshold(failed, success, threshold)
    end = F.col("window_end")
    return (metrics.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(alerting).alias("alert_windows"),
        F.max(failure_rate(failed, success)).alias("max_failure_rate"),
        F.min(F.when(alerting, end)).alias("first_alert_end"),
        F.max(F.when(alerting, end)).alias("last_alert_end"),
    ))


def outage_episodes(metrics: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Runs of back-to-back alerting windows per bank, one row per run.

    Two alerting windows belong to one episode when the first ends where the
    second starts. Each episode reports its span, the number of windows,
    failed and decided payments, and the worst window's failure rate.

    Only alerting windows are ordered per bank, one row per window, so a
    bank's partition is bounded by the time span divided by the window
    length, however many payments it carries.
    """
    failed, success = F.col("failed_count"), F.col("success_count")
    alerting = (metrics.where(above_threshold(failed, success, threshold))
                .select("bank_code", "window_start", "window_end", "failed_count", "success_count",
                        failure_rate(failed, success).alias("failure_rate")))
    order = Window.partitionBy("bank_code").orderBy("window_start")
    previous_end = F.lag("window_end").over(order)
    opens = F.when(previous_end.isNull() | (previous_end != F.col("window_start")), 1).otherwise(0)
    numbered = (alerting.withColumn("__opens", opens)
                .withColumn("__episode", F.sum("__opens").over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy("bank_code", "__episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("failed_count").alias("failed_count"),
        F.sum(failed + success).alias("decided_count"),
        F.max("failure_rate").alias("max_failure_rate"),
    ).drop("__episode")


def register_metrics_view(payments: DataFrame, size: str = DEFAULT_WINDOW,
                          name: str = VIEW_NAME) -> DataFrame:
    """Define the window metrics as a temporary SQL view for SQL consumers.

    Returns ``SELECT * FROM <name>``; every consumer of the view shares one
    definition, and Catalyst inlines it into each query.
    """
    window_metrics(payments, size).createOrReplaceTempView(name)
    return payments.sparkSession.sql(f"SELECT * FROM {name}")
