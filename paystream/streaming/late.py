"""A stream job that loses no payment: what comes too late for its window is kept aside.

Every micro-batch is split by the watermark that held when it began. Payments
in time go to one table, late ones to another, and the windows that the batch
closes are computed from the payments in time and appended to the metrics
table. The tables are the job's state: all writes carry the batch's tag, so a
replayed batch counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from paystream.functions.rates import FAILED, SUCCESS
from paystream.operators.windows import window_metrics
from paystream.schemas import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from paystream.sources.folders import read_folder, write_once
from paystream.session import work_folder
from paystream.sources.store import ParquetTable, append_metrics, read_metrics, write_metrics_table
from paystream.sources.tables import materialize
from paystream.sources.wire import decode_payments, decode_with_source
from paystream.streaming.job import StreamSettings
from paystream.streaming.sinks import batch_tag, query_tag

PLACE = ["kafka_partition", "kafka_offset"]
ROUTED_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType()), *PAYMENT_SCHEMA.fields,
    StructField("window_end", TimestampNTZType()), StructField("watermark", TimestampNTZType()),
    StructField("late", BooleanType())])
MARKS = StructType([StructField("query", StringType()), StructField("batch", LongType()), StructField("newest", TimestampNTZType())])


@dataclass(frozen=True)
class LateRouter:
    """Where the payments of a stream go; ``folder`` holds the tables of both outputs."""

    folder: str
    metrics: object
    settings: StreamSettings = StreamSettings()

    def payments(self, spark: SparkSession, late: bool) -> DataFrame:
        """The payments that came too late, or those in time."""
        return read_folder(spark, f"{self.folder}/{'late' if late else 'in-time'}", ROUTED_SCHEMA)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Split one batch of decoded payments and append the windows that it closes."""
        spark, query = batch.sparkSession, query_tag(batch)
        tag = batch_tag(query, batch_id)
        delay = F.expr(f"INTERVAL {self.settings.delay}")
        marks = read_folder(spark, f"{self.folder}/marks", MARKS)
        before = marks.where((F.col("query") == query) & (F.col("batch") < batch_id)).agg(F.max("newest")).first()[0]
        watermark = F.lit(before).cast("timestamp_ntz") - delay
        end = F.window("event_time", self.settings.window)["end"]
        routed = batch.select(*PLACE, *PAYMENT_COLUMNS, end.alias("window_end"), watermark.alias("watermark")).withColumn(
            "late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))).persist()
        try:
            newest = max(filter(None, [before, routed.agg(F.max("event_time")).first()[0]]), default=None)
            write_once(routed.where("late"), f"{self.folder}/late", tag)
            write_once(routed.where("not late"), f"{self.folder}/in-time", tag)
        finally:
            routed.unpersist()
        closed = F.col("window_end") <= F.lit(newest).cast("timestamp_ntz") - delay
        if before is not None:
            closed = closed & (F.col("window_end") > watermark)
        append_metrics(window_metrics(self.payments(spark, late=False).where(closed), self.settings.window), self.metrics, tag)
        write_once(spark.createDataFrame([(query, batch_id, newest)], MARKS), f"{self.folder}/marks", tag)


def start_late_routing(records: DataFrame, router: LateRouter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job over a stream of raw topic records."""
    return (decode_with_source(records, keep=tuple(PLACE)).writeStream.foreachBatch(router.write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def lost_windows(late: DataFrame, streamed: DataFrame, window: str = StreamSettings().window) -> DataFrame:
    """The bank-windows that ``late`` payments are missing from, how many and how much money.

    ``in_stream`` tells whether the streamed metrics have the window at all.
    """
    status, stored = F.col("status"), streamed.select(F.col("bank_code").alias("stored_bank"), F.col("window_start").alias("stored_start"))
    lost = late.groupBy("bank_code", F.window("event_time", window).alias("window")).agg(
        F.count("*").alias("lost_payments"), F.count_if(status == SUCCESS).alias("lost_success"),
        F.count_if(status == FAILED).alias("lost_failed"), F.sum("amount").alias("lost_amount"))
    same = F.col("bank_code").eqNullSafe(F.col("stored_bank")) & (F.col("window.start") == F.col("stored_start"))
    return lost.join(stored.distinct(), same, "left").select(
        "bank_code", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("stored_start").isNotNull().alias("in_stream"), "lost_payments", "lost_success", "lost_failed", "lost_amount")


def repaired_metrics(streamed: DataFrame, lost: DataFrame, complete: DataFrame) -> DataFrame:
    """The streamed metrics with the complete values of every window in ``lost``; all others stay as they are."""
    damaged = lost.select(F.col("bank_code").alias("lost_bank"), F.col("window_start").alias("lost_start"))
    same = F.col("bank_code").eqNullSafe(F.col("lost_bank")) & (F.col("window_start") == F.col("lost_start"))
    return streamed.join(damaged, same, "left_anti").unionByName(complete.join(damaged, same, "left_semi"))


def reconcile(router: LateRouter, records: DataFrame, repaired: ParquetTable) -> DataFrame:
    """Which bank-windows of the router's metrics lack late payments, per ``lost_windows``.

    ``records`` are all landed records. Windows are computed from them anew, and
    the metrics with the damaged windows replaced or added go to ``repaired``.
    """
    spark = records.sparkSession
    lost = materialize(lost_windows(router.payments(spark, late=True), read_metrics(spark, router.metrics), router.settings.window),
                       work_folder(spark, "lost-windows"))
    complete = window_metrics(decode_payments(records), router.settings.window)
    write_metrics_table(spark, repaired_metrics(read_metrics(spark, router.metrics), lost, complete), repaired)
    return lost
