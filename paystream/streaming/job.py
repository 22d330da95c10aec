"""The payment stream job: raw records in, closed bank-windows out.

    records -> decode -> watermark on event time -> tumbling windows per bank
            -> foreachBatch: metrics table, debug printer, alert topic

The windows are emitted in append mode: a (bank, window) row is written once,
when the watermark (greatest event time seen minus the delay) passes the
window's end; rows that arrive for a window already emitted are dropped.
Offsets, the watermark and the open windows live in the checkpoint, so a
restarted job resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from paystream.functions.time import ntz_to_instant
from paystream.operators.windows import DEFAULT_WINDOW, window_metrics
from paystream.schemas import METRICS_SCHEMA, PAYMENT_COLUMNS
from paystream.sources.wire import decode_payments, decode_with_source
from paystream.streaming.sinks import fan_out

DEFAULT_DELAY = "5 seconds"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EVENT_TS = "__event_ts"


@dataclass(frozen=True)
class StreamSettings:
    """Window length and watermark delay of a stream job."""
    window: str = DEFAULT_WINDOW
    delay: str = DEFAULT_DELAY


def watermarked(payments: DataFrame, delay: str = DEFAULT_DELAY,
                time_col: str = "event_time") -> DataFrame:
    """Payments with an event-time watermark ``delay`` behind the newest event.

    The watermark is declared on an instant column derived from the zone-less
    event time, which is what ``withWatermark`` requires.
    """
    column = F.col(time_col)
    if isinstance(payments.schema[time_col].dataType, TimestampNTZType):
        column = ntz_to_instant(column)
    return payments.withColumn(_EVENT_TS, column).withWatermark(_EVENT_TS, delay)


def closed_window_metrics(payments: DataFrame, settings: StreamSettings = StreamSettings()) -> DataFrame:
    """Window metrics of a payments stream, each window emitted once it closes."""
    return window_metrics(watermarked(payments, settings.delay), settings.window, time_col=_EVENT_TS)


def start_metrics_stream(payments: DataFrame, sinks: list, checkpoint: str,
                         settings: StreamSettings = StreamSettings(),
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream of closed window metrics over a payments stream.

    ``trigger`` defaults to ``availableNow``: process everything present,
    let the watermark advance once more, and stop. A long-running job passes
    e.g. ``{"processingTime": "10 seconds"}``.
    """
    return start_window_stream(closed_window_metrics(payments, settings), sinks, checkpoint, trigger, name)


def start_window_stream(metrics: DataFrame, sinks: list, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Hand each batch of closed windows to every sink."""
    writer = (metrics.writeStream.outputMode("append")
              .foreachBatch(fan_out(sinks))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_payment_stream(records: DataFrame, sinks: list, checkpoint: str,
                         settings: StreamSettings = StreamSettings(),
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the full job over a stream of raw topic records.

    Malformed records are dropped silently by decoding; every other record
    counts, repeats included.
    """
    return start_metrics_stream(decode_payments(records), sinks, checkpoint, settings, trigger, name)


def start_metrics_folder_stream(records: DataFrame, folder: str, checkpoint: str,
                                settings: StreamSettings = StreamSettings(),
                                trigger: dict | None = None) -> StreamingQuery:
    """Stream closed windows into a Parquet folder through Spark's file sink.

    The sink lists the files of each batch in a log inside ``folder``, which
    every Spark reader follows. A batch that runs again after a failure is
    listed once, so its windows come once, whoever reads the folder.
    """
    metrics = closed_window_metrics(decode_payments(records), settings)
    typed = metrics.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields])
    return (typed.writeStream.format("parquet").outputMode("append")
            .option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def distinct_payments(records: DataFrame, settings: StreamSettings = StreamSettings()) -> DataFrame:
    """Decoded payments of a record stream, each once however often it was sent or landed.

    Records that agree in a payment id and all other fields are one payment.
    Without an id, a record is known by its partition and offset alone, so a
    source that has neither can't tell such payments apart. A payment is
    remembered until its window closes; after that, any copy is late and
    counts nowhere.
    """
    decoded = watermarked(decode_with_source(records, keep=("kafka_partition", "kafka_offset")), settings.delay)
    place = F.when(F.col("payment_id").isNull(), F.struct("kafka_partition", "kafka_offset"))
    # The window is part of the key and the only column with a watermark, so it decides when a key is forgotten.
    keyed = decoded.select(*PAYMENT_COLUMNS, place.alias("place"), F.window(_EVENT_TS, settings.window).alias("window"))
    return (keyed.dropDuplicates([*PAYMENT_COLUMNS, "place", "window"])
            .select(*PAYMENT_COLUMNS, F.window_time("window").alias(_EVENT_TS)))


def start_exactly_once_stream(records: DataFrame, sinks: list, checkpoint: str,
                              settings: StreamSettings = StreamSettings(),
                              trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the full job over a stream of raw topic records, counting each payment once."""
    metrics = window_metrics(distinct_payments(records, settings), settings.window, time_col=_EVENT_TS)
    return start_window_stream(metrics, sinks, checkpoint, trigger, name)


@contextmanager
def state_partitions(spark, count: int | None = None):
    """Start a stream with ``count`` state partitions, by default one per core, kept in RocksDB.

    A streaming aggregate keeps its state in as many partitions as
    ``spark.sql.shuffle.partitions`` says when the query first starts. A live
    stream holds only the windows that the watermark has not closed, but a
    backlog read as one micro-batch brings all of its windows into the state
    before any is emitted; RocksDB keeps them on disk instead of in the heap.
    The session's settings are restored on exit, so wrap the whole run of an
    ``availableNow`` query.
    """
    wanted = {"spark.sql.shuffle.partitions": str(count or spark.sparkContext.defaultParallelism),
              "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise what stopped it."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
