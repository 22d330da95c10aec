"""Sinks of the stream job, written from one ``foreachBatch`` callback.

Each micro-batch's closed windows are computed once, persisted, and handed to
every sink in turn: the metrics table, the debug printer and the alert topic.
Writes to folders are tagged with the query and batch id, and readers take one
write of each tag, so a batch replayed after a failure counts once. Kafka and
JDBC writes are at-least-once; (bank_code, window_end) identifies a row.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.rates import DEFAULT_THRESHOLD
from paystream.operators.windows import failure_alerts, failure_rates
from paystream.sources.store import append_metrics
from paystream.sources.topics import publish
from paystream.sources.wire import alert_messages


def query_tag(batch: DataFrame) -> str:
    """The id of the stream query that runs this batch.

    It is kept in the checkpoint: a restart has the same id, and a new
    checkpoint, even in an old one's place, has a new one.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_tag(tag: str, batch_id: int) -> str:
    return f"{tag}-{batch_id:012d}"


@dataclass
class MetricsSink:
    """Append closed windows to the metrics table."""
    target: object
    name: str = "metrics"

    def write(self, metrics: DataFrame, batch_id: int, tag: str) -> None:
        append_metrics(metrics, self.target, batch_tag=batch_tag(tag, batch_id))


def print_debug_rows(debug: DataFrame, counter=None, stream=None) -> None:
    """Print every debug row from the executors that hold it.

    Rows are formatted in Spark and written a whole Arrow batch at a time by
    the executor that holds them, so they land in the executors' logs the
    way a print connector logs (PySpark workers pass standard output on to
    the executor's stderr); nothing is collected to the driver. ``counter``
    (an accumulator) counts the lines.
    """
    out_name = "stderr" if stream is sys.stderr else "stdout"
    lines = debug.select(F.concat(
        F.lit("+I["),
        F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in debug.columns]),
        F.lit("]"),
    ).alias("line"))

    def emit(batches):
        target = sys.stderr if out_name == "stderr" else sys.stdout
        for batch in batches:
            text = batch.column(0).to_pylist()
            if text:
                target.write("\n".join(text) + "\n")
                if counter is not None:
                    counter.add(len(text))
        target.flush()
        return iter(())

    lines.mapInArrow(emit, "line string").write.format("noop").mode("overwrite").save()


@dataclass
class DebugSink:
    """Print every closed window with its failure rate."""
    counter: object = None
    name: str = "debug"

    def write(self, metrics: DataFrame, batch_id: int, tag: str) -> None:
        print_debug_rows(failure_rates(metrics), self.counter)


@dataclass
class AlertSink:
    """Publish JSON alerts for windows above the threshold, without a key."""
    target: object
    threshold: object = DEFAULT_THRESHOLD
    name: str = "alerts"

    def write(self, metrics: DataFrame, batch_id: int, tag: str) -> None:
        messages = alert_messages(failure_alerts(metrics, self.threshold))
        publish(messages, self.target, batch_tag=batch_tag(tag, batch_id))


def fan_out(sinks: list):
    """The ``foreachBatch`` callback: compute the batch once, feed every sink.

    The batch is persisted and evaluated first, with all its partitions: the
    stateful plan then runs once, whatever the sinks do, and a sink with few
    connections narrows only its own write.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = query_tag(batch)
        batch.persist()
        try:
            batch.count()
            for sink in sinks:
                sink.write(batch, batch_id, tag)
        finally:
            batch.unpersist()

    return process
