"""Command line: run the stream job, a backfill, a publish or a load check.

    spark-submit --py-files paystream.zip paystream/cli.py stream \\
        --bootstrap-servers broker:9092 --jdbc-url jdbc:postgresql://db:5432/payments \\
        --checkpoint hdfs:///checkpoints/payments
    python -m paystream.cli backfill --folder /data/landed --metrics-path /data/metrics

Targets are Kafka topics and a JDBC table when their addresses are given, and
Parquet folders otherwise. The JDBC user and password are read from the
PAYSTREAM_JDBC_USER and PAYSTREAM_JDBC_PASSWORD environment variables, never
from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystream.functions.rates import as_fraction
from paystream.plans.raw import payment_backfill_job
from paystream.sources.store import JdbcTable, ParquetTable, count_metrics_rows, ensure_metrics_table
from paystream.sources.topics import FolderTopic, KafkaTopic, publish, stream_messages
from paystream.sources.wire import ALERT_TOPIC, RAW_TOPIC, encode_payments
from paystream.streaming.job import (
    ROCKSDB_STATE, StreamSettings, run_until_done, start_payment_stream,
)
from paystream.streaming.sinks import AlertSink, DebugSink, MetricsSink


def _topic(args, name: str, folder: str | None):
    if args.bootstrap_servers:
        return KafkaTopic(args.bootstrap_servers, name)
    if not folder:
        raise SystemExit(f"give --bootstrap-servers or a folder for topic {name}")
    return FolderTopic(folder, name)


def _store(args):
    if args.jdbc_url:
        properties = {"user": os.environ.get("PAYSTREAM_JDBC_USER", ""),
                      "password": os.environ.get("PAYSTREAM_JDBC_PASSWORD", ""),
                      "driver": args.jdbc_driver}
        return JdbcTable(args.jdbc_url, args.jdbc_table, properties)
    if not args.metrics_path:
        raise SystemExit("give --jdbc-url or --metrics-path for the metrics table")
    return ParquetTable(args.metrics_path)


def _add_targets(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--bootstrap-servers", help="Kafka brokers; folder topics when absent")
    parser.add_argument("--jdbc-url", help="JDBC URL of the metrics database")
    parser.add_argument("--jdbc-table", default="payment_metrics")
    parser.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    parser.add_argument("--metrics-path", help="Parquet metrics table when no JDBC URL is given")


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="paystream", description=__doc__.split("\n")[0])
    commands = root.add_subparsers(dest="command", required=True)

    stream = commands.add_parser("stream", help="run the payment stream job")
    _add_targets(stream)
    stream.add_argument("--raw-folder", help="folder topic of raw records when no Kafka is given")
    stream.add_argument("--alerts-folder", help="folder topic for alerts when no Kafka is given")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--window", default="10 seconds")
    stream.add_argument("--delay", default="5 seconds")
    stream.add_argument("--threshold", default="0.05",
                        help="alert when the failure rate is strictly above this")
    stream.add_argument("--trigger", default="10 seconds",
                        help="processing-time trigger, or 'available-now' to drain and stop")
    stream.add_argument("--min-partitions", type=int, help="Kafka minPartitions")
    stream.add_argument("--state-partitions", type=int,
                        help="partitions of the window state, fixed at the first start (default: the session's)")
    stream.add_argument("--max-offsets-per-trigger", type=int)

    backfill = commands.add_parser("backfill", help="decode landed raw records and write all windows")
    _add_targets(backfill)
    backfill.add_argument("--folder", required=True, help="folder holding payment_messages.parquet")
    backfill.add_argument("--alerts-folder", help="folder topic for alerts when no Kafka is given")

    publish_cmd = commands.add_parser("publish", help="publish a payments table to the raw topic")
    publish_cmd.add_argument("--bootstrap-servers")
    publish_cmd.add_argument("--payments", required=True, help="Parquet payments table")
    publish_cmd.add_argument("--raw-folder", help="folder topic when no Kafka is given")

    check = commands.add_parser("load-check", help="count the rows of the metrics table")
    _add_targets(check)
    return root


def run(spark: SparkSession, argv: list[str]):
    """Run one command; returns the query, or the DataFrame a batch command produced."""
    args = parser().parse_args(argv)
    if args.command == "stream":
        store = _store(args)
        ensure_metrics_table(spark, store)
        records = stream_messages(spark, _topic(args, RAW_TOPIC, args.raw_folder),
                                  min_partitions=args.min_partitions,
                                  max_offsets_per_trigger=args.max_offsets_per_trigger)
        settings = StreamSettings(window=args.window, delay=args.delay)
        sinks = [MetricsSink(store), DebugSink(),
                 AlertSink(_topic(args, ALERT_TOPIC, args.alerts_folder), as_fraction(args.threshold))]
        trigger = ({"availableNow": True} if args.trigger == "available-now"
                   else {"processingTime": args.trigger})
        if args.state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        query = start_payment_stream(records, sinks, args.checkpoint, settings, trigger)
        return run_until_done(query) if args.trigger == "available-now" else query
    if args.command == "backfill":
        return payment_backfill_job(spark, args.folder, store=_store(args),
                                    alerts_topic=_topic(args, ALERT_TOPIC, args.alerts_folder))
    if args.command == "publish":
        target = _topic(args, RAW_TOPIC, args.raw_folder)
        payments = spark.read.parquet(args.payments)
        publish(encode_payments(payments), target)
        return payments
    return count_metrics_rows(spark, _store(args))


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    spark = SparkSession.builder.appName("paystream").getOrCreate()
    result = run(spark, argv)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif argv[0] == "load-check":
        print(result.first()["row_count"])


if __name__ == "__main__":
    main()
