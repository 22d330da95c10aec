"""Data-quality audits of the raw topic: decode quality, repeats, late records."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.time import duration_micros, micros_to_ntz, ntz_micros
from paystream.session import checkpoint_root, work_folder
from paystream.sources.tables import materialize
from paystream.sources.wire import decode_flags, decode_with_source

TUPLE = ["bank_code", "amount", "payment_type", "status", "event_time"]


def decode_quality_by_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, kept, rejected, kept rows missing bank or amount.

    One pass and one small aggregate; only the JSON fields the counts need
    are parsed.
    """
    flags = decode_flags(messages.select("kafka_partition", "msg_value"))
    kept = F.col("kept")
    return flags.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept & F.col("bank_code").isNull()).alias("null_bank"),
        F.count_if(kept & F.col("amount").isNull()).alias("null_amount"),
    )


def duplicate_payment_ids(messages: DataFrame) -> DataFrame:
    """Payment ids decoded from more than one kept row.

    copies counts kept rows; records counts distinct (partition, offset)
    positions, so a record landed twice is one record; variants counts
    distinct (bank, amount, type, status, time) contents, NULL equal to NULL.

    Three aggregates with map-side partial counts: per record, per content,
    per id. A hot id is collapsed before each shuffle instead of being sent
    whole to one task.
    """
    kept = (decode_with_source(messages, keep=("kafka_partition", "kafka_offset"))
            .where(F.col("payment_id").isNotNull()))
    per_record = kept.groupBy("payment_id", "kafka_partition", "kafka_offset", *TUPLE) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_content = per_record.groupBy("payment_id", *TUPLE) \
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("records"))
    return (per_content.groupBy("payment_id")
            .agg(F.sum("copies").alias("copies"), F.sum("records").alias("records"),
                 F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1))


_NO_WATERMARK = np.iinfo(np.int64).min

# The prefix scan broadcasts one (partition id, maximum) row per range
# partition; this bounds that table whatever the data size.
MAX_RANGE_PARTITIONS = 1_000_000


def _prefix_watermarks(delay_micros: int):
    """Per range partition: the greatest earlier event time, minus the delay."""

    def scan(batches):
        running = None
        last_key = None
        for pdf in batches:
            if pdf.empty:
                continue
            if running is None:
                carry = pdf["__carry"].iloc[0]
                running = _NO_WATERMARK if pd.isna(carry) else int(carry)
            key = pdf[["__arrival", "kafka_partition", "kafka_offset"]]
            repeat = (key == key.shift()).all(axis=1).to_numpy()
            if last_key is not None:
                repeat[0] = tuple(key.iloc[0]) == last_key
            last_key = tuple(key.iloc[-1])
            pdf = pdf.loc[~repeat]
            if pdf.empty:
                continue
            seen = np.maximum.accumulate(pdf["__event"].to_numpy(dtype=np.int64))
            before = np.empty_like(seen)
            before[0] = running
            before[1:] = np.maximum(seen[:-1], running)
            running = int(max(running, seen[-1]))
            wm = np.where(before == _NO_WATERMARK, _NO_WATERMARK, before - delay_micros)
            yield pd.DataFrame({
                "kafka_partition": pdf["kafka_partition"].to_numpy(),
                "kafka_offset": pdf["kafka_offset"].to_numpy(),
                "bank_code": pdf["bank_code"].to_numpy(),
                "__event": pdf["__event"].to_numpy(),
                "__window_end": pdf["__window_end"].to_numpy(),
                "__watermark": wm,
            })

    return scan


def arrival_watermarks(decoded: DataFrame, size: str = "10 seconds", delay: str = "5 seconds",
                       partitions: int | None = None) -> DataFrame:
    """Every kept record position with the watermark a running stream had when it arrived.

    ``decoded`` holds kept rows with kafka_partition, kafka_offset,
    broker_time, bank_code and event_time. Arrival order is (broker_time,
    kafka_partition, kafka_offset); copies landed twice share a position and
    give one row. A record's watermark is the greatest event time among
    records strictly before it, minus ``delay``; NULL for the first record.

    The running maximum is a distributed prefix scan: the six columns it
    needs are written once (range partitioning samples its whole input, and
    the raw records should be decoded only once); they are range partitioned
    in arrival order and checkpointed; one small aggregate gives each
    partition's maximum, a window over those few rows gives each partition
    the maximum of all partitions before it (broadcast: one row per
    partition), and a per-partition Pandas pass finishes the scan in order.
    No task ever holds more than one range partition.
    """
    spark = decoded.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not 0 < n <= MAX_RANGE_PARTITIONS:
        raise ValueError(f"range partitions must be between 1 and {MAX_RANGE_PARTITIONS}, got {n}")
    delay_micros = duration_micros(delay)
    keyed = materialize(decoded.select(
        "kafka_partition", "kafka_offset", "bank_code",
        F.unix_micros("broker_time").alias("__arrival"),
        ntz_micros(F.col("event_time")).alias("__event"),
        ntz_micros(F.window("event_time", size).end).alias("__window_end"),
    ), work_folder(spark, "arrivals"))
    order = ["__arrival", "kafka_partition", "kafka_offset"]
    # Without an explicit count AQE may merge adjacent ranges into partitions
    # of its advisory size; merged ranges keep the arrival order.
    ranged = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint()
    with_pid = ranged.withColumn("__pid", F.spark_partition_id())
    maxima = with_pid.groupBy("__pid").agg(F.max("__event").alias("__max"))
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select("__pid", F.max("__max").over(earlier).alias("__carry"))
    joined = with_pid.join(F.broadcast(carry), "__pid", "left").drop("__pid")
    scanned = joined.mapInPandas(
        _prefix_watermarks(delay_micros),
        "kafka_partition int, kafka_offset bigint, bank_code string, "
        "__event bigint, __window_end bigint, __watermark bigint",
    )
    watermark = F.when(F.col("__watermark") != F.lit(int(_NO_WATERMARK)), F.col("__watermark"))
    return scanned.select(
        "kafka_partition", "kafka_offset", "bank_code",
        micros_to_ntz(F.col("__event")).alias("event_time"),
        micros_to_ntz(F.col("__window_end")).alias("window_end"),
        micros_to_ntz(watermark).alias("watermark"),
    )


def late_arrivals(decoded: DataFrame, size: str = "10 seconds", delay: str = "5 seconds",
                  partitions: int | None = None) -> DataFrame:
    """Kept records a continuously running stream would have dropped as late.

    A record is late when its window ends at or before the watermark it
    arrived under (see ``arrival_watermarks``).
    """
    marks = arrival_watermarks(decoded, size, delay, partitions)
    return marks.where(F.col("window_end") <= F.col("watermark"))


def late_arrivals_by_bank(decoded: DataFrame, size: str = "10 seconds", delay: str = "5 seconds",
                          partitions: int | None = None) -> DataFrame:
    """Per bank: kept records, how many arrived late, and the worst overrun.

    overrun is how far the watermark had passed the record's window end, in
    seconds; a delay at least that long would have kept every record.
    """
    marks = arrival_watermarks(decoded, size, delay, partitions)
    late = F.col("window_end") <= F.col("watermark")
    overrun = (ntz_micros(F.col("watermark")) - ntz_micros(F.col("window_end"))) / F.lit(1_000_000.0)
    return marks.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.max(F.when(late, overrun)).alias("max_overrun_seconds"),
    )
