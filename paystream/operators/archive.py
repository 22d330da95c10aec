"""A dated archive of raw records, and a report of what the topic delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paystream.functions.time import instant_to_ntz
from paystream.schemas import MESSAGE_SCHEMA
from paystream.session import path_exists

RECORD_KEY = ["kafka_partition", "kafka_offset"]
ARCHIVE_DATE = "archive_date"
BLOCK_OFFSETS = 1_000_000


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with the date they are filed under; a filter on it prunes folders."""
    schema = StructType([*MESSAGE_SCHEMA.fields, StructField(ARCHIVE_DATE, DateType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def archive_records(messages: DataFrame, path: str) -> None:
    """Add the records that the archive of their topic lacks, each once and as it arrived.

    Records are filed under the UTC date of their broker time. Each is looked
    up by partition and offset among the archived ones of the same dates, so
    archiving the same input again adds nothing, and after a failure a repeated
    run adds what is still missing. Only one run at a time may write to an archive.
    """
    spark = messages.sparkSession
    dated = (messages.select(*MESSAGE_SCHEMA.names)
             .withColumn(ARCHIVE_DATE, F.to_date(instant_to_ntz(F.col("broker_time")))))
    # Copies of a record are alike; they and the archived ones meet in one shuffle by key.
    fresh = dated.dropDuplicates([*RECORD_KEY, ARCHIVE_DATE])
    if path_exists(spark, path):
        dates = [row[0] for row in dated.select(ARCHIVE_DATE).distinct().collect()]
        held = (read_archive(spark, path).where(F.col(ARCHIVE_DATE).isin(dates) | F.col(ARCHIVE_DATE).isNull())
                .select(*[F.col(c).alias(f"held_{c}") for c in RECORD_KEY]))
        fresh = fresh.join(held, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in RECORD_KEY], "left_anti")
    fresh.write.mode("append").partitionBy(ARCHIVE_DATE).parquet(path)


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per partition: first and last offset, records, rows landed again, and offsets that no row holds."""
    offsets = messages.groupBy(*RECORD_KEY).agg(F.count("*").alias("n"))
    first, last = F.min("kafka_offset"), F.max("kafka_offset")
    return offsets.groupBy("kafka_partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), F.count("*").alias("records"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"), (last - first + 1 - F.count("*")).alias("missing_offsets"))


def missing_ranges(messages: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Ranges of offsets that no row holds: ``kafka_partition``, ``first_missing`` and ``last_missing``.

    Offsets are compared with their neighbours inside blocks of ``block``
    offsets, and blocks with the ones next to them. A long partition is thus
    spread over many tasks; only its blocks, one row each, are put in order together.
    """
    offset, number = F.col("kafka_offset"), F.floor(F.col("kafka_offset") / block)
    offsets = messages.select(*RECORD_KEY).distinct().withColumn("block", number)

    def gaps(rows: DataFrame, window, first: str, last: str) -> DataFrame:
        return (rows.withColumn("before", F.lag(last).over(window)).where(F.col(first) > F.col("before") + 1)
                .select("kafka_partition", (F.col("before") + 1).alias("first_missing"), (F.col(first) - 1).alias("last_missing")))

    inside = gaps(offsets, Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"), "kafka_offset", "kafka_offset")
    blocks = offsets.groupBy("kafka_partition", "block").agg(F.min(offset).alias("low"), F.max(offset).alias("high"))
    return inside.union(gaps(blocks, Window.partitionBy("kafka_partition").orderBy("block"), "low", "high"))
