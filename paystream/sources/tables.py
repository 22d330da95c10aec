"""Readers for the landed tables, as batches or as streams.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``), as a
single file or a directory of part files. Reads always pass the declared
schema, so a stream can start before any file exists and a batch read never
infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paystream.schemas import MESSAGE_SCHEMA, METRICS_SCHEMA, PAYMENT_SCHEMA

MESSAGES = "payment_messages"
PAYMENTS = "payments"
METRICS = "payment_metrics"
LANDED_ROWS = 50_000

SCHEMAS = {MESSAGES: MESSAGE_SCHEMA, PAYMENTS: PAYMENT_SCHEMA, METRICS: METRICS_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A landed table as a batch DataFrame with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(folder, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream of appended files.

    A single file is streamed through its parent folder with a file-name
    filter, so neighbouring tables are not picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: StructType | None = None) -> DataFrame:
    """A landed table read as a stream with its declared schema."""
    return stream_parquet(spark, table_path(folder, name), schema or SCHEMAS[name])


def land(records: DataFrame, folder: str) -> None:
    """Append records to a folder that a stream reads, in files of at most LANDED_ROWS rows.

    One task reads a row group whole. A span of time often lies in a single
    file of a table; written as one file again, it would be decoded on one core.
    """
    records.write.mode("append").option("maxRecordsPerFile", LANDED_ROWS).parquet(folder)


def materialize(frame: DataFrame, folder: str, schema: StructType | None = None) -> DataFrame:
    """Write ``frame`` once to ``folder`` and return it read back.

    Used where one result feeds several actions (printing and returning,
    several sinks): each action then reads the written table instead of
    recomputing its plan, and the lineage is cut at a table that survives
    the loss of an executor.
    """
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(schema or frame.schema).parquet(folder)
