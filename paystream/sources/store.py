"""The metrics store: a keyless table of per-bank window metrics.

Two kinds of table are supported:

* ``JdbcTable``: a relational table (PostgreSQL in production) reached with
  Spark's JDBC source; appends are at-least-once, so readers that need one
  row per window deduplicate on (bank_code, window_start, window_end).
* ``ParquetTable``: a folder of Parquet files on shared storage. Every
  append is its own committed sub-folder (see ``folders``); of appends tagged
  with the same micro-batch, readers take one, so stream output counts
  exactly once. Nothing in the folder is ever deleted.

Both are created empty with the six metrics columns and no key when absent,
and an existing table is never touched by that step. Rewriting the store
(deduplication, merge) writes a new table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paystream.schemas import METRICS_COLUMNS, METRICS_SCHEMA
from paystream.session import path_exists, work_folder
from paystream.sources.folders import committed_paths, compact_folder, is_compact, make_table, read_folder, write_once

WINDOW_DATE = "window_date"


@dataclass(frozen=True)
class ParquetTable:
    """A folder-backed metrics table."""
    path: str


@dataclass(frozen=True)
class JdbcTable:
    """A relational metrics table; ``properties`` carries user, password, driver.

    Writes use at most ``write_connections`` concurrent connections (Spark
    coalesces a wider DataFrame first) and ``write_batch_size`` rows per
    insert batch, so a large backfill does not open one connection per task.
    """
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    write_batch_size: int = 1000
    write_connections: int = 8


def _empty_metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], METRICS_SCHEMA)


def _jdbc_options(target: JdbcTable) -> dict:
    return {"url": target.url, "dbtable": target.table, **target.properties}


def _jdbc_read_options(target: JdbcTable) -> dict:
    return {**_jdbc_options(target), "preferTimestampNTZ": "true", "pushDownPredicate": "true"}


def _jdbc_write_options(target: JdbcTable) -> dict:
    return {**_jdbc_options(target), "batchsize": str(target.write_batch_size),
            "numPartitions": str(target.write_connections)}


def _metrics_columns(frame: DataFrame) -> DataFrame:
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS_SCHEMA.fields])


def ensure_metrics_table(spark: SparkSession, target) -> None:
    """Create the table with the six metrics columns if it is absent.

    An existing table, its columns and rows are left as they are.
    """
    if isinstance(target, ParquetTable):
        if not path_exists(spark, target.path):
            make_table(_empty_metrics(spark), target.path)
        return
    _empty_metrics(spark).write.format("jdbc").options(**_jdbc_options(target)).mode("ignore").save()


def append_metrics(metrics: DataFrame, target, batch_tag: str | None = None) -> None:
    """Append metrics rows; a tagged Parquet append counts once per tag."""
    frame = _metrics_columns(metrics)
    if isinstance(target, ParquetTable):
        write_once(frame, target.path, batch_tag)
        return
    (frame.write.format("jdbc").options(**_jdbc_write_options(target)).mode("append").save())


def read_metrics(spark: SparkSession, target, partitions: dict | None = None) -> DataFrame:
    """The whole table as a batch, columns in the declared order.

    For a JDBC table, ``partitions`` (partitionColumn, lowerBound, upperBound,
    numPartitions) splits the scan across tasks; filters are pushed down to
    the database.
    """
    if isinstance(target, ParquetTable):
        return read_folder(spark, target.path, METRICS_SCHEMA).select(*METRICS_COLUMNS)
    reader = (spark.read.format("jdbc").options(**_jdbc_read_options(target)))
    for key, value in (partitions or {}).items():
        reader = reader.option(key, str(value))
    return _metrics_columns(reader.load())


def compact_metrics(spark: SparkSession, target: ParquetTable) -> None:
    """Rewrite what many appends left behind into one partition for each day.

    Every row stays as it is, repeats included. Readers see each row once, also
    while this runs. Days are split into files of the size that
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` names.
    """
    def write(folder: str) -> None:
        (read_metrics(spark, target).withColumn(WINDOW_DATE, F.to_date("window_start"))
         .hint("rebalance", WINDOW_DATE).write.partitionBy(WINDOW_DATE).parquet(folder))

    compact_folder(spark, target.path, write)


def read_metrics_by_day(spark: SparkSession, target: ParquetTable) -> DataFrame:
    """The whole table with ``window_date``, the day a window begins on.

    A filter on it skips the other days of compacted data unread.
    """
    schema = StructType([*METRICS_SCHEMA.fields, StructField(WINDOW_DATE, DateType())])
    paths = committed_paths(spark, target.path)
    compact = [path for path in paths if is_compact(path)]
    rest = [path for path in paths if path not in compact]
    found = spark.createDataFrame([], schema)
    if compact:
        found = spark.read.schema(schema).parquet(*compact)
    if rest:
        others = spark.read.schema(METRICS_SCHEMA).option("recursiveFileLookup", "true").parquet(*rest)
        found = found.unionByName(others.withColumn(WINDOW_DATE, F.to_date("window_start")))
    return found


def write_metrics_table(spark: SparkSession, metrics: DataFrame, target) -> None:
    """Write ``metrics`` as the whole content of a new metrics table.

    A Parquet target must not hold data yet: rewriting the store produces a
    new table next to the old one, which stays as it was. A JDBC target is
    truncated and refilled in the database. The content may be computed from
    the old table, so it is staged under the checkpoint root first.
    """
    if isinstance(target, ParquetTable):
        if committed_paths(spark, target.path):
            raise ValueError(f"metrics table {target.path} already holds data; write to a new path")
        write_once(_metrics_columns(metrics), target.path)
        return
    staged_path = work_folder(spark, "metrics-staging")
    _metrics_columns(metrics).write.parquet(staged_path)
    staged = spark.read.schema(METRICS_SCHEMA).parquet(staged_path)
    (staged.write.format("jdbc").options(**_jdbc_write_options(target))
     .option("truncate", "true").mode("overwrite").save())


def count_metrics_rows(spark: SparkSession, target) -> DataFrame:
    """A one-row load check, ``row_count``, of the whole table.

    A JDBC table is counted by the database itself, so no row crosses the
    wire; a Parquet table is counted by Spark from file footers and pages.
    """
    if isinstance(target, ParquetTable):
        return read_metrics(spark, target).agg(F.count(F.lit(1)).alias("row_count"))
    options = {k: v for k, v in _jdbc_options(target).items() if k != "dbtable"}
    counted = (spark.read.format("jdbc").options(**options)
               .option("query", f"SELECT COUNT(*) AS row_count FROM {target.table}").load())
    return counted.select(F.col("row_count").cast("bigint").alias("row_count"))
