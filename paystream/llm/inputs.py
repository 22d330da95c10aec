"""Reading tables, staging intermediate results and Arrow helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystream.session import work_folder
from paystream.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    table = spark.read.parquet(table_path(folder, name))
    return table.select(*columns) if columns else table


def staged(frame: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``frame`` once to the shared working folder and return it read back.

    Later steps read the written table, so they neither repeat the work above
    it nor depend on the executors that did it.
    """
    folder = work_folder(frame.sparkSession, name)
    schema = frame.schema
    frame.write.option("compression", "zstd").partitionBy(*partition_by).parquet(folder)
    return frame.sparkSession.read.schema(schema).parquet(folder)


def map_batches(frame: DataFrame, make: Callable[[pa.RecordBatch], Sequence], schema: str | StructType) -> DataFrame:
    """Apply ``make`` to each Arrow batch; it returns the columns of ``schema`` in order."""
    fields = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                columns = make(part)
                # A column without values has to have its type as well.
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return frame.mapInArrow(run, schema)


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that what a step holds at once stays small for long texts."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes; NULL becomes empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]
