"""Parquet folders written once per write, read only when committed.

A folder table is a root folder with one sub-folder per write. Spark's
commit protocol moves a write's files into its sub-folder and then drops a
``_SUCCESS`` marker; readers take only marked sub-folders (and data files a
plain Spark write left directly in the root). Of several writes with the same
tag, such as a micro-batch replayed after a failure, readers take one, so the
batch counts once, and nothing is ever deleted.

Compaction writes everything anew into one sub-folder, beside a list of the
writes that it replaces. Its marker switches readers over in one step: before
it they see the listed writes, from then on the new sub-folder instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKER = "_SUCCESS"
_COMPACT = "compact-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, folder: str) -> bool:
    fs, _ = _fs(spark, folder)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_MARKER}")))


def write_once(frame: DataFrame, root: str, tag: str | None = None) -> str:
    """Write ``frame`` into a new sub-folder of ``root``; return its path.

    A ``tag`` that was written before gets a further sub-folder, of which
    readers take one. The frame is computed in any case: a stream can only
    commit the state of a micro-batch that was evaluated.
    """
    spark = frame.sparkSession
    root = root.rstrip("/")
    if tag is None:
        target = f"{root}/part-{uuid.uuid4().hex}"
    else:
        target = f"{root}/batch-{tag}"
        fs, hpath = _fs(spark, target)
        if fs.exists(hpath):
            target = f"{target}-retry-{uuid.uuid4().hex[:8]}"
    frame.write.mode("errorifexists").parquet(target)
    return target


def make_table(empty: DataFrame, root: str) -> None:
    """Create a folder table without rows; any Parquet reader finds its columns.

    The file lies in the root itself, without the marker that would declare
    the root complete.
    """
    (empty.coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(root))


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    """The data a reader should see: committed sub-folders and root data files.

    A root that is a single file, or a folder a plain Spark write committed
    as a whole (its own ``_SUCCESS``, partition folders included), is itself
    the data. Of several committed sub-folders for one tag, one is read.
    """
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    if fs.getFileStatus(hpath).isFile() or _committed(spark, root.rstrip("/")):
        return [root]
    paths, tags = [], _replaced(spark, root)
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        child = f"{root.rstrip('/')}/{name}"
        if _tag(name) in tags:
            continue
        if status.isFile():
            paths.append(child)
        elif _committed(spark, child):
            tags.add(_tag(name))
            paths.append(child)
    return paths


def compact_folder(spark: SparkSession, root: str, write: Callable[[str], None]) -> None:
    """Replace all committed writes under ``root`` by what ``write`` puts into the folder it is given.

    Writes that are added meanwhile stay beside the new folder. Of a run that
    fails, readers see nothing, so it can be repeated. A folder that is compact
    already stays as it is. Only one compaction may run at a time.
    """
    paths = committed_paths(spark, root)
    if paths == [root]:
        raise ValueError(f"{root} was written as a whole; only a table made of several writes can be compacted")
    names = [path.rpartition("/")[2] for path in paths]
    if not names or len(names) == 1 and names[0].startswith(_COMPACT):
        return
    target = f"{_COMPACT}{uuid.uuid4().hex}"
    replaced = _replaced(spark, root) | {_tag(name) for name in names}
    fs, path = _fs(spark, f"{root.rstrip('/')}/_{target}")
    file = fs.create(path)
    file.write(bytearray("\n".join(sorted(replaced)).encode()))
    file.close()
    write(f"{root.rstrip('/')}/{target}")


def is_compact(path: str) -> bool:
    """Whether a committed path holds the result of a compaction."""
    return path.rpartition("/")[2].startswith(_COMPACT)


def _tag(name: str) -> str:
    return name.split("-retry-")[0]


def _replaced(spark: SparkSession, root: str) -> set[str]:
    """Tags of all writes that a committed compaction has replaced."""
    found: set[str] = set()
    fs, hpath = _fs(spark, root)
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_COMPACT) and _committed(spark, f"{root.rstrip('/')}/{name}"):
            file = fs.open(_fs(spark, f"{root.rstrip('/')}/_{name}")[1])
            found.update(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8").split("\n"))
            file.close()
    return found


def read_folder(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Everything committed under ``root`` as one DataFrame with ``schema``."""
    paths = committed_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    if paths == [root]:
        return spark.read.schema(schema).parquet(root)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
