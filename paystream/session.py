"""Session settings and shared working folders.

Every job in this package is a plain DataFrame plan, so any SparkSession can
run it. ``build_session`` is a convenience for command-line runs and tests.

Jobs that need a working folder (stream checkpoints, staged copies, folder
sinks) take it from ``spark.checkpoint.dir``, the shared folder a cluster names
for reliable checkpoints. Only a local-mode session without that setting gets a
fresh temporary folder, so a cluster run never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "paystream",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE coalesces small shuffle outputs and splits skewed partitions at run
    time; the UI is off because nothing here needs a web server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. When it is unset on a local-mode
    session, a new temporary folder is created and recorded in the session;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get(CHECKPOINT_DIR_CONF, "")
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running jobs that checkpoint")
        root = tempfile.mkdtemp(prefix="paystream-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
