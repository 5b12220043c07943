"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: zone-less timestamps are read as
# written, AQE re-plans joins and skewed shuffles at run time, and duplicate map
# keys in parsed dictionary literals keep the last value instead of failing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide waveform rows: keep Arrow batches small so one batch fits a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ecgframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Runtime settings the jobs depend on, applied only where the session
    keeps Spark's default: a dictionary literal that repeats a key keeps its
    last value, as a Python literal does, instead of failing the job."""
    key = "spark.sql.mapKeyDedupPolicy"
    if spark.conf.get(key, "EXCEPTION").upper() == "EXCEPTION":
        spark.conf.set(key, "LAST_WIN")
    return spark


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and intermediate tables go there, never to a machine-local
    folder. Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job run writes its tables: a new folder per run below the shared
    checkpoint folder, so reruns never overwrite or mix with earlier output."""
    return scratch_path(spark, f"out/{job}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the session's Hadoop
    configuration resolves for it (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(hpath.getFileSystem(conf).exists(hpath))


# One 12-lead record at 500 Hz is about 240 KB, so Arrow batches of signals
# are kept to a few hundred rows per Python worker.
SIGNAL_BATCH_ROWS = 256


def cap_arrow_batches(spark: SparkSession, rows: int = SIGNAL_BATCH_ROWS) -> None:
    """Lower ``spark.sql.execution.arrow.maxRecordsPerBatch`` to ``rows`` when
    the session allows larger batches (never raises it)."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))
