"""A cache of decoded signals that follows a landing folder of waveform files.

Structured Streaming reads new Parquet files as they land, writes readable
signals to a cache table partitioned by sampling rate and lists unreadable
records in a second table. Both sinks are file sinks with their own
checkpoints: a batch is committed to the sink's log exactly once, so a job
stopped at any point and restarted continues where it stopped, with no
record twice and none lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.sources.tables import SCHEMAS


def start_signal_cache(spark: SparkSession, source: str, cache_dir: str,
                       unreadable_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, file_glob: str | None = None):
    """Start the two streaming queries; returns them (cache, unreadable).

    ``source`` is the landing folder; ``file_glob`` restricts it to matching
    file names. ``available_now`` processes what has landed and stops;
    without it the queries keep running and pick up new files as they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS["waveforms"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    readable = stream.filter(F.col("signal").isNotNull()).select(
        "ecg_id", "fs", "lead_names", "signal")
    unreadable = stream.filter(F.col("signal").isNull()).select(
        "ecg_id", "fs", F.lit("unreadable").alias("reason"))

    def sink(df: DataFrame, path: str, name: str, partition_by: tuple[str, ...] = ()):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                  .outputMode("append"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    return (sink(readable, cache_dir, "cache", ("fs",)),
            sink(unreadable, unreadable_dir, "unreadable"))


def run_signal_cache(spark: SparkSession, source: str, cache_dir: str, unreadable_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Bring the cache up to date with everything that has landed in
    ``source`` and return the cache table."""
    queries = start_signal_cache(spark, source, cache_dir, unreadable_dir, checkpoint_dir,
                                 max_files_per_trigger, True, file_glob)
    for q in queries:
        q.awaitTermination()
    return read_cache(spark, cache_dir)


CACHE_SCHEMA = ("ecg_id long, lead_names array<string>, signal array<array<float>>, "
                "fs int")


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The committed cache (the sink's log hides files of unfinished batches);
    the schema is declared, so an empty cache reads as an empty table."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
            .select("ecg_id", "fs", "lead_names", "signal"))


def append_new_signals(waveforms: DataFrame, cache_dir: str) -> DataFrame:
    """The batch form of the cache: append the readable waveforms whose
    ecg_id the cache at ``cache_dir`` does not hold yet (an anti-join on the
    key, so records are decoded and stored once per rate), and return the
    whole cache."""
    from ecgframe.session import path_exists
    spark = waveforms.sparkSession
    readable = waveforms.filter(F.col("signal").isNotNull()).select(
        "ecg_id", "fs", "lead_names", "signal")
    if path_exists(spark, cache_dir):
        held = spark.read.parquet(cache_dir).select("ecg_id")
        readable = readable.join(held, "ecg_id", "left_anti")
    readable.write.mode("append").partitionBy("fs").parquet(cache_dir)
    return read_cache(spark, cache_dir)
