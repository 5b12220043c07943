"""Incremental jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecgframe.session import is_directory, output_dir
from ecgframe.sources.tables import table_path
from ecgframe.streaming.record_cache import record_arrivals, start_record_cache
from ecgframe.streaming.signal_cache import run_signal_cache


def _landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name pattern to follow. A table written by Spark is a folder of files; a
    single file is followed through its parent folder, filtered by its name."""
    table = table_path(data_dir, name)
    return (table, None) if is_directory(spark, table) else (data_dir, f"{name}.parquet")


def signal_cache_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Follow the waveform files of ``data_dir`` into a cache partitioned by
    sampling rate, with unreadable records listed apart; restartable."""
    target = out_dir or output_dir(spark, "signal_cache_stream")
    source, glob = _landing(spark, data_dir, "waveforms")
    return run_signal_cache(spark, source, f"{target}/cache", f"{target}/unreadable",
                            f"{target}/checkpoints", file_glob=glob)


SIGNAL_CACHE_STREAM_SQL = """
SELECT ecg_id, fs, lead_names, signal FROM waveforms WHERE signal IS NOT NULL
"""


def record_file_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow the raw record files of ``data_dir`` into a cache of decoded signals, and say which
    records have all of their files; restartable with the same ``out_dir``."""
    target = out_dir or output_dir(spark, "record_file_stream")
    source, glob = _landing(spark, data_dir, "record_files")
    start_record_cache(spark, source, target, file_glob=glob)
    return record_arrivals(spark, target)
