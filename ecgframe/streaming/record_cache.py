"""A cache of decoded signals that follows raw record files, whatever order they arrive in.

Headers and sample files land as rows (path, content), possibly far apart. Two streams
with keyed state bring them together. The first is keyed by sample file: it holds a file
until a header names it, or the names of waiting records until the file arrives. The second is
keyed by record: it decodes the record when its last file is there, and lists it as overdue when a
timeout passes before. Both write to file sinks with checkpoints of their own, so after a stop at any point
no record is decoded twice and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ecgframe.session import cap_arrow_batches
from ecgframe.sources.tables import SCHEMAS
from ecgframe.sources.wfdb import decoded
from ecgframe.sources.wfdb_format import parse_header_text, sample_files

HEADER_EXT = ".hea"
#: One row per header (name is null, content its text) and per sample file that it names.
PARTS_SCHEMA = "record string, names array<string>, name string, content binary"
EVENTS_SCHEMA = ("record string, fs int, lead_names array<string>, signal array<array<float>>, status string, "
                 "error string, missing_files array<string>, event string")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every file under its own path, and for a header one more row under each path that it names."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            if not path.endswith(HEADER_EXT):
                out.append((path, None, None, content))
                continue
            record, folder = path[:-len(HEADER_EXT)], path.rpartition("/")[0]
            try:
                header = parse_header_text(bytes(content).decode("utf-8", "replace"))
                names = sample_files(header) if len(header["signals"]) == header["nsig"] and header["nsig"] else None
            except Exception:  # reported as an unreadable header
                names = None
            out.append((path, record, names, content))
            out += [(f"{folder}/{name}".lstrip("/"), record, None, None) for name in names or []]
        yield pd.DataFrame(out, columns=["key", "record", "names", "content"])


def _match_files(timeout_ms: int):
    """Hand each sample file to the records that name it. Its content is kept for ``timeout_ms`` longer."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.update((None, [], True))
            return
        content, waiting, arrived = state.get if state.exists else (None, [], False)
        waiting, out = list(waiting), []
        for pdf in batches:
            for record, names, data in zip(pdf["record"], pdf["names"], pdf["content"]):
                if record is None:
                    content, arrived = (data, True) if not arrived else (content, True)
                elif data is not None:
                    out.append((record, names, None, data))
                elif record not in waiting:
                    waiting.append(record)
        if arrived:
            out += [(record, None, key[0].rpartition("/")[2], content) for record in waiting]
            handed = bool(waiting)
            state.update((content, [], True))
            if handed and content is not None:
                state.setTimeoutDuration(timeout_ms)
        elif waiting:
            state.update((None, waiting, False))
        if out:
            yield pd.DataFrame(out, columns=["record", "names", "name", "content"])
    return run


def _collect_records(timeout_ms: int):
    """Decode a record when all of its files are there."""
    def event(record: str, row: tuple | None, missing: list[str], kind: str) -> pd.DataFrame:
        _, fs, leads, signal, status, error = row or (record, None, None, None, None, None)
        return pd.DataFrame([(record, fs, leads, signal, status, error, missing, kind)], columns=[
            "record", "fs", "lead_names", "signal", "status", "error", "missing_files", "event"])

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        header, names, held, contents, done = state.get if state.exists else (None, [], [], [], False)
        if state.hasTimedOut:
            state.update((header, names, held, contents, done))
            yield event(key[0], None, [n for n in names if n not in held], "overdue")
            return
        files = dict(zip(held, contents))
        for pdf in batches:
            for found, name, content in zip(pdf["names"], pdf["name"], pdf["content"]):
                if name is None:
                    header, names = content, list(found) if found is not None else []
                elif name not in files:
                    files[name] = content
        if done or header is None:
            state.update((header, list(names), list(files), list(files.values()), done))
            return
        missing = [n for n in names if n not in files]
        if missing:
            new = not state.exists
            state.update((header, list(names), list(files), list(files.values()), False))
            if new:
                state.setTimeoutDuration(timeout_ms)
            return

        def read(name: str) -> bytes:
            if files.get(name) is None:
                raise FileNotFoundError(f"{name} was handed to another record long before")
            return bytes(files[name])

        state.update((b"", [], [], [], True))
        yield event(key[0], decoded(key[0], header, read), [], "complete")
    return run


def start_record_cache(spark: SparkSession, source: str, cache_dir: str, timeout_ms: int = 3_600_000,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       file_glob: str | None = None) -> list:
    """Start the two streams over the landing folder ``source``; returns their queries.

    With ``available_now`` the first stream handles what has landed before the second starts, and both
    stop; otherwise they go on with what arrives. ``timeout_ms`` is how long a record waits for its files
    before it is listed as overdue; it is still decoded when they come later."""
    cap_arrow_batches(spark)
    # Waiting files are kept on disk by the state store, not in the executors' memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Timers would keep a run that should stop going forever; it checks them with each batch of files instead.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", str(not available_now).lower())

    def stream(schema, path: str, glob: str | None = None) -> DataFrame:
        reader = spark.readStream.schema(schema)
        for name, value in (("pathGlobFilter", glob), ("maxFilesPerTrigger", max_files_per_trigger)):
            reader = reader.option(name, str(value)) if value else reader
        return reader.parquet(path)

    def sink(df: DataFrame, name: str, *by: str):
        writer = df.writeStream.format("parquet").outputMode("append").partitionBy(*by).option(
            "path", f"{cache_dir}/{name}").option("checkpointLocation", f"{cache_dir}/checkpoints/{name}")
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
        if available_now:
            query.awaitTermination()
        return query

    spark.createDataFrame([], PARTS_SCHEMA).write.mode("append").parquet(f"{cache_dir}/parts")
    messages = stream(SCHEMAS["record_files"], source, file_glob).mapInPandas(
        _messages, "key string, record string, names array<string>, content binary")
    first = sink(messages.groupBy("key").applyInPandasWithState(
        _match_files(timeout_ms), PARTS_SCHEMA, "content binary, waiting array<string>, arrived boolean",
        "append", GroupStateTimeout.ProcessingTimeTimeout), "parts")
    second = sink(stream(PARTS_SCHEMA, f"{cache_dir}/parts").groupBy("record").applyInPandasWithState(
        _collect_records(timeout_ms), EVENTS_SCHEMA,
        "header binary, names array<string>, held array<string>, contents array<binary>, done boolean",
        "append", GroupStateTimeout.ProcessingTimeTimeout), "events", "event")
    return [first, second]


def cached_records(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The decoded records, each once: record, fs, lead_names, signal, status and error."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{cache_dir}/events").filter("event = 'complete'").drop(
        "missing_files", "event")


def overdue_records(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Records that were incomplete when their timeout passed, with the files missing at that time."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{cache_dir}/events").filter("event = 'overdue'").select(
        "record", "missing_files")


def record_arrivals(spark: SparkSession, cache_dir: str) -> DataFrame:
    """(record, status, n_files, missing_files) of every header that has arrived: 'complete', 'incomplete',
    or 'unreadable' when the header can't be read."""
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{cache_dir}/parts").select("record", "names", "name")
    rows = parts.groupBy("record").agg(
        F.max(F.when(F.col("name").isNull(), F.struct(F.lit(True).alias("seen"), "names"))).alias("header"),
        F.collect_set("name").alias("arrived")).filter("header is not null")
    names = F.coalesce("header.names", F.array().cast("array<string>"))
    missing = F.filter(names, lambda n: ~F.array_contains("arrived", n))
    status = F.when(F.col("header.names").isNull(), "unreadable").when(F.size(missing) > 0, "incomplete").otherwise("complete")
    return rows.select("record", status.alias("status"), F.size(names).alias("n_files"), missing.alias("missing_files"))
