"""Asking a caller's text client about very many rows without losing answers.

Tasks store their answers chunk by chunk, each chunk as one file named after its
prompts. A task that runs again finds these files and goes on behind them, so a lost
executor or a stopped job repeats at most the chunk that each task was at."""

from __future__ import annotations

import datetime
import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FAILED = "error"


@dataclass(frozen=True)
class CallPlan:
    """How a client is called: by how many ``tasks`` (null: as many as the rows have partitions), with how
    many calls ``in_flight`` in each, how many ``attempts`` for a prompt, and the ``pause`` before the
    second one in seconds, doubled for each further one. ``chunk`` answers are stored at a time."""

    tasks: int | None = None
    in_flight: int = 4
    attempts: int = 3
    pause: float = 1.0
    chunk: int = 64


def ask(client: object, prompt: str, plan: CallPlan) -> str:
    """The client's answer, or ``error`` when no attempt succeeds."""
    for attempt in range(plan.attempts):
        if attempt:
            time.sleep(plan.pause * 2 ** (attempt - 1))
        try:
            return client.complete(prompt)
        except Exception:  # tried again, then stored as failed: the job goes on
            continue
    return FAILED


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - rows)
            held.append(part)
            rows += part.num_rows
            batch = batch.slice(part.num_rows)
            if rows == size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _store_answers(folder: str, client_factory: Callable[[], object], schema: pa.Schema, plan: CallPlan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(folder)
        client = None
        with ThreadPoolExecutor(plan.in_flight) as pool:
            for rows in _chunks(batches, plan.chunk):
                name = hashlib.sha256(repr(rows.to_pylist()).encode()).hexdigest()[:32]
                path = f"{base}/answers-{name}.parquet"
                stored = filesystem.get_file_info(path).type == pafs.FileType.File
                if not stored:
                    client = client or client_factory()
                    answers = list(pool.map(lambda prompt: ask(client, prompt, plan), rows["prompt"].to_pylist()))
                    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                    given = {"target": answers, "logged_at": [now] * len(answers)}
                    table = pa.table([rows[f.name].cast(f.type) if f.name in rows.column_names
                                      else pa.array(given[f.name], f.type) for f in schema], schema=schema)
                    # Spark skips names with an underscore, so a half-written chunk is never read.
                    part = f"{base}/_{name}-{uuid.uuid4().hex}"
                    pq.write_table(table, part, filesystem=filesystem)
                    filesystem.move(part, path)
                yield pa.record_batch({"asked": pa.array([0 if stored else len(rows)], pa.int64())})
    return run


def store_answers(rows: DataFrame, folder: str, client_factory: Callable[[], object], schema: str,
                  plan: CallPlan = CallPlan()) -> int:
    """Send the ``prompt`` of every row to the client and add the answers to the Parquet table at ``folder``.

    ``client_factory`` makes a client with ``complete(prompt)`` in each task, called from
    ``in_flight`` threads. The columns of ``schema`` are those of ``rows``, ``target`` (the answer, or
    ``error``) and ``logged_at`` (its time, UTC). Rows must be the same when a task runs again, and their
    folder one that pyarrow opens on the executors. Returns the number of prompts sent."""
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(base, recursive=True)
    fields = StructType.fromDDL(schema)
    keys = [c for c in rows.columns if c != "prompt"]
    rows = rows.repartition(plan.tasks, *keys) if plan.tasks else rows.repartition(*keys)
    asked = rows.sortWithinPartitions(*keys).mapInArrow(
        _store_answers(folder, client_factory, to_arrow_schema(fields), plan), "asked bigint")
    return asked.groupBy().sum("asked").first()[0] or 0
