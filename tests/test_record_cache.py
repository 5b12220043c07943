"""The cache of raw record files: any order of arrival, restarts, and records that stay incomplete."""

from __future__ import annotations

import os
import random

import numpy as np
from ecgframe.streaming.record_cache import cached_records, overdue_records, start_record_cache


def land(spark, folder: str, rows: list[tuple[str, bytes]]) -> None:
    spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary").coalesce(1).write.mode(
        "append").parquet(folder)


def test_overdue_records_are_listed_and_cached_later(spark, fresh_dir):
    # Two made-up records; the second file of one comes after its timeout.
    header = b"a 2 100 1\na.dat 16 10/mV 16 0 0 0 0 I\nb.dat 16 10/mV 16 0 0 0 0 II\n"
    landing, cache = f"{fresh_dir}/landing", f"{fresh_dir}/cache"
    land(spark, landing, [("x/a.hea", header), ("x/a.dat", b"\x0a\x00")])
    start_record_cache(spark, landing, cache, timeout_ms=1)
    land(spark, landing, [("y/a.hea", header)])
    start_record_cache(spark, landing, cache, timeout_ms=1)
    assert [tuple(r) for r in overdue_records(spark, cache).collect()] == [("x/a", ["b.dat"])]
    assert cached_records(spark, cache).count() == 0
    land(spark, landing, [("x/b.dat", b"\x14\x00")])
    start_record_cache(spark, landing, cache, timeout_ms=1)
    assert [(r["record"], r["signal"]) for r in cached_records(spark, cache).collect()] == [("x/a", [[1.0], [2.0]])]
    assert os.path.isdir(f"{cache}/checkpoints/parts")
