"""Session helpers: runtime settings, shared output folders, path checks."""

from __future__ import annotations

import os

import pytest

from ecgframe import session as SE


def test_prepare_and_cap_only_tighten(spark):
    key = "spark.sql.mapKeyDedupPolicy"
    spark.conf.set(key, "EXCEPTION")
    SE.prepare(spark)
    assert spark.conf.get(key) == "LAST_WIN"
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch, "10000")
    SE.cap_arrow_batches(spark, 256)
    assert spark.conf.get(batch) == "256"
    spark.conf.set(batch, "64")
    SE.cap_arrow_batches(spark, 256)
    assert spark.conf.get(batch) == "64"
    spark.conf.set(batch, "256")


def test_output_folders_are_new_and_shared(spark, scratch):
    a, b = SE.output_dir(spark, "job"), SE.output_dir(spark, "job")
    assert a != b and a.startswith(f"{scratch}/checkpoints/out/job-")
    assert SE.shared_dir(spark) == f"{scratch}/checkpoints"


def test_path_checks(spark, fresh_dir):
    path = os.path.join(fresh_dir, "f.txt")
    with open(path, "w") as f:
        f.write("x")
    assert SE.path_exists(spark, path) and not SE.is_directory(spark, path)
    assert SE.is_directory(spark, fresh_dir)
    assert not SE.path_exists(spark, os.path.join(fresh_dir, "missing"))


def test_shared_dir_reads_the_session(spark, scratch):
    assert spark.conf.get("spark.checkpoint.dir") == f"{scratch}/checkpoints"
    assert SE.shared_dir(spark) == f"{scratch}/checkpoints"
    assert SE.scratch_path(spark, "x").startswith(f"{scratch}/checkpoints/x-")
