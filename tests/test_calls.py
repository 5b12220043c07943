"""Calls of a made-up text client: stopped jobs, retries and bounds."""

from __future__ import annotations

import os
import threading
import time
from collections import Counter

import pytest

from ecgframe.operators.calls import CallPlan, ask, store_answers

SCHEMA = "key bigint, target string"


def test_a_stopped_job_repeats_at_most_one_chunk(spark, fresh_dir):
    calls = f"{fresh_dir}/calls"
    os.makedirs(calls)

    class Client:
        def complete(self, prompt: str) -> str:
            with open(f"{calls}/{prompt}", "a") as f:
                f.write("x")
            if len(os.listdir(calls)) == 70 and not os.path.exists(f"{fresh_dir}/stopped"):
                open(f"{fresh_dir}/stopped", "w").close()
                os._exit(1)  # the worker is lost
            return f"answer {prompt}"

    rows = spark.range(200).selectExpr("id AS key", "concat('p', id) AS prompt")
    plan = CallPlan(tasks=1, in_flight=1, chunk=20)
    with pytest.raises(Exception):
        store_answers(rows, f"{fresh_dir}/log", Client, SCHEMA, plan)
    kept = spark.read.schema(SCHEMA).parquet(f"{fresh_dir}/log").count()
    assert kept == 60
    assert store_answers(rows, f"{fresh_dir}/log", Client, SCHEMA, plan) == 140
    found = spark.read.schema(SCHEMA).parquet(f"{fresh_dir}/log").collect()
    assert Counter(map(tuple, found)) == Counter((i, f"answer p{i}") for i in range(200))
    repeated = sum(os.path.getsize(f"{calls}/{name}") - 1 for name in os.listdir(calls))
    assert repeated == 10 <= plan.chunk
    assert store_answers(rows, f"{fresh_dir}/log", Client, SCHEMA, plan) == 0


def test_calls_are_tried_again_and_bounded():
    class Client:
        running = most = tries = 0
        lock = threading.Lock()

        def complete(self, prompt: str) -> str:
            with self.lock:
                self.tries += 1
            if prompt == "never" or self.tries < 3:
                raise RuntimeError("made-up failure")
            return prompt

    assert ask(Client(), "a", CallPlan(attempts=3, pause=0)) == "a"
    assert ask(Client(), "a", CallPlan(attempts=2, pause=0)) == "error"
    client = Client()
    start = time.time()
    assert ask(client, "never", CallPlan(attempts=3, pause=0.05)) == "error" and client.tries == 3
    assert time.time() - start >= 0.15
