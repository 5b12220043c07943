"""Jobs that call caller code or compose other jobs: signal clean-up, caller
transforms, translation regeneration with a client, and wave-feature reports."""

from __future__ import annotations

import numpy as np
from ecgframe.operators import signals as G
from ecgframe.plans import datasets

WAVE_SCHEMA = ("ecg_id long, fs int, units string, lead_names array<string>, "
               "signal array<array<float>>")
LOG_SCHEMA = ("log_id long, ecg_id long, attempt int, logged_at timestamp_ntz, source string, "
              "target string")


def test_map_signals_applies_caller_transform(spark):
    rows = [(1, 100, "mV", ["I", "II"], [[1.0, 2.0, 3.0], [float("nan"), 1.0]]),
            (2, 100, "mV", ["I"], None)]
    df = spark.createDataFrame(rows, WAVE_SCHEMA)

    def double_and_flip(matrix, fs):
        return (matrix * 2)[::-1]
    got = {r["ecg_id"]: r["signal"] for r in G.map_signals(df, double_and_flip).collect()}
    assert got == {1: [[0.0, 2.0, 0.0], [2.0, 4.0, 6.0]]}


def test_ptbxl_wave_reports_append_features(spark, odd_dir):
    got = {r["ecg_id"]: r for r in datasets.ptbxl_wave_reports(spark, odd_dir).collect()}
    texts = {r["ecg_id"]: r["text"] for r in datasets.translated_text(
        spark.read.parquet(f"{odd_dir}/ptbxl_records.parquet"),
        spark.read.parquet(f"{odd_dir}/translation_log.parquet")).collect()}
    waves = spark.read.parquet(f"{odd_dir}/waveforms.parquet")
    readable = {r["ecg_id"] for r in waves.filter("signal is not null").collect()}
    assert set(got) == readable & set(texts)
    for key, row in got.items():
        assert row["text"] == texts[key] + row["wave_text"]
        assert row["wave_text"].startswith(" RR: ")


def test_descriptions_have_one_row_for_each_label(spark, fresh_dir):
    from ecgframe.operators import knowledge as KN

    class MadeUpClient:
        """Made up for the test: fails for one label."""

        def complete(self, prompt: str) -> str:
            if "bad" in prompt:
                raise RuntimeError("made-up failure")
            return "a description"

    rows = spark.createDataFrame([("d", "a", 0, "good", None, 0), ("d", "b", 1, "bad", None, 0)],
                                 "dataset string, label string, idx int, name string, description string, seen int")
    for _ in range(3):
        out = KN.describe_labels(rows, MadeUpClient, f"{fresh_dir}/store")
    assert sorted((r["label"], r["status"]) for r in out.collect()) == [("a", "ok"), ("b", "error")]
