"""Scoring operators against brute force, and both sides of every size-checked
choice (inline dictionary or vocabulary versus join) giving equal results."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecgframe.operators import labels as L
from ecgframe.operators import lookup as LK
from ecgframe.operators import ranking as R
from ecgframe.operators import scoring as SC


def brute_auc(pairs):
    pos = [s for s, t in pairs if t == 1]
    neg = [s for s, t in pairs if t == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_roc_auc_with_ties(spark, limit):
    rng = np.random.default_rng(3)
    rows = []
    for label in ("A", "B", "C", "D"):
        for _ in range(40):
            truth = int(rng.random() < 0.4)
            score = float(np.round(rng.random() + 0.3 * truth, 1))  # rounded: many ties
            rows.append((label, score, truth if label != "D" else 1))
    df = spark.createDataFrame(rows, "label string, score double, truth int")
    got = {r["label"]: r for r in SC.roc_auc(df, max_single_task=limit).collect()}
    aucs = []
    for label in ("A", "B", "C", "D"):
        expected = brute_auc([(s, t) for lab, s, t in rows if lab == label])
        if expected is None:
            assert got[label]["auc"] is None
        else:
            assert abs(got[label]["auc"] - expected) < 1e-12
            aucs.append(expected)
    assert all(abs(r["macro_auc"] - np.mean(aucs)) < 1e-12 for r in got.values())


def test_global_embedding_matches_numpy(spark):
    rng = np.random.default_rng(5)
    pooled = rng.normal(size=(3, 4, 6))
    weights = rng.normal(size=(2, 4))
    bias = [0.5, -1.0]
    df = spark.createDataFrame([(i, pooled[i].tolist()) for i in range(3)],
                               "ecg_id long, pooled array<array<double>>")
    got = {r["ecg_id"]: r["embedding"] for r in
           SC.global_embedding(df, weights.tolist(), bias).collect()}
    for i in range(3):
        assert np.allclose(got[i], weights @ pooled[i].mean(axis=1) + bias)


def test_score_signals_runs_caller_model_per_rate(spark):
    rows = [(1, 100, "mV", ["I", "II"], [[1.0, 2.0], [3.0, float("nan")]]),
            (2, 500, "mV", ["I", "II"], [[1.0, 1.0, 1.0], [2.0, 2.0, 2.0]]),
            (3, 100, "mV", ["I", "II"], None)]
    df = spark.createDataFrame(rows, "ecg_id long, fs int, units string, "
                                     "lead_names array<string>, signal array<array<float>>")

    def make_model():
        def model(batch, fs):
            return np.stack([batch.sum(axis=(1, 2)), np.full(len(batch), fs)], axis=1)
        return model
    got = {r["ecg_id"]: r["scores"] for r in SC.score_signals(df, make_model, 2).collect()}
    assert got == {1: [6.0, 100.0], 2: [9.0, 500.0]}


def test_tokenize_texts_lowercases_and_caps(spark):
    df = spark.createDataFrame([(1, "Sinus RHYTHM " * 200), (2, None)], "k long, t string")

    def make():
        return lambda text: [len(w) for w in text.split()]
    got = {r["k"]: (r["tokens"], r["n_tokens"]) for r in
           SC.tokenize_texts(df, "t", make, 256).collect()}
    assert got[1][1] == 256 and got[1][0][:2] == [5, 6]
    assert got[2] == ([], 0)


def test_keep_listed_both_paths(spark):
    rows = [(1, ["a", "b", "a", "c"]), (2, ["c"]), (3, []), (4, ["b", "x", "b"])]
    df = spark.createDataFrame(rows, "id long, labels array<string>")
    allowed = spark.createDataFrame([("a",), ("b",)], "label string")
    inline = {r["id"]: r["kept"] for r in L.keep_listed(df, "labels", allowed, "kept")
              .collect()}
    joined = {r["id"]: r["kept"] for r in
              L.keep_listed(df, "labels", allowed, "kept", max_inline=0).collect()}
    assert inline == joined == {1: ["a", "b", "a"], 2: [], 3: [], 4: ["b", "b"]}


def test_map_each_both_paths(spark):
    rows = [(1, ["x", "y", "x"]), (2, []), (3, ["z"])]
    df = spark.createDataFrame(rows, "id long, codes array<string>")
    names = spark.createDataFrame([("x", "ex"), ("y", "why")], "key string, value string")
    inline = {r["id"]: r["n"] for r in LK.map_each(df, "codes", names, "n").collect()}
    joined = {r["id"]: r["n"] for r in LK.map_each(df, "codes", names, "n", max_inline=0)
              .collect()}
    assert inline == joined == {1: ["ex", "why", "ex"], 2: [], 3: ["z"]}


def test_rollup_both_paths(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/ptbxl_records.parquet").select("ecg_id",
                                                                            "scp_codes")
    statements = spark.read.parquet(f"{odd_dir}/scp_statements.parquet")
    inline = {r["ecg_id"]: tuple(r[1:]) for r in L.rollup_wide(records, statements).collect()}
    joined = {r["ecg_id"]: tuple(r[1:]) for r in
              L.rollup_wide(records, statements, max_inline=0).collect()}
    assert inline == joined


def test_exact_rank_large_path(spark, odd_dir):
    headers = spark.read.parquet(f"{odd_dir}/header_files.parquet").select("path")
    small = {r["path"]: r["_rank"] for r in R.exact_rank(headers, ["path"]).collect()}
    big = R.running_totals(headers.withColumn("_one", F.lit(1).cast("long")), ["path"],
                           ["_one"], max_single_task=0, partitions=6)
    assert {r["path"]: r["_before__one"] for r in big.collect()} == small
    assert sorted(small.values()) == list(range(len(small)))


def test_display_names_keep_a_corpus_of_markers_only(spark):
    knowledge = spark.createDataFrame(
        [("a", "delete", 0, "delete"), ("b", "X", 1, "Second"), ("b", "Y", 0, "First"),
         ("b", "delete_all", 2, "delete_all")], "dataset string, label string, idx int, name string")
    got = {r["dataset"]: (r["names"], r["n"]) for r in L.label_display_names(knowledge).collect()}
    assert got == {"a": ([], 0), "b": (["First", "Second"], 2)}


def test_scores_do_not_depend_on_the_batch(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 100, [rng.normal(size=50 + 10 * (i % 4)).tolist() for _ in range(2)]) for i in range(12)]
    df = spark.createDataFrame(rows, "ecg_id long, fs int, signal array<array<float>>")

    def make_model():
        return lambda batch, fs: np.stack([batch.mean((1, 2)), batch[:, 0, -1]], 1)

    alone = {i: np.array([np.mean(s), np.float32(s[0][-1])]) for i, _, s in rows}
    for parts in (1, 5):
        got = SC.score_signals(df.repartition(parts), make_model, 2).collect()
        assert len(got) == 12
        assert all(np.allclose(r["scores"], alone[r["ecg_id"]], atol=1e-5) for r in got)
