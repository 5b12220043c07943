"""Split, sampling and ranking properties: exact sizes, disjoint and complete
memberships, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecgframe.operators import ranking as R
from ecgframe.operators import splits as S
from ecgframe.plans import datasets, splits


def records(spark, n_patients=60, repeats=(3, 2, 5, 1, 4)):
    rows, ecg = [], 0
    for p in range(n_patients):
        for _ in range(repeats[p % len(repeats)]):
            rows.append((ecg * 7 + 3, p * 11 + 5, 1 + ecg % 10))
            ecg += 1
    return spark.createDataFrame(rows, "ecg_id long, patient_id long, strat_fold int")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hash_rank_is_a_permutation_whatever_the_partitioning(spark):
    df = records(spark)
    a = as_dict(R.hash_rank(df.repartition(1), 5, ["ecg_id"]), "ecg_id", "_rank")
    b = as_dict(R.hash_rank(df.repartition(7, "patient_id"), 5, ["ecg_id"], bucket_bits=3),
                "ecg_id", "_rank")
    assert a == b
    assert sorted(a.values()) == list(range(df.count()))


def test_split_repeats_to_test(spark):
    df = records(spark)
    n = df.count()
    out = S.split_repeats_to_test(df, 0.2, 73)
    split = as_dict(out, "ecg_id", "split")
    flagged = S.flag_repeat_patients(df)
    repeat_ids = {r["ecg_id"] for r in flagged.filter("repeat").collect()}
    test = {k for k, v in split.items() if v == "test"}
    assert repeat_ids <= test
    assert len(test) == max(len(repeat_ids), int(0.2 * n))
    again = as_dict(S.split_repeats_to_test(df.repartition(5), 0.2, 73), "ecg_id", "split")
    assert again == split


def test_split_repeats_tops_up_from_single_records(spark):
    rows = [(i, i, 1) for i in range(50)] + [(100, 7, 1)]
    df = spark.createDataFrame(rows, "ecg_id long, patient_id long, strat_fold int")
    split = as_dict(S.split_repeats_to_test(df, 0.2, 73), "ecg_id", "split")
    test = {k for k, v in split.items() if v == "test"}
    assert {7, 100} <= test and len(test) == int(0.2 * 51)


@pytest.mark.parametrize("seed", [1, 42])
def test_patient_split_sizes_and_disjointness(spark, seed):
    df = records(spark, n_patients=137)
    out = S.split_by_patient(df, seed, 0.9, 0.95, "patient_id")
    per_patient = out.groupBy("patient_id").agg(F.countDistinct("split").alias("k"))
    assert per_patient.filter("k > 1").count() == 0
    n = 137
    counts = as_dict(out.select("patient_id", "split").distinct().groupBy("split").count(),
                     "split", "count")
    assert counts == {"train": int(0.9 * n), "val": int(0.95 * n) - int(0.9 * n),
                      "test": n - int(0.95 * n)}
    again = S.split_by_patient(df.repartition(9), seed, 0.9, 0.95, "patient_id")
    assert as_dict(again, "ecg_id", "split") == as_dict(out, "ecg_id", "split")


def test_downsample_exact_and_seeded(spark):
    df = records(spark).select("ecg_id")
    n = df.count()
    for rate in (0.1, 0.37, 1.0):
        picked = S.downsample(df, rate, 3)
        ids = [r["ecg_id"] for r in picked.collect()]
        assert len(ids) == len(set(ids)) == int(n * rate)
    a = {r[0] for r in S.downsample(df, 0.3, 3).collect()}
    b = {r[0] for r in S.downsample(df.repartition(4), 0.3, 3).collect()}
    c = {r[0] for r in S.downsample(df, 0.3, 4).collect()}
    assert a == b and a != c
    with pytest.raises(ValueError):
        S.downsample(df, 0.0, 1)


@pytest.mark.parametrize("batch_size,shards", [(4, 2), (5, 3), (1000, 1)])
def test_assign_batches(spark, batch_size, shards):
    df = records(spark).select("ecg_id")
    n = df.count()
    out = S.assign_batches(df, 2, batch_size, shards, seed=9).collect()
    for shard in range(shards):
        size = len(range(shard, n, shards))
        kept = [r for r in out if r["shard"] == shard]
        assert len(kept) == (size // batch_size) * batch_size
        per_batch = {}
        for r in kept:
            per_batch[r["batch"]] = per_batch.get(r["batch"], 0) + 1
        assert all(v == batch_size for v in per_batch.values())
    assert len({r["ecg_id"] for r in out}) == len(out)
    epoch3 = {r["ecg_id"]: (r["shard"], r["batch"]) for r in
              S.assign_batches(df, 3, batch_size, shards, seed=9).collect()}
    epoch2 = {r["ecg_id"]: (r["shard"], r["batch"]) for r in out}
    assert shards == 1 and batch_size > n or epoch3 != epoch2


@pytest.mark.parametrize("n", [1, 2, 9, 10, 11, 19, 100, 101, 21388])
def test_eight_one_one_sizes(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "ecg_id long")
    counts = as_dict(datasets.eight_one_one(df, ["ecg_id"]).groupBy("split").count(),
                     "split", "count")
    test = math.ceil(n / 10)
    val = math.ceil((n - test) / 9)
    assert counts.get("test", 0) == test
    assert counts.get("val", 0) == val
    assert counts.get("train", 0) == n - test - val


def test_split_jobs_on_tables(spark, odd_dir, fresh_dir):
    studies = splits.split_studies_by_patient(spark, odd_dir, out_dir=fresh_dir)
    assert studies.groupBy("study_id").count().filter("count > 1").count() == 0
    manifest = spark.read.parquet(f"{fresh_dir}/patient_splits")
    assert manifest.count() == studies.select("subject_id").distinct().count()
    records_ = spark.read.parquet(f"{odd_dir}/ptbxl_records.parquet")
    n_train = records_.filter("strat_fold <= 8").count()
    assert splits.downsample_split(spark, odd_dir, 0.25, 1).count() == int(n_train * 0.25)


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_running_totals_both_paths_agree(spark, limit):
    rows = [(f"k{i % 7}", i * 13 % 101, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, s long, v long").dropDuplicates(["g", "s"])
    out = R.running_totals(df, ["g", "s"], ["v"], max_single_task=limit, partitions=5)
    got = {(r["g"], r["s"]): r["_before_v"] for r in out.collect()}
    ordered = sorted((r["g"], r["s"], r["v"]) for r in df.collect())
    total, expected = 0, {}
    for g, s, v in ordered:
        expected[(g, s)] = total
        total += v
    assert got == expected


def test_twenty_five_patients_split_22_1_2(spark):
    df = spark.createDataFrame([(i, i) for i in range(25)], "ecg_id long, patient_id long")
    out = S.patient_split_manifest(df, 42, 0.9, 0.95, "patient_id")
    counts = as_dict(out.groupBy("split").count(), "split", "count")
    assert counts == {"train": 22, "val": 1, "test": 2}


@pytest.mark.parametrize("mark_unused", [False, True])
def test_tail_holdout_with_earlier_pool_studies(spark, mark_unused):
    rows = [(i, i * 10 if i % 3 else i * 10 + 1) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "study_id long, file_name long")
    got = as_dict(S.tail_holdout(df, 3, 2, mark_unused), "study_id", "split")
    pool = sorted(i for i, f in rows if f % 10 == 0)
    expected = {i: "train" for i, f in rows if f % 10}
    for pos, study in enumerate(reversed(pool)):
        expected[study] = ("test" if pos < 3 else "val" if pos < 5
                           else "unused" if mark_unused else "train")
    assert got == expected


def test_last_k_positions_both_paths(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k long")
    small = as_dict(R.last_k_positions(df, "k", 10, "pos"), "k", "pos")
    large = as_dict(R.last_k_positions(df, "k", 10, "pos", max_single_task=0), "k", "pos")
    assert small == large == {100 - j: j for j in range(10)}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000, 4099])
def test_epoch_orders_are_full_permutations(spark, n):
    orders = spark.range(n).select("id", *[S.permuted(F.col("id"), n, seed).alias(f"o{seed}") for seed in range(3)])
    rows = orders.orderBy("id").collect()
    for k in (1, 2, 3):
        assert sorted(r[k] for r in rows) == list(range(n))
    if n >= 1000:
        for a, b in ((0, 1), (0, 2), (1, 2)):  # unrelated orders
            assert sum(r[a] == r[b] for r in rows) < 12
            assert abs(np.corrcoef([r[a] for r in rows], [r[b] for r in rows])[0, 1]) < 0.12
            assert abs(np.corrcoef([r[a] for r in rows[1:]], [r[b] for r in rows[:-1]])[0, 1]) < 0.12


def test_further_epochs_are_projections_of_the_index(spark, fresh_dir):
    records = spark.range(100, 203).withColumnRenamed("id", "ecg_id")
    indexed = S.index_records(records, f"{fresh_dir}/index")
    out = S.epoch_batches(indexed, 103, range(2), 8, 3, seed=5)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    rows = out.collect()
    for epoch in range(2):
        own = [r for r in rows if r["epoch"] == epoch]
        assert len({r["ecg_id"] for r in own}) == len(own) == 8 * sum(size // 8 for size in (35, 34, 34))
        assert set(Counter((r["shard"], r["batch"]) for r in own).values()) == {8}
    first, second = ({(r["ecg_id"], r["shard"], r["batch"]) for r in rows if r["epoch"] == e} for e in range(2))
    assert len(first & second) < 30
    whole = S.epoch_batches(indexed, 103, [0], 8, 3, seed=5, drop_last=False)
    assert sorted(r["ecg_id"] for r in whole.collect()) == list(range(100, 203))


def test_complement_keeps_rows_without_a_key_and_repeats(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "k int, v string")
    subset = spark.createDataFrame([(2,), (2,), (None,), (9,)], "k int")
    assert sorted(r["v"] for r in S.complement(rows, subset, "k").collect()) == ["a", "b", "d", "e"]
    assert S.complement(rows, subset.limit(0), "k").count() == 5


def test_wide_rows_are_not_broadcast(spark):
    from ecgframe.operators.lookup import small_side
    rows = spark.range(50).selectExpr("id", "repeat('x', 1000) AS text")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(small_side(rows)) and hinted(small_side(rows, 50, 60_000))
    assert not hinted(small_side(rows, 49)) and not hinted(small_side(rows, 50, 40_000))
    assert hinted(small_side(rows.limit(0)))
