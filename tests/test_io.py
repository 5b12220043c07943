"""Sources and sinks: WFDB and array-shard round trips, and the restartable
signal cache stream, each in a fresh folder."""

from __future__ import annotations

import glob
import os

import numpy as np
from pyspark.sql import functions as F

from ecgframe.plans import exports
from ecgframe.sources import exports as X
from ecgframe.sources.tables import SCHEMAS
from ecgframe.streaming.signal_cache import read_cache, run_signal_cache, start_signal_cache



def test_wfdb_round_trip(spark, odd_dir, fresh_dir):
    manifest = exports.export_wfdb(spark, odd_dir, out_dir=fresh_dir).collect()
    waves = {r["ecg_id"]: r for r in spark.read.parquet(f"{odd_dir}/waveforms.parquet")
             .filter("signal is not null").collect()}
    assert {m["ecg_id"] for m in manifest} == set(waves)
    for m in manifest:
        header, phys = X.read_wfdb_record(f"{fresh_dir}/records/{m['folder']}", m["record"])
        src = waves[m["ecg_id"]]
        assert header["fs"] == src["fs"]
        assert header["gains"] == [1000.0] * len(src["signal"])
        assert header["lead_names"] == list(src["lead_names"])[:len(src["signal"])]
        for i, lead in enumerate(src["signal"]):
            x = np.asarray(lead, dtype=np.float32)
            counts = np.where(np.isfinite(x), (x * np.float32(1000)), 0).astype(np.int64)
            assert np.allclose(phys[i, :x.size] * 1000, counts, atol=1e-6)
            assert np.all(np.isnan(phys[i, x.size:]))
    padded = [m for m in manifest if m["status"] == "padded"]
    assert all(m["n_samples"] > 0 for m in padded)


def test_tensor_shards_round_trip(spark, odd_dir, fresh_dir):
    manifest = exports.export_tensor_shards(spark, odd_dir, rows_per_shard=4,
                                            out_dir=fresh_dir).collect()
    root = f"{fresh_dir}/shards"
    waves = {r["ecg_id"]: r["signal"] for r in spark.read.parquet(
        f"{odd_dir}/waveforms.parquet").filter("signal is not null").collect()}
    records = {r["ecg_id"] for r in spark.read.parquet(f"{odd_dir}/ptbxl_records.parquet")
               .collect()}
    assert {m["ecg_id"] for m in manifest} == set(waves) & records
    for m in manifest:
        ids = np.load(f"{root}/{m['folder']}/{m['file']}-ids.npy", allow_pickle=False)
        sig = np.load(f"{root}/{m['folder']}/{m['file']}-signals.npy", allow_pickle=False)
        assert ids[m["row"]] == m["ecg_id"]
        src = waves[m["ecg_id"]]
        for i, lead in enumerate(src):
            x = np.nan_to_num(np.asarray(lead, dtype=np.float32), nan=0.0, posinf=0.0,
                              neginf=0.0)
            assert np.array_equal(sig[m["row"], i, :x.size], x)
    assert len(glob.glob(f"{root}/*/*/fs=*/shard-*-targets.npy")) == len(
        {(m["folder"], m["file"]) for m in manifest})


def landing_files(spark, source_dir: str, landing: str, parts: int) -> list[str]:
    """Split a waveform table into ``parts`` files in a staging folder."""
    df = spark.read.parquet(source_dir).withColumn("_p", F.pmod(F.col("ecg_id"), F.lit(parts)))
    paths = []
    for p in range(parts):
        out = f"{landing}-stage/part{p}"
        df.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(out)
        paths.append(glob.glob(f"{out}/*.parquet")[0])
    return paths


def test_signal_cache_survives_restarts(spark, odd_dir, fresh_dir):
    landing = f"{fresh_dir}/landing"
    os.makedirs(landing)
    staged = landing_files(spark, f"{odd_dir}/waveforms.parquet", landing, 3)
    dirs = dict(cache_dir=f"{fresh_dir}/cache", unreadable_dir=f"{fresh_dir}/unreadable",
                checkpoint_dir=f"{fresh_dir}/ck")
    os.link(staged[0], f"{landing}/a.parquet")
    first = run_signal_cache(spark, landing, max_files_per_trigger=1, **dirs).count()
    # A run stopped right after it starts, then restarted twice with new files.
    os.link(staged[1], f"{landing}/b.parquet")
    queries = start_signal_cache(spark, landing, max_files_per_trigger=1,
                                 available_now=False, **dirs)
    for q in queries:
        q.stop()
    os.link(staged[2], f"{landing}/c.parquet")
    run_signal_cache(spark, landing, max_files_per_trigger=1, **dirs)
    cache = run_signal_cache(spark, landing, **dirs)
    source = spark.read.schema(SCHEMAS["waveforms"]).parquet(f"{odd_dir}/waveforms.parquet")
    expected = {r["ecg_id"]: (r["fs"], r["lead_names"], repr(r["signal"]))
                for r in source.filter("signal is not null").collect()}
    rows = cache.collect()
    assert 0 < first < len(rows)
    assert len(rows) == len(expected)
    assert {r["ecg_id"]: (r["fs"], r["lead_names"], repr(r["signal"])) for r in rows} == expected
    assert os.path.isdir(f"{fresh_dir}/cache/fs=100")
    unreadable = {r["ecg_id"] for r in spark.read.parquet(dirs["unreadable_dir"]).collect()}
    assert unreadable == {r["ecg_id"] for r in source.filter("signal is null").collect()}
    assert read_cache(spark, dirs["cache_dir"]).count() == len(expected)


def test_signal_cache_job_on_file_and_folder_tables(spark, odd_dir, fresh_dir):
    from ecgframe.plans import streams
    as_file = streams.signal_cache_stream(spark, odd_dir, out_dir=f"{fresh_dir}/a").count()
    folder = f"{fresh_dir}/tables"
    spark.read.parquet(f"{odd_dir}/waveforms.parquet").repartition(3).write.parquet(
        f"{folder}/waveforms.parquet")
    as_folder = streams.signal_cache_stream(spark, folder, out_dir=f"{fresh_dir}/b").count()
    readable = spark.read.parquet(f"{odd_dir}/waveforms.parquet").filter(
        "signal is not null").count()
    assert as_file == as_folder == readable


def test_batch_cache_appends_only_new_records(spark, odd_dir, fresh_dir):
    from ecgframe.streaming.signal_cache import append_new_signals
    waves = spark.read.schema(SCHEMAS["waveforms"]).parquet(f"{odd_dir}/waveforms.parquet")
    first = waves.filter(F.pmod("ecg_id", F.lit(2)) == 0)
    cache = f"{fresh_dir}/cache"
    n_first = append_new_signals(first, cache).count()
    total = append_new_signals(waves, cache)
    again = append_new_signals(waves, cache)
    readable = waves.filter("signal is not null").count()
    assert 0 < n_first < readable
    assert total.count() == again.count() == readable
    assert again.select("ecg_id").distinct().count() == readable


def test_signal_cache_of_unreadable_records_only(spark, odd_dir, fresh_dir):
    landing = f"{fresh_dir}/landing"
    spark.read.schema(SCHEMAS["waveforms"]).parquet(f"{odd_dir}/waveforms.parquet") \
        .filter("signal is null").coalesce(1).write.parquet(landing)
    cache = run_signal_cache(spark, landing, f"{fresh_dir}/cache", f"{fresh_dir}/unreadable",
                             f"{fresh_dir}/ck")
    assert cache.count() == 0
    assert spark.read.parquet(f"{fresh_dir}/unreadable").count() > 0
