"""Waveform operators on small signals built here, checked against NumPy
versions of each rule written straight from its definition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ecgframe.operators import signals as G
from ecgframe.plans import signals as plans

WAVE_SCHEMA = ("ecg_id long, fs int, units string, lead_names array<string>, "
               "signal array<array<float>>")
LEADS = ["I", "II", "III", "aVR", "aVL", "aVF"]
NAN, INF = float("nan"), float("inf")


def waves(spark, rows):
    return spark.createDataFrame(
        [(i, fs, "mV", names, sig) for i, fs, names, sig in rows], WAVE_SCHEMA)


def test_pool_tokens_example_and_bruteforce(spark):
    rng = np.random.default_rng(0)
    lead = rng.normal(size=37).astype(np.float32).tolist()
    df = waves(spark, [(1, 100, ["I", "II"], [[1.0, 2.0, 3.0, 4.0, 5.0], lead]),
                       (2, 100, ["I"], [[NAN, 1.0, INF]]),
                       (3, 100, ["I"], None)])
    out = {r["ecg_id"]: r["pooled"] for r in G.pool_tokens(df, 2).collect()}
    assert set(out) == {1, 2}
    assert out[1][0] == [2.0, 4.0]
    x = np.asarray(lead, dtype=np.float64)
    expected = [x[math.floor(i * 37 / 2):math.ceil((i + 1) * 37 / 2)].mean() for i in range(2)]
    assert np.allclose(out[1][1], expected)
    assert np.allclose(out[2][0], [0.5, 0.5])  # non-finite samples count as 0
    short = G.adaptive_average(np.arange(3, dtype=float), 5)
    assert np.allclose(short, [0.0, 0.5, 1.0, 1.5, 2.0])


def test_zscore_per_lead_and_instant(spark):
    df = waves(spark, [(1, 100, ["I", "II"], [[1.0, 2.0, 3.0], [5.0, 5.0, 5.0]]),
                       (2, 100, ["I", "II"], [[1.0, NAN, 3.0], [3.0, 1.0, 5.0]])])
    lead = {r["ecg_id"]: r["signal"] for r in G.zscore_signals(df, "lead").collect()}
    assert np.allclose(lead[1][0], [-1.224745, 0.0, 1.224745], atol=1e-5)
    assert np.allclose(lead[1][1], [0.0, 0.0, 0.0])
    x = np.array([1.0, 0.0, 3.0])
    assert np.allclose(lead[2][0], (x - x.mean()) / (x.std() + 1e-8), atol=1e-6)
    inst = {r["ecg_id"]: r["signal"] for r in G.zscore_signals(df, "instant").collect()}
    m = np.array([[1.0, 0.0, 3.0], [3.0, 1.0, 5.0]])
    z = (m - m.mean(axis=0)) / (m.std(axis=0) + 1e-8)
    assert np.allclose(inst[2], z, atol=1e-6)


def fourier_resample_by_definition(x: np.ndarray, m: int) -> np.ndarray:
    """Full complex-spectrum Fourier resampling: keep the m lowest
    frequencies; for even m the Nyquist bin takes both input bins at +-m/2."""
    n = x.size
    spec = np.fft.fft(x)
    out = np.zeros(m, dtype=complex)
    half = (m + 1) // 2
    out[:half] = spec[:half]
    out[m - half + 1:] = spec[n - half + 1:] if half > 1 else out[m - half + 1:]
    if m % 2 == 0:
        out[m // 2] = spec[m // 2] + spec[n - m // 2]
    return np.fft.ifft(out).real * (m / n)


@pytest.mark.parametrize("n,factor", [(1000, 5), (5000, 5), (999, 5), (37, 4), (10, 5)])
def test_resample_matches_definition(n, factor):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    m = n // factor
    assert np.allclose(G.fourier_resample(x, m), fourier_resample_by_definition(x, m), atol=1e-9)


def test_resample_signals_job(spark):
    x = np.sin(np.linspace(0, 20, 1000)).astype(np.float32)
    df = waves(spark, [(1, 500, ["I"], [x.tolist()]), (2, 500, ["I"], None)])
    rows = G.resample_signals(df, 5).collect()
    assert len(rows) == 1 and rows[0]["fs_out"] == 100.0
    assert len(rows[0]["signal"][0]) == 200
    ref = fourier_resample_by_definition(x.astype(np.float64), 200)
    assert np.allclose(rows[0]["signal"][0], ref, atol=1e-4)


def test_quantize_truncates_toward_zero(spark):
    df = waves(spark, [(1, 100, ["I"], [[0.0019, -0.0019, NAN, INF, -INF, 0.003, -0.25]])])
    counts = G.quantize_signals(df).first()["counts"]
    assert counts == [[1, -1, 0, 0, 0, 3, -250]]


def test_swap_leads_and_involution(spark, small_dir, odd_dir):
    df = waves(spark, [(1, 100, LEADS, [[float(i)] for i in range(6)]),
                       (2, 100, ["I", "AVL", "aVF"], [[1.0], [2.0], [3.0]]),
                       (3, 100, LEADS, None)])
    out = {r["ecg_id"]: r for r in G.swap_leads(df).collect()}
    assert out[1]["lead_names"] == ["I", "II", "III", "aVR", "aVF", "aVL"]
    assert out[1]["signal"][4] == [5.0] and out[1]["swapped"]
    assert not out[2]["swapped"] and out[2]["signal"] == [[1.0], [2.0], [3.0]]
    assert out[3]["signal"] is None
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/waveforms.parquet")
        twice = G.swap_leads(G.swap_leads(table).drop("swapped").join(
            table.select("ecg_id", "fs", "units"), "ecg_id"))
        a = {r["ecg_id"]: (r["lead_names"], r["signal"]) for r in twice.collect()}
        b = {r["ecg_id"]: (r["lead_names"], r["signal"]) for r in table.collect()}
        assert repr(a) == repr(b)


def test_flat_leads_rules(spark):
    df = waves(spark, [(1, 100, ["I", "II", "III"], [[0.0, -0.0], [0.0, NAN], []]),
                       (2, 100, ["I"], [[0.0]]),
                       (3, 100, ["I"], None)])
    rows = sorted((r["ecg_id"], r["lead_index"], r["lead_name"], r["all_flat"])
                  for r in G.flat_leads(df).collect())
    assert rows == [(1, 0, "I", False), (2, 0, "I", True)]


def test_quarantine_first_match_wins(spark):
    df = waves(spark, [(1, 100, ["I", "II"], [[1.0, 2.0], [1.0]]),
                       (2, 100, ["I", "II"], [[1.0, NAN], [1.0, 2.0]]),
                       (3, 100, ["I", "II"], [[1.0, 2.0], [3.0, 4.0]]),
                       (4, 100, ["I", "II"], None),
                       (5, 100, ["I", "II", "III"], [[1.0], [2.0]])])
    got = {r["ecg_id"]: (r["status"], r["n_leads"], r["n_samples"])
           for r in G.quarantine(df).collect()}
    assert got == {1: ("ragged", 2, 2), 2: ("nonfinite", 2, 2), 3: ("ok", 2, 2),
                   4: ("unreadable", None, None), 5: ("ragged", 2, 1)}


def test_sanitize_counts_replacements(spark):
    df = waves(spark, [(1, 100, ["I", "II"], [[NAN, 1.0], [INF, -INF]])])
    row = G.sanitize_signals(df).first()
    assert row["signal"] == [[0.0, 1.0], [0.0, 0.0]] and row["n_replaced"] == 3


def test_standardizer_fit_and_apply(spark, small_dir, fresh_dir):
    stats = plans.fit_standardizer(spark, small_dir, out_dir=fresh_dir).first()
    records = spark.read.parquet(f"{small_dir}/ptbxl_records.parquet")
    table = spark.read.parquet(f"{small_dir}/waveforms.parquet")
    train = table.join(records.filter("strat_fold <= 8").select("ecg_id"), "ecg_id")
    samples = np.concatenate([np.nan_to_num(np.asarray(lead, dtype=np.float64), nan=0.0,
                                            posinf=0.0, neginf=0.0)
                              for r in train.collect() if r["signal"] is not None
                              for lead in r["signal"]] or [np.zeros(0)])
    assert stats["n"] == samples.size
    if samples.size:
        assert math.isclose(stats["mean"], samples.mean(), rel_tol=1e-9, abs_tol=1e-12)
        std = samples.std() or 1.0
        assert math.isclose(stats["std"], std, rel_tol=1e-9)
    stats_df = spark.createDataFrame([(3, 1.0, 2.0)], "n long, mean double, std double")
    df = waves(spark, [(1, 100, ["I"], [[1.0, 3.0, NAN]])])
    assert G.standardize_signals(df, stats_df).first()["signal"] == [[0.0, 1.0, -0.5]]


def test_select_lead_bounds(spark):
    df = waves(spark, [(1, 100, ["I", "II"], [[1.0], [NAN, 2.0]]),
                       (2, 100, ["I"], [[1.0]])])
    rows = G.select_lead(df, 1).collect()
    assert [(r["ecg_id"], r["lead_name"], r["lead"]) for r in rows] == [(1, "II", [0.0, 2.0])]


def test_columns_pruned_at_scan(spark, small_dir):
    plan = plans.flat_leads(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ecg_id:bigint,lead_names:array<string>," in plan
    assert "units" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_swap_keeps_signal_with_fewer_leads_than_names(spark):
    df = waves(spark, [(1, 100, LEADS, [[1.0], [2.0], [3.0], [4.0], [5.0]])])
    row = G.swap_leads(df).first()
    assert row["signal"] == [[1.0], [2.0], [3.0], [4.0], [5.0]]
    assert row["lead_names"] == ["I", "II", "III", "aVR", "aVF", "aVL"]


def test_pool_tokens_empty_lead_has_null_bins(spark):
    df = waves(spark, [(1, 100, ["I", "II"], [[], [1.0, 3.0]])])
    assert G.pool_tokens(df, 2).first()["pooled"] == [[None, None], [1.0, 3.0]]


def _clean(lead) -> np.ndarray:
    return np.nan_to_num(np.asarray(lead, dtype=np.float64), nan=0.0, posinf=0.0, neginf=0.0)


def test_signal_jobs_over_the_table(spark, odd_dir, fresh_dir):
    table = {r["ecg_id"]: r["signal"] for r in spark.read.parquet(
        f"{odd_dir}/waveforms.parquet").collect() if r["signal"] is not None}
    z = {r["ecg_id"]: r["signal"] for r in plans.zscore_signals(spark, odd_dir).collect()}
    rs = {r["ecg_id"]: r["signal"] for r in plans.resample_signals(spark, odd_dir).collect()}
    st = {r["ecg_id"]: r["signal"] for r in plans.standardize_signals(spark, odd_dir)
          .collect()}
    stats = plans.fit_standardizer(spark, odd_dir, out_dir=fresh_dir).first()
    assert set(z) == set(rs) == set(st) == set(table)
    for key, signal in table.items():
        for i, lead in enumerate(signal):
            x = _clean(lead)
            if x.size:
                assert np.allclose(z[key][i], (x - x.mean()) / (x.std() + 1e-8), atol=1e-4)
                m = x.size // 5
                assert np.allclose(rs[key][i], fourier_resample_by_definition(x, m),
                                   atol=1e-4) if m else rs[key][i] == []
            assert np.allclose(st[key][i], (x - stats["mean"]) / stats["std"], atol=1e-4)
