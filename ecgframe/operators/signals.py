"""Waveform tables: quarantine, sanitising, lead work, normalisation, resampling.

Simple per-sample rules are native higher-order array functions. Kernels
that need per-lead statistics or FFTs run as Arrow-batched NumPy in
``pandas_udf``s: one pass per batch of rows, no per-sample Python.
Wide rows: only the columns a kernel needs are sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecgframe.functions import signal as sg
from ecgframe.operators.arrays import each_element
from ecgframe.operators.lookup import small_side
from ecgframe.session import cap_arrow_batches

SIGNAL_TYPE = T.ArrayType(T.ArrayType(T.FloatType()))
STATS_TYPE = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("mean", T.DoubleType()),
                           T.StructField("m2", T.DoubleType())])


def readable(waveforms: DataFrame) -> DataFrame:
    return waveforms.filter(F.col("signal").isNotNull())


def _to_python(waveforms: DataFrame) -> DataFrame:
    """Readable waveforms about to be shipped to Python workers."""
    cap_arrow_batches(waveforms.sparkSession)
    return readable(waveforms)


def signal_status() -> Column:
    """First match wins: unreadable (null signal), ragged (unequal lead lengths or
    lead count differs from lead_names), nonfinite (any NaN or infinite sample),
    else ok."""
    sig = F.col("signal")
    lengths = sg.lead_lengths(sig)
    ragged = ((F.size(F.array_distinct(lengths)) > 1)
              | (F.size(sig) != F.coalesce(F.size("lead_names"), F.lit(-1))))
    nonfinite = F.exists(sig, lambda lead: F.exists(lead, lambda x: ~sg.is_finite(x)))
    return (F.when(sig.isNull(), "unreadable").when(ragged, "ragged")
            .when(nonfinite, "nonfinite").otherwise("ok"))


def quarantine(waveforms: DataFrame) -> DataFrame:
    """(ecg_id, status, n_leads, n_samples) of every record."""
    sig = F.col("signal")
    lengths = sg.lead_lengths(sig)
    return waveforms.select(
        "ecg_id", signal_status().alias("status"),
        F.when(sig.isNotNull(), F.size(sig)).alias("n_leads"),
        F.when(sig.isNotNull(), F.coalesce(F.array_max(lengths), F.lit(0))).alias("n_samples"))


def split_quarantine(waveforms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable waveforms, rejected (ecg_id, status))."""
    rejected = waveforms.select("ecg_id", signal_status().alias("status")).filter("status <> 'ok'")
    return waveforms.filter(signal_status() == "ok"), rejected


def sanitize_signals(waveforms: DataFrame) -> DataFrame:
    """Non-finite samples -> 0, with the number replaced."""
    return readable(waveforms).select(
        "ecg_id", sg.sanitize("signal").alias("signal"),
        sg.count_nonfinite("signal").alias("n_replaced"))


def select_lead(waveforms: DataFrame, lead_index: int = 1) -> DataFrame:
    """One lead (0-based, default lead II), sanitised, with its name and rate."""
    rows = readable(waveforms).filter(F.size("signal") > lead_index)
    return rows.select("ecg_id", "fs",
                       F.try_element_at("lead_names", F.lit(lead_index + 1)).alias("lead_name"),
                       F.transform(F.col("signal")[lead_index], sg.finite_or_zero).alias("lead"))


def swap_leads(waveforms: DataFrame, a: str = "aVL", b: str = "aVF",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Exchange two named leads and their names where both are present.
    Columns named in ``carry`` are kept."""
    pa = F.array_position("lead_names", a) - 1
    pb = F.array_position("lead_names", b) - 1
    both = (pa >= 0) & (pb >= 0)
    sig = F.col("signal")
    # A record holding fewer leads than names keeps its samples as they are,
    # rather than gaining a missing lead.
    in_signal = (F.size(sig) > pa) & (F.size(sig) > pb)
    return waveforms.select(
        "ecg_id", *carry,
        F.when(both, sg.swap_positions("lead_names", pa, pb)).otherwise(F.col("lead_names"))
        .alias("lead_names"),
        F.when(both & sig.isNotNull() & in_signal, sg.swap_positions(sig, pa, pb))
        .otherwise(sig).alias("signal"),
        F.coalesce(both, F.lit(False)).alias("swapped"))


def quantize_signals(waveforms: DataFrame, gain: float = 1000.0) -> DataFrame:
    return readable(waveforms).select("ecg_id", sg.quantize("signal", gain).alias("counts"))


def flat_leads(waveforms: DataFrame) -> DataFrame:
    """(ecg_id, lead_index, lead_name, all_flat) for leads whose samples are all 0."""
    flags = F.transform("signal", lambda lead: (F.size(lead) > 0)
                        & F.forall(lead, lambda x: x == F.lit(0.0).cast("float")))
    rows = readable(waveforms).select("ecg_id", "lead_names", flags.alias("_flat"))
    rows = rows.withColumn("all_flat", F.forall("_flat", lambda f: f))
    return (each_element(rows, "_flat", "_is_flat", ("ecg_id", "lead_names", "all_flat"),
                         position="lead_index")
            .filter("_is_flat")
            .select("ecg_id", F.col("lead_index").cast("int"),
                    F.try_element_at("lead_names", F.col("lead_index") + 1).alias("lead_name"),
                    "all_flat"))


def adaptive_average(x: np.ndarray, bins: int) -> np.ndarray:
    """Bin i is the mean of x[floor(i*L/bins) : ceil((i+1)*L/bins)] (bins may
    overlap), from one cumulative sum."""
    n = x.size
    if n == 0:
        return np.zeros(0)
    i = np.arange(bins)
    start = (i * n) // bins
    stop = -((-(i + 1) * n) // bins)
    cs = np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])
    return (cs[stop] - cs[start]) / (stop - start)


def adaptive_maximum(x: np.ndarray, bins: int) -> np.ndarray:
    """The maximum of each bin of ``adaptive_average``."""
    i = np.arange(bins)
    edges = np.stack([(i * x.size) // bins, -((-(i + 1) * x.size) // bins)], 1).ravel()
    return np.maximum.reduceat(np.append(x, -np.inf), edges)[::2]


def _pool_udf(bins: int):
    @F.pandas_udf("array<array<double>>")
    def pool(signals: pd.Series) -> pd.Series:
        # An empty lead has no mean: its bins are null.
        return pd.Series([[adaptive_average(x, bins) if x.size else [None] * bins
                           for x in _as_matrix(s)] for s in signals])
    return pool


def pool_tokens(waveforms: DataFrame, bins: int = 100) -> DataFrame:
    """Adaptive average pooling of each (sanitised) lead to ``bins`` values,
    in one vectorised pass per Arrow batch."""
    return _to_python(waveforms).select("ecg_id", _pool_udf(bins)("signal").alias("pooled"))


def pool_max_mean(waveforms: DataFrame, bins: int = 1) -> DataFrame:
    """Adaptive maximum and average pooling, end to end: the maxima of all leads
    in ``bins`` bins each, then their means. An empty lead gives nulls."""
    @F.pandas_udf("array<array<double>>")
    def pool(signals: pd.Series) -> pd.Series:
        return pd.Series([[kind(x, bins) if x.size else [None] * bins
                           for kind in (adaptive_maximum, adaptive_average) for x in leads]
                          for leads in map(_as_matrix, signals)])
    return _to_python(waveforms).select("ecg_id", pool("signal").alias("pooled"))


# ---------------------------------------------------------------- NumPy kernels

def _as_matrix(leads) -> list[np.ndarray]:
    return [np.nan_to_num(np.asarray(x, dtype=np.float64), nan=0.0, posinf=0.0, neginf=0.0)
            for x in leads]


def _zscore_leads(leads: list[np.ndarray], axis: str) -> list[np.ndarray]:
    if axis == "lead":
        return [((x - x.mean()) / (x.std() + 1e-8)) if x.size else x for x in leads]
    if axis == "instant":
        width = max((x.size for x in leads), default=0)
        grid = np.full((len(leads), width), np.nan)
        for i, x in enumerate(leads):
            grid[i, :x.size] = x
        mean = np.nanmean(grid, axis=0) if width else np.zeros(0)
        std = np.nanstd(grid, axis=0) if width else np.zeros(0)
        z = (grid - mean) / (std + 1e-8)
        return [z[i, :x.size] for i, x in enumerate(leads)]
    raise ValueError(f"unknown axis {axis!r}")


def _zscore_udf(axis: str):
    @F.pandas_udf(SIGNAL_TYPE)
    def zscore(signals: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else
                          [z.astype(np.float32) for z in _zscore_leads(_as_matrix(s), axis)]
                          for s in signals])
    return zscore


def zscore_signals(waveforms: DataFrame, axis: str = "lead",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """(x - mean) / (population std + 1e-8) per lead, or per sample index
    across leads (``axis='instant'``); non-finite samples count as 0.
    Columns named in ``carry`` are kept."""
    return _to_python(waveforms).select("ecg_id", *carry, _zscore_udf(axis)("signal").alias("signal"))


def fourier_resample(x: np.ndarray, m: int) -> np.ndarray:
    """Length-m Fourier resampling of a real sequence (FFT truncation)."""
    n = x.size
    if m <= 0 or n == 0:
        return np.zeros(0)
    if m == n:
        return x.copy()
    spec = np.fft.rfft(x)
    keep = m // 2 + 1
    out = np.zeros(keep, dtype=complex)
    k = min(keep, spec.size)
    out[:k] = spec[:k]
    if m % 2 == 0 and m < n:
        out[m // 2] *= 2.0  # fold the -m/2 bin onto +m/2 (real input)
    return np.fft.irfft(out, m) * (m / n)


def _resample_udf(factor: int):
    @F.pandas_udf(SIGNAL_TYPE)
    def resample(signals: pd.Series) -> pd.Series:
        return pd.Series([[fourier_resample(x, x.size // factor).astype(np.float32)
                           for x in _as_matrix(s)] for s in signals])
    return resample


def resample_signals(waveforms: DataFrame, factor: int = 5) -> DataFrame:
    """Fourier-resample every lead to floor(n / factor) samples."""
    return _to_python(waveforms).select(
        "ecg_id", (F.col("fs") / F.lit(float(factor))).alias("fs_out"),
        _resample_udf(factor)("signal").alias("signal"))


def _signal_stats_rows(signals: pd.Series) -> pd.DataFrame:
    n, mean, m2 = [], [], []
    for s in signals:
        flat = np.concatenate(_as_matrix(s)) if s is not None and len(s) else np.zeros(0)
        n.append(flat.size)
        mu = flat.mean() if flat.size else 0.0
        mean.append(mu)
        m2.append(float(((flat - mu) ** 2).sum()))
    return pd.DataFrame({"n": n, "mean": mean, "m2": m2})


def fit_standardizer(waveforms: DataFrame, records: DataFrame,
                     train_folds: Column | None = None) -> DataFrame:
    """One mean and one population std over all samples of the training
    waveforms (strat_fold <= 8 by default); std 0 is reported as 1.

    Each row contributes (n, mean, M2) from one NumPy pass; rows merge with
    the parallel-variance formula, so the samples are never exploded. Only these
    narrow rows are joined to the folds; signals don't move.
    """
    train = records.filter(train_folds if train_folds is not None
                           else F.col("strat_fold") <= 8).select("ecg_id").distinct()
    signal_stats = F.pandas_udf(_signal_stats_rows, STATS_TYPE)
    rows = _to_python(waveforms).select("ecg_id", signal_stats("signal").alias("s"))
    # An inner join: Spark would push a semi join below the statistics.
    stats = rows.join(train, "ecg_id").select("s.*")
    agg = stats.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("mean")).alias("_s1"),
                    F.sum("m2").alias("_m2"),
                    F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("_s2"))
    mean = F.try_divide(F.col("_s1"), F.col("n"))
    var = F.try_divide(F.col("_m2") + F.col("_s2") - F.col("n") * mean * mean, F.col("n"))
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      mean.alias("mean"),
                      F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std).alias("std"))


def standardize_signals(waveforms: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - mean) / std with the fitted one-row statistics; non-finite -> 0 first."""
    mean, std = F.col("_mean"), F.col("_std")
    out = F.transform("signal", lambda lead: F.transform(
        lead, lambda x: ((F.when(sg.is_finite(x), x.cast("double")).otherwise(0.0) - mean)
                         / std).cast("float")))
    # The fitted statistics are one row: attached by scalar subqueries, never joined.
    staged = (readable(waveforms).select("ecg_id", "signal")
              .withColumn("_mean", stats.select("mean").scalar())
              .withColumn("_std", stats.select("std").scalar()))
    return staged.select("ecg_id", out.alias("signal"))


def _as_grid(signal) -> np.ndarray:
    """One (leads, samples) array; shorter leads end in zeros."""
    leads = _as_matrix(signal)
    grid = np.zeros((len(leads), max((x.size for x in leads), default=0)), dtype=np.float32)
    for i, x in enumerate(leads):
        grid[i, :x.size] = x
    return grid


def map_signals(waveforms: DataFrame, fn: Callable[[np.ndarray, int], np.ndarray],
                out_type: T.DataType = SIGNAL_TYPE) -> DataFrame:
    """Apply a caller's transform ``fn(matrix (leads, samples), fs) -> array``
    to every readable waveform in Arrow batches."""
    @F.pandas_udf(out_type)
    def apply(signals: pd.Series, fs: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(fn(_as_grid(s), int(rate))).tolist()
                          for s, rate in zip(signals, fs)])
    return _to_python(waveforms).select("ecg_id", "fs", apply("signal", "fs").alias("signal"))


def map_signals_by_split(waveforms: DataFrame, records: DataFrame,
                         train_fn: Callable[[np.ndarray, int], np.ndarray],
                         eval_fn: Callable[[np.ndarray, int], np.ndarray],
                         out_type: T.DataType = SIGNAL_TYPE) -> DataFrame:
    """Like ``map_signals``, with one transform for the training folds (strat_fold up
    to 8) and another for all other waveforms, those without a record included. All
    waveforms are transformed in one pass; ``split`` tells 'train' from 'eval'."""
    @F.pandas_udf(out_type)
    def apply(signals: pd.Series, fs: pd.Series, split: pd.Series) -> pd.Series:
        return pd.Series([np.asarray((train_fn if name == "train" else eval_fn)(_as_grid(s), int(rate))).tolist()
                          for s, rate, name in zip(signals, fs, split)])
    train = records.filter("strat_fold <= 8").select("ecg_id", F.lit("train").alias("split")).distinct()
    rows = _to_python(waveforms).select("ecg_id", "fs", "signal").join(small_side(train), "ecg_id", "left")
    split = F.coalesce("split", F.lit("eval"))
    return rows.select("ecg_id", "fs", apply("signal", "fs", split).alias("signal"), split.alias("split"))


def zero_signals(waveforms: DataFrame) -> DataFrame:
    """Records whose samples sum to 0 (placeholder audit)."""
    return readable(waveforms).filter(sg.sum_samples("signal") == 0).select("ecg_id")
