"""Waveform jobs: quality checks, sample clean-up, lead work, normalisation,
resampling, beats and wave features, over a data folder.

Signals are the widest column by far. Every job selects the few columns it
needs before anything else, so the Parquet scan reads only those, and joins
with record metadata move keys, not signals, wherever they can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.operators import beats as B
from ecgframe.operators import signals as G
from ecgframe.plans.datasets import written
from ecgframe.plans.splits import TRAIN_FOLDS_MAX
from ecgframe.session import output_dir
from ecgframe.sources.tables import Tables
from ecgframe.sources.wfdb import check_records, decode_record_files


def _waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).waveforms


def quarantine_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Status of every waveform; the rejected ones are written with their reason
    so that training inputs can be filtered against the list. Signals are read once,
    for the status table that both are taken from."""
    target = out_dir or output_dir(spark, "quarantine_signals")
    status = written(G.quarantine(_waveforms(spark, data_dir)), f"{target}/status")
    (status.filter(F.col("status") != "ok").select("ecg_id", F.col("status").alias("reason"))
     .write.mode("errorifexists").parquet(f"{target}/rejected"))
    return status


QUARANTINE_SIGNALS_SQL = """
SELECT ecg_id,
  CASE WHEN signal IS NULL THEN 'unreadable'
       WHEN len(list_distinct(list_transform(signal, lambda l: len(l)))) > 1
            OR len(signal) <> len(lead_names) THEN 'ragged'
       WHEN list_bool_or(list_transform(signal, lambda l: list_bool_or(
            list_transform(l, lambda x: NOT isfinite(x))))) THEN 'nonfinite'
       ELSE 'ok' END AS status,
  CAST(len(signal) AS INTEGER) AS n_leads,
  CAST(CASE WHEN signal IS NOT NULL THEN coalesce(list_max(list_transform(signal, lambda l: len(l))),
       0) END AS INTEGER) AS n_samples
FROM waveforms
"""


def sanitize_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-finite samples replaced by zero, with the number replaced."""
    return G.sanitize_signals(_waveforms(spark, data_dir))


def select_lead(spark: SparkSession, data_dir: str, lead_index: int = 1) -> DataFrame:
    """One sanitised lead per waveform (lead II by default)."""
    return G.select_lead(_waveforms(spark, data_dir), lead_index)


def swap_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """aVL and aVF exchanged, with their names, where both are present."""
    return G.swap_leads(_waveforms(spark, data_dir))


def zscore_signals(spark: SparkSession, data_dir: str, axis: str = "lead") -> DataFrame:
    """Each waveform normalised to zero mean and unit variance."""
    return G.zscore_signals(_waveforms(spark, data_dir), axis)


def fit_standardizer(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """One mean and population std over every training sample, persisted as a
    one-row table that later runs (and every split) apply unchanged."""
    t = Tables(spark, data_dir)
    stats = G.fit_standardizer(t.waveforms, t.ptbxl_records.select("ecg_id", "strat_fold"),
                               F.col("strat_fold") <= TRAIN_FOLDS_MAX)
    target = out_dir or output_dir(spark, "fit_standardizer")
    stats.coalesce(1).write.mode("errorifexists").parquet(f"{target}/standardizer")
    return spark.read.schema(stats.schema).parquet(f"{target}/standardizer")


FIT_STANDARDIZER_SQL = """
WITH s AS (SELECT CASE WHEN isfinite(x) THEN CAST(x AS DOUBLE) ELSE 0 END AS x
           FROM (SELECT unnest(w.signal, recursive := true) AS x FROM waveforms w
                 JOIN ptbxl_records r USING (ecg_id)
                 WHERE w.signal IS NOT NULL AND r.strat_fold <= 8))
SELECT count(*) AS n, avg(x) AS mean,
       CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS std FROM s
"""


def standardize_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every waveform scaled by the statistics fitted on the training split."""
    stats = fit_standardizer(spark, data_dir)
    return G.standardize_signals(_waveforms(spark, data_dir), stats)


def resample_signals(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Fourier resampling of every lead to 1/factor of its length."""
    return G.resample_signals(_waveforms(spark, data_dir), factor)


def quantize_signals(spark: SparkSession, data_dir: str, gain: float = 1000.0) -> DataFrame:
    """Signals in mV as integer counts at the given gain."""
    return G.quantize_signals(_waveforms(spark, data_dir), gain)


QUANTIZE_SIGNALS_SQL = """
SELECT ecg_id, list_transform(signal, lambda l: list_transform(l, lambda x:
         CASE WHEN isfinite(x) THEN CAST(trunc(x * CAST(1000 AS FLOAT)) AS INTEGER)
              ELSE 0 END)) AS counts
FROM waveforms WHERE signal IS NOT NULL
"""

SANITIZE_SIGNALS_SQL = """
SELECT ecg_id,
  list_transform(signal, lambda l: list_transform(l, lambda x:
    CASE WHEN isfinite(x) THEN x ELSE CAST(0 AS FLOAT) END)) AS signal,
  CAST(list_sum(list_transform(signal, lambda l: len(list_filter(l, lambda x: NOT isfinite(x)))))
       AS INTEGER) AS n_replaced
FROM waveforms WHERE signal IS NOT NULL
"""

SELECT_LEAD_SQL = """
SELECT ecg_id, fs, lead_names[2] AS lead_name,
  list_transform(signal[2], lambda x: CASE WHEN isfinite(x) THEN x ELSE CAST(0 AS FLOAT) END) AS lead
FROM waveforms WHERE signal IS NOT NULL AND len(signal) > 1
"""

SWAP_LEADS_SQL = """
WITH p AS (SELECT *, list_position(lead_names, 'aVL') AS a,
                  list_position(lead_names, 'aVF') AS b FROM waveforms),
q AS (SELECT *, coalesce(a IS NOT NULL AND b IS NOT NULL AND a > 0 AND b > 0, false) AS has_both
      FROM p)
SELECT ecg_id,
  CASE WHEN has_both THEN list_transform(range(1, len(lead_names) + 1), lambda i:
       CASE WHEN i = a THEN lead_names[b] WHEN i = b THEN lead_names[a] ELSE lead_names[i] END)
       ELSE lead_names END AS lead_names,
  CASE WHEN has_both AND signal IS NOT NULL AND len(signal) >= greatest(a, b)
       THEN list_transform(range(1, len(signal) + 1), lambda i:
       CASE WHEN i = a THEN signal[b] WHEN i = b THEN signal[a] ELSE signal[i] END)
       ELSE signal END AS signal,
  has_both AS swapped
FROM q
"""


def flat_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose samples are all exactly zero."""
    return G.flat_leads(_waveforms(spark, data_dir))


FLAT_LEADS_SQL = """
WITH f AS (SELECT ecg_id, lead_names,
             list_transform(signal, lambda l: len(l) > 0 AND list_bool_and(
               list_transform(l, lambda x: x = 0.0))) AS flat
           FROM waveforms WHERE signal IS NOT NULL),
e AS (SELECT ecg_id, lead_names, list_bool_and(flat) AS all_flat,
             unnest(flat) AS is_flat, unnest(range(len(flat))) AS lead_index FROM f)
SELECT ecg_id, CAST(lead_index AS INTEGER) AS lead_index, lead_names[lead_index + 1] AS lead_name,
       all_flat FROM e WHERE is_flat
"""


def pool_tokens(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Every lead pooled to ``bins`` adaptive-average bins."""
    return G.pool_tokens(_waveforms(spark, data_dir), bins)


def pool_tokens_sql(bins: int = 100) -> str:
    return f"""
SELECT ecg_id, list_transform(signal, lambda l: list_transform(range({int(bins)}), lambda i:
         list_avg(list_transform(
           list_slice(l, CAST(floor(i * len(l) / {int(bins)}) AS BIGINT) + 1,
                      CAST(ceil((i + 1) * len(l) / {int(bins)}) AS BIGINT)),
           lambda x: CASE WHEN isfinite(x) THEN CAST(x AS DOUBLE) ELSE 0.0 END)))) AS pooled
FROM waveforms WHERE signal IS NOT NULL
"""


POOL_TOKENS_SQL = pool_tokens_sql()


def pool_max_mean(spark: SparkSession, data_dir: str, bins: int = 1) -> DataFrame:
    """The maxima of all leads of every waveform, then their means: the input of a
    classifier head that pools both ways."""
    return G.pool_max_mean(_waveforms(spark, data_dir), bins)


POOL_MAX_MEAN_SQL = """
WITH s AS (SELECT ecg_id, list_transform(signal, lambda l: list_transform(l, lambda x:
             CASE WHEN isfinite(x) THEN CAST(x AS DOUBLE) ELSE 0.0 END)) AS signal
           FROM waveforms WHERE signal IS NOT NULL)
SELECT ecg_id, list_concat(list_transform(signal, lambda l: [list_max(l)]),
                           list_transform(signal, lambda l: [list_avg(l)])) AS pooled
FROM s
"""


def placeholder_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waveforms whose samples sum to zero: stand-ins for recordings that could not be read."""
    return G.zero_signals(_waveforms(spark, data_dir))


PLACEHOLDER_SIGNALS_SQL = """
SELECT ecg_id FROM waveforms
WHERE signal IS NOT NULL AND coalesce(list_sum(list_transform(signal, lambda l: coalesce(list_sum(
  list_transform(l, lambda x: CASE WHEN isfinite(x) THEN CAST(x AS DOUBLE) ELSE 0.0 END)), 0.0))), 0.0) = 0.0
"""


def clean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysed lead (II) with baseline wander and mains noise removed."""
    return B.clean_signals(_waveforms(spark, data_dir))


def detect_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detected R peak."""
    return B.detect_beats(_waveforms(spark, data_dir))


def delineate_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beat landmarks: P onset and peak, Q, R onset, R, S, T peak and offset."""
    return B.delineate_beats(_waveforms(spark, data_dir))


def heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats per minute of every beat from the previous R-R distance."""
    return B.heart_rate(detect_beats(spark, data_dir))


def beat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: mean intervals in ms, Bazett QTc, mean wave positions, text."""
    return B.summarize_beats(B.record_beats(_waveforms(spark, data_dir)))


def wave_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight wave features attached to every PTB-XL record (left join)."""
    t = Tables(spark, data_dir)
    records = t.ptbxl_records.select("ecg_id", "patient_id", "strat_fold")
    return B.wave_features(records, t.waveforms)


def read_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the record files, decoded into leads in physical units, with the
    reason for those that cannot be read whole."""
    return decode_record_files(Tables(spark, data_dir).record_files)


def verify_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the sample files of every record are present, whole and unaltered, by the sizes and
    checksums in its header. Archives hold formats 16 and 32; others count as faults."""
    return check_records(Tables(spark, data_dir).record_files, ("16", "32"))
