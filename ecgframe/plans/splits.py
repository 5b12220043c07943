"""Split, sampling and batching jobs over a data folder.

Memberships are seeded and exact in size; they never depend on how the input
happens to be partitioned (see ``ecgframe.operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.operators import splits as S
from ecgframe.session import output_dir
from ecgframe.sources.tables import Tables

TRAIN_FOLDS_MAX = 8  # PTB-XL folds 1..8 train, 9 validation, 10 test


def _training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (Tables(spark, data_dir).ptbxl_records
            .filter(F.col("strat_fold") <= TRAIN_FOLDS_MAX).select("ecg_id"))


def fold_split(fold: F.Column) -> F.Column:
    """train for folds 1..8, val for 9, test for 10."""
    return (F.when(fold <= TRAIN_FOLDS_MAX, F.lit("train"))
            .when(fold == 9, F.lit("val")).otherwise(F.lit("test")))


def flag_repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its patient's record count and the repeat flag."""
    records = Tables(spark, data_dir).ptbxl_records.select("ecg_id", "patient_id")
    return S.flag_repeat_patients(records, "patient_id").select(
        "ecg_id", "patient_id", "n_records", "repeat")


FLAG_REPEAT_PATIENTS_SQL = """
SELECT ecg_id, patient_id, count(*) OVER (PARTITION BY patient_id) AS n_records,
       count(*) OVER (PARTITION BY patient_id) > 1 AS repeat
FROM ptbxl_records
"""


def split_repeats_to_test(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                          seed: int = 73) -> DataFrame:
    """All repeat-patient records in test, topped up to a fifth of the records."""
    records = Tables(spark, data_dir).ptbxl_records.select("ecg_id", "patient_id")
    return S.split_repeats_to_test(records, fraction, seed)


def seeded_order_sql(seed: int, key: str) -> str:
    """The SQL form of the seeded order used by the splits."""
    return f"md5('{int(seed)}:' || CAST({key} AS VARCHAR)), {key}"


def split_repeats_to_test_sql(fraction: float = 0.2, seed: int = 73) -> str:
    return f"""
WITH c AS (SELECT ecg_id, count(*) OVER (PARTITION BY patient_id) > 1 AS rep
           FROM ptbxl_records),
r AS (SELECT ecg_id,
        row_number() OVER (ORDER BY CASE WHEN rep THEN 0 ELSE 1 END,
                           {seeded_order_sql(seed, 'ecg_id')}) - 1 AS rk,
        count(*) OVER () AS n, count(*) FILTER (WHERE rep) OVER () AS r
      FROM c)
SELECT ecg_id, CASE WHEN rk < greatest(r, floor(n * {float(fraction)})) THEN 'test'
                    ELSE 'train' END AS split
FROM r
"""


SPLIT_REPEATS_TO_TEST_SQL = split_repeats_to_test_sql()


def split_studies_by_patient(spark: SparkSession, data_dir: str, seed: int = 42,
                             out_dir: str | None = None) -> DataFrame:
    """Studies split 90/5/5 by patient; the patient manifest is written first
    and the study rows take their split from it."""
    studies = (Tables(spark, data_dir).ecg_studies.select("study_id", "subject_id")
               .dropDuplicates(["study_id"]))
    manifest = S.patient_split_manifest(studies, seed, 0.9, 0.95, "subject_id")
    target = out_dir or output_dir(spark, "split_studies_by_patient")
    manifest.write.mode("errorifexists").parquet(f"{target}/patient_splits")
    written = spark.read.schema(manifest.schema).parquet(f"{target}/patient_splits")
    return studies.join(written, "subject_id").select("study_id", "subject_id", "split")


SPLIT_STUDIES_BY_PATIENT_SQL = f"""
WITH s AS (SELECT DISTINCT study_id, subject_id FROM ecg_studies),
p AS (SELECT subject_id,
             row_number() OVER (ORDER BY {seeded_order_sql(42, 'subject_id')}) - 1 AS rk,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT subject_id FROM s))
SELECT s.study_id, s.subject_id,
       CASE WHEN rk < floor(n * 0.9) THEN 'train' WHEN rk < floor(n * 0.95) THEN 'val'
            ELSE 'test' END AS split
FROM s JOIN p USING (subject_id)
"""


def downsample_split(spark: SparkSession, data_dir: str, rate: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Exactly int(n * rate) training records, drawn without replacement."""
    return S.downsample(_training_records(spark, data_dir), rate, seed).select("ecg_id")


def downsample_split_sql(rate: float = 0.1, seed: int = 42) -> str:
    return f"""
WITH r AS (SELECT ecg_id,
                  row_number() OVER (ORDER BY {seeded_order_sql(seed, 'ecg_id')}) - 1 AS rk,
                  count(*) OVER () AS n
           FROM ptbxl_records WHERE strat_fold <= 8)
SELECT ecg_id FROM r WHERE rk < floor(n * {float(rate)})
"""


DOWNSAMPLE_SPLIT_SQL = downsample_split_sql()


def assign_batches(spark: SparkSession, data_dir: str, epoch: int = 0, batch_size: int = 32,
                   shards: int = 2, seed: int = 42) -> DataFrame:
    """Per-epoch shuffled shard and batch numbers for the training records."""
    return S.assign_batches(_training_records(spark, data_dir), epoch, batch_size, shards,
                            seed)


def assign_batches_sql(epoch: int = 0, batch_size: int = 32, shards: int = 2,
                      seed: int = 42) -> str:
    order = seeded_order_sql(S.epoch_seed(seed, epoch), "ecg_id")
    return f"""
WITH r AS (SELECT ecg_id, row_number() OVER (ORDER BY {order}) - 1 AS p,
                  count(*) OVER () AS n
           FROM ptbxl_records WHERE strat_fold <= 8),
q AS (SELECT ecg_id, p % {shards} AS shard, p // {shards} AS q,
             (n - p % {shards} + {shards - 1}) // {shards} AS size FROM r)
SELECT ecg_id, {int(epoch)} AS epoch, CAST(shard AS INTEGER) AS shard,
       CAST(q // {batch_size} AS INTEGER) AS batch
FROM q WHERE q < (size // {batch_size}) * {batch_size}
"""


ASSIGN_BATCHES_SQL = assign_batches_sql()


def epoch_orders(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 32, shards: int = 2,
                 seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Shard and batch numbers of the training records for several epochs, all from one stored index."""
    target = out_dir or output_dir(spark, "epoch_orders")
    indexed = S.index_records(_training_records(spark, data_dir), f"{target}/index")
    return S.epoch_batches(indexed, indexed.count(), range(epochs), batch_size, shards, seed)


def count_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Examples and batches per split; training drops its last partial batch."""
    records = Tables(spark, data_dir).ptbxl_records
    rows = records.select(fold_split(F.col("strat_fold")).alias("split"))
    return S.count_batches(rows, batch_size).select("split", "n_examples", "n_batches")


def count_batches_sql(batch_size: int = 32) -> str:
    return f"""
WITH r AS (SELECT CASE WHEN strat_fold <= 8 THEN 'train' WHEN strat_fold = 9 THEN 'val'
                       ELSE 'test' END AS split FROM ptbxl_records)
SELECT split, count(*) AS n_examples,
       CAST(CASE WHEN split = 'train' THEN floor(count(*) / {batch_size})
                 ELSE ceil(count(*) / {batch_size}) END AS BIGINT) AS n_batches
FROM r GROUP BY split
"""


COUNT_BATCHES_SQL = count_batches_sql()


def mimic_holdout_split(spark: SparkSession, data_dir: str, mark_unused: bool = False,
                        n_test: int = 5000, n_val: int = 5000) -> DataFrame:
    """train / val / test per study from its file number and pool position."""
    studies = (Tables(spark, data_dir).ecg_studies.select("study_id", "file_name")
               .dropDuplicates(["study_id"]))
    return S.tail_holdout(studies, n_test, n_val, mark_unused).select("study_id", "split")


MIMIC_HOLDOUT_SPLIT_SQL = """
WITH s AS (SELECT study_id, min(file_name) AS file_name FROM ecg_studies GROUP BY study_id),
p AS (SELECT study_id, row_number() OVER (ORDER BY study_id DESC) - 1 AS from_end
      FROM s WHERE file_name % 10 = 0)
SELECT s.study_id,
       CASE WHEN s.file_name % 10 > 0 THEN 'train'
            WHEN p.from_end < 5000 THEN 'test'
            WHEN p.from_end < 10000 THEN 'val' ELSE 'train' END AS split
FROM s LEFT JOIN p USING (study_id)
"""


def split_patient_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of patients from training into the fixed evaluation splits of two corpora."""
    t = Tables(spark, data_dir)
    studies = t.ecg_studies.select("study_id", "subject_id", "file_name").dropDuplicates(["study_id"])
    mimic = S.tail_holdout(studies).select(
        F.lit("mimic").alias("dataset"), F.col("subject_id").alias("patient_id"), "split")
    ptbxl = S.split_by_fold(t.ptbxl_records, val_fold=9).select(
        F.lit("ptbxl").alias("dataset"), "patient_id", "split")
    return S.patient_leaks(mimic.unionByName(ptbxl))


SPLIT_PATIENT_LEAKS_SQL = f"""
WITH h AS ({MIMIC_HOLDOUT_SPLIT_SQL}),
r AS (SELECT 'mimic' AS dataset, s.subject_id AS patient, h.split
      FROM h JOIN (SELECT DISTINCT study_id, subject_id FROM ecg_studies) s USING (study_id)
      UNION ALL
      SELECT 'ptbxl', patient_id, CASE strat_fold WHEN 10 THEN 'test' WHEN 9 THEN 'val' ELSE 'train' END
      FROM ptbxl_records),
t AS (SELECT DISTINCT dataset, patient, 1 AS leaked FROM r WHERE split = 'train')
SELECT dataset, split, count(*) AS n_records, count(DISTINCT patient) AS n_patients,
       count(leaked) AS leaked_records, count(DISTINCT CASE WHEN leaked = 1 THEN patient END) AS leaked_patients
FROM r LEFT JOIN t USING (dataset, patient) WHERE split <> 'train' GROUP BY dataset, split
"""
