"""Study arrival, admission-matching and cohort jobs over a data folder.

Each job takes a session and the folder holding the tables and returns a
DataFrame; ``*_SQL`` constants state the same result in plain SQL over the
tables (used by the tests as an independent check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecgframe.operators import cohort as C
from ecgframe.sources.tables import Tables


def dedupe_study_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study with the number of copies that arrived."""
    return C.dedupe_study_arrivals(Tables(spark, data_dir).ecg_studies)


DEDUPE_STUDY_ARRIVALS_SQL = """
SELECT study_id, min(subject_id) AS subject_id, min(file_name) AS file_name,
       min(ecg_time) AS ecg_time, min(path) AS path, min(cart_id) AS cart_id,
       min(received_at) AS received_at, CAST(count(*) AS INTEGER) AS copies
FROM ecg_studies GROUP BY study_id
"""


def ecgs_during_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """(study, stay) pairs where the ECG was taken during the stay."""
    t = Tables(spark, data_dir)
    return C.ecgs_during_admission(t.ecg_studies, t.admissions)


ECGS_DURING_ADMISSION_SQL = """
WITH s AS (SELECT DISTINCT study_id, subject_id, ecg_time FROM ecg_studies)
SELECT s.study_id, s.subject_id, a.hadm_id, s.ecg_time, a.age, a.gender
FROM s JOIN admissions a
  ON s.subject_id = a.subject_id AND s.ecg_time BETWEEN a.admittime AND a.dischtime
"""


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and sex of the matched ECGs, weighted per matched row."""
    return C.cohort_summary(ecgs_during_admission(spark, data_dir))


COHORT_SUMMARY_SQL = f"""
WITH m AS ({ECGS_DURING_ADMISSION_SQL})
SELECT count(*) AS n_rows, min(age) AS age_min, max(age) AS age_max,
       avg(age) AS age_mean, stddev_samp(age) AS age_std,
       CAST(count(*) FILTER (WHERE gender = 'M') AS DOUBLE) / nullif(count(*), 0) AS male_share
FROM m
"""


def admission_ecg_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct studies and patients with an ECG during a stay."""
    return C.distinct_counts(ecgs_during_admission(spark, data_dir))


ADMISSION_ECG_COUNTS_SQL = f"""
WITH m AS ({ECGS_DURING_ADMISSION_SQL})
SELECT count(DISTINCT study_id) AS n_studies, count(DISTINCT subject_id) AS n_subjects FROM m
"""


def label_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality of hospital stays per diagnosis label that an ECG showed during them."""
    t = Tables(spark, data_dir)
    return C.label_mortality(t.study_labels, t.ecg_studies, t.admissions)


LABEL_MORTALITY_SQL = """
WITH l AS (SELECT study_id, unnest(labels) AS label FROM study_labels),
s AS (SELECT DISTINCT l.label, a.hadm_id, a.subject_id, a.hospital_mortality, a.one_year_mortality
      FROM l JOIN ecg_studies e USING (study_id)
      JOIN admissions a ON a.subject_id = e.subject_id AND e.ecg_time BETWEEN a.admittime AND a.dischtime
      WHERE l.label IS NOT NULL)
SELECT label, count(*) AS n_stays, count(DISTINCT subject_id) AS n_subjects,
       avg(CASE WHEN hospital_mortality = 1 THEN 1.0 ELSE 0.0 END) AS hospital_mortality,
       avg(CASE WHEN one_year_mortality = 1 THEN 1.0 ELSE 0.0 END) AS one_year_mortality
FROM s GROUP BY label
"""


def label_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first study of each patient that shows each label, and the studies before it: new
    onsets are the labels with earlier studies that were free of them."""
    t = Tables(spark, data_dir)
    return C.label_onsets(t.ecg_studies, t.study_labels)


LABEL_ONSETS_SQL = """
WITH s AS (SELECT DISTINCT study_id, subject_id, ecg_time FROM ecg_studies
           WHERE study_id IN (SELECT study_id FROM study_labels)),
p AS (SELECT *, row_number() OVER w - 1 AS n_before, lag(ecg_time) OVER w AS last_free_time
      FROM s WINDOW w AS (PARTITION BY subject_id ORDER BY ecg_time, study_id)),
l AS (SELECT DISTINCT study_id, label FROM (SELECT study_id, unnest(labels) AS label FROM study_labels)
      WHERE label IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id, label ORDER BY n_before) AS place,
             count(*) OVER (PARTITION BY subject_id, label) AS n_studies FROM p JOIN l USING (study_id))
SELECT subject_id, label, study_id AS first_study_id, ecg_time AS first_time, n_before, last_free_time, n_studies
FROM r WHERE place = 1
"""
