"""Study arrivals, ECG-during-admission matching and cohort statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecgframe.operators.arrays import each_element
from ecgframe.operators.ranking import positions_in_groups

STUDY_COLUMNS = ("study_id", "subject_id", "file_name", "ecg_time", "path", "cart_id",
                 "received_at")

#: Widths in days of the calendar cells that stays are joined on.
CELL_DAYS = (1, 32, 32 ** 2, 32 ** 3)


def dedupe_study_arrivals(studies: DataFrame) -> DataFrame:
    """One row per study_id with its values and the number of copies received.

    Re-sent rows are identical, so ``min`` of each column is the row itself;
    the aggregation is partial on the map side, so a burst of copies never
    reaches one reducer whole.
    """
    others = [c for c in STUDY_COLUMNS if c != "study_id"]
    return (studies.groupBy("study_id")
            .agg(*[F.min(c).alias(c) for c in others],
                 F.count(F.lit(1)).cast("int").alias("copies"))
            .select(*STUDY_COLUMNS, "copies"))


def distinct_studies(studies: DataFrame, columns: tuple[str, ...] = STUDY_COLUMNS) -> DataFrame:
    """Identical re-sent rows counted once (projected to ``columns``)."""
    return studies.select(*columns).dropDuplicates(["study_id"])


def ecgs_during_admission(studies: DataFrame, admissions: DataFrame,
                          carry: tuple[str, ...] = ("age", "gender")) -> DataFrame:
    """(study, stay) pairs with the same subject and admittime <= ecg_time <= dischtime.

    A range join: each closed stay is expanded to the calendar cells it covers
    and joined on (subject_id, cell width, cell), then the exact bounds are checked.
    Cells are a day wide for stays of up to 32 days and 32 times wider for each longer
    class, so even a stay with a placeholder discharge date covers few of them. The
    key spreads a frequent patient's rows over many join keys. Open stays (null
    dischtime) match nothing.
    """
    closed = admissions.filter(F.col("dischtime").isNotNull()
                               & (F.col("dischtime") >= F.col("admittime")))
    first, last = F.unix_date(F.to_date("admittime")), F.unix_date(F.to_date("dischtime"))
    width = F.lit(1)
    for days in CELL_DAYS[1:]:
        width = F.when(last - first >= days, days).otherwise(width)
    closed = closed.withColumn("_width", width.cast("int"))
    widths = [r[0] for r in closed.select("_width").distinct().collect()]  # at most len(CELL_DAYS)
    stays = each_element(closed, F.sequence(F.floor(first / F.col("_width")), F.floor(last / F.col("_width"))),
                         "_cell", ("_width", "hadm_id", "subject_id", "admittime", "dischtime", *carry))
    ecgs = (distinct_studies(studies, ("study_id", "subject_id", "ecg_time"))
            .withColumn("_width", F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")))
            .withColumn("_cell", F.floor(F.unix_date(F.to_date("ecg_time")) / F.col("_width"))))
    joined = ecgs.join(stays, ["subject_id", "_width", "_cell"])
    return (joined.filter(F.col("ecg_time").between(F.col("admittime"), F.col("dischtime")))
            .select("study_id", "subject_id", "hadm_id", "ecg_time", *carry))


def label_mortality(annotations: DataFrame, studies: DataFrame, admissions: DataFrame) -> DataFrame:
    """Hospital and one-year mortality of the stays during which an ECG showed a label.

    Returns (label, n_stays, n_subjects, hospital_mortality, one_year_mortality). A stay
    counts once for each label, however many studies or annotations show it."""
    died = ("hospital_mortality", "one_year_mortality")
    stays = ecgs_during_admission(studies, admissions, died)
    labels = each_element(annotations, "labels", "label", ("study_id",)).filter(F.col("label").isNotNull())
    shown = labels.join(stays, "study_id").select("label", "hadm_id", "subject_id", *died).distinct()
    share = [F.avg(F.when(F.col(c) == 1, 1.0).otherwise(0.0)).alias(c) for c in died]
    return shown.groupBy("label").agg(F.count("*").alias("n_stays"),
                                      F.countDistinct("subject_id").alias("n_subjects"), *share)


def label_onsets(studies: DataFrame, annotations: DataFrame) -> DataFrame:
    """When each patient first shows each label, and how many annotated studies came before.

    Returns (subject_id, label, first_study_id, first_time, n_before, last_free_time, n_studies):
    the first study that shows the label, the number of earlier studies, the time of the
    last of them, and the number of studies that show it. Studies without an annotation don't count.
    """
    annotated = annotations.select("study_id").distinct()
    rows = distinct_studies(studies, ("study_id", "subject_id", "ecg_time")).join(annotated, "study_id")
    placed = positions_in_groups(rows, "subject_id", ["ecg_time", "study_id"])
    earlier = placed.select("subject_id", (F.col("_pos") + 1).alias("_pos"), F.col("ecg_time").alias("last_free_time"))
    placed = placed.join(earlier, ["subject_id", "_pos"], "left")
    labels = each_element(annotations, "labels", "label", ("study_id",)).filter("label is not null").distinct()
    first = F.struct(F.col("_pos").alias("n_before"), "study_id", "ecg_time", "last_free_time")
    return placed.join(labels, "study_id").groupBy("subject_id", "label").agg(
        F.min(first).alias("first"), F.count("*").alias("n_studies")).select(
        "subject_id", "label", F.col("first.study_id").alias("first_study_id"), F.col("first.ecg_time").alias("first_time"),
        "first.n_before", "first.last_free_time", "n_studies")


def cohort_summary(matches: DataFrame) -> DataFrame:
    """Age and sex of matched rows, each (study, stay) row weighted once."""
    n = F.count(F.lit(1))
    return matches.agg(
        n.alias("n_rows"),
        F.min("age").alias("age_min"), F.max("age").alias("age_max"),
        F.avg("age").alias("age_mean"), F.stddev_samp("age").alias("age_std"),
        F.try_divide(F.count_if(F.col("gender") == "M").cast("double"), n).alias("male_share"))


def distinct_counts(matches: DataFrame) -> DataFrame:
    """Exact numbers of distinct studies and subjects."""
    return matches.agg(F.count_distinct("study_id").alias("n_studies"),
                       F.count_distinct("subject_id").alias("n_subjects"))
