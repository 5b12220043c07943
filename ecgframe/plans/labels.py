"""Diagnosis-label jobs: statement roll-ups, counts, pruning, vocabularies,
encodings and label knowledge text, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.functions import text as tx
from ecgframe.operators import labels as L
from ecgframe.operators.arrays import each_element
from ecgframe.sources.tables import Tables

# MIMIC labels seen fewer times than this are dropped by default.
MIMIC_MIN_COUNT = 2000


def parse_scp_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's statement dictionary literal as a code -> likelihood map."""
    return L.parse_scp_codes(Tables(spark, data_dir).ptbxl_records)


PARSE_SCP_CODES_SQL = """
SELECT ecg_id, m AS codes, CAST(cardinality(m) AS INTEGER) AS n_codes
FROM (SELECT ecg_id, CAST(CAST(replace(scp_codes, '''', '"') AS JSON) AS MAP(VARCHAR, DOUBLE))
             AS m FROM ptbxl_records)
"""


def rollup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (record, task) with its sorted label set and size."""
    t = Tables(spark, data_dir)
    return L.rollup_labels(t.ptbxl_records.select("ecg_id", "scp_codes"), t.scp_statements)


# Statement codes of a record: DuckDB reads the dictionary literal as JSON once
# its single quotes are made double.
_CODES_SQL = """
codes AS (SELECT ecg_id, strat_fold, report,
                 json_keys(CAST(replace(scp_codes, '''', '"') AS JSON)) AS codes
          FROM ptbxl_records),
rc AS (SELECT ecg_id, unnest(codes) AS code FROM codes),
j AS (SELECT rc.ecg_id, rc.code, s.diagnostic, s.form, s.rhythm, s.diagnostic_class,
             s.diagnostic_subclass FROM rc LEFT JOIN scp_statements s USING (code))
"""

ROLLUP_LABELS_SQL = f"""
WITH {_CODES_SQL},
sets AS (
  SELECT ecg_id,
    list_sort(list_distinct(list(code))) AS "all",
    list_sort(list_distinct(list(code) FILTER (WHERE diagnostic = 1.0))) AS diagnostic,
    list_sort(list_distinct(list(diagnostic_subclass) FILTER (WHERE diagnostic = 1.0
              AND diagnostic_subclass IS NOT NULL))) AS subdiagnostic,
    list_sort(list_distinct(list(diagnostic_class) FILTER (WHERE diagnostic = 1.0
              AND diagnostic_class IS NOT NULL))) AS superdiagnostic,
    list_sort(list_distinct(list(code) FILTER (WHERE form = 1.0))) AS form,
    list_sort(list_distinct(list(code) FILTER (WHERE rhythm = 1.0))) AS rhythm
  FROM j GROUP BY ecg_id),
full_sets AS (SELECT c.ecg_id, coalesce(s."all", []) AS "all",
    coalesce(s.diagnostic, []) AS diagnostic, coalesce(s.subdiagnostic, []) AS subdiagnostic,
    coalesce(s.superdiagnostic, []) AS superdiagnostic, coalesce(s.form, []) AS form,
    coalesce(s.rhythm, []) AS rhythm
  FROM codes c LEFT JOIN sets s USING (ecg_id))
SELECT ecg_id, task, labels, CAST(len(labels) AS INTEGER) AS n_labels FROM (
  UNPIVOT full_sets ON "all", diagnostic, subdiagnostic, superdiagnostic, form, rhythm
  INTO NAME task VALUE labels)
"""


def label_task_sizes(spark: SparkSession, data_dir: str, min_samples: int = 0) -> DataFrame:
    """Per label task: records that keep at least one label and the number of
    distinct labels left, after removing labels found in at most
    ``min_samples`` records (except for task diagnostic), as the labelled
    sets do. One pass computes all six tasks.

    The kept (task, label) pairs are vocabulary-sized: fetched under a row
    bound, they become a literal set and each record's lists are filtered in
    place; beyond the bound the exploded labels are joined to them.
    """
    t = Tables(spark, data_dir)
    per_task = L.rollup_labels(t.ptbxl_records.select("ecg_id", "scp_codes"), t.scp_statements)
    labels = each_element(per_task, "labels", "label", ("ecg_id", "task"))
    counts = labels.groupBy("task", "label").agg(F.count(F.lit(1)).alias("_records"))
    kept = counts.filter((F.col("task") == "diagnostic") | (F.col("_records") > min_samples))
    bound = L.MAX_INLINE_LABELS * len(L.TASKS)
    pairs = [(r["task"], r["label"]) for r in kept.select("task", "label")
             .limit(bound + 1).collect()]
    tasks = spark.createDataFrame(
        [(task, sum(1 for k, _ in pairs if k == task)) for task in L.TASKS],
        "task string, n_labels long")
    if len(pairs) <= bound:
        keys = sorted({f"{k}\u0000{v}" for k, v in pairs})
        keeps = F.exists("labels", lambda x: F.concat(F.col("task"), F.lit("\u0000"), x)
                         .isin(*keys)) if keys else F.lit(False)
        records = per_task.filter(keeps).groupBy("task").agg(
            F.count(F.lit(1)).alias("n_records"))
    else:
        n_labels = kept.groupBy("task").agg(F.count(F.lit(1)).alias("n_labels"))
        tasks = tasks.drop("n_labels").join(n_labels, "task", "left")
        kept_rows = labels.join(kept.select("task", "label"), ["task", "label"], "left_semi")
        records = kept_rows.groupBy("task").agg(F.countDistinct("ecg_id").alias("n_records"))
    return tasks.join(records, "task", "left").select(
        "task", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"))


def label_task_sizes_sql(min_samples: int = 0) -> str:
    return f"""
WITH r AS ({ROLLUP_LABELS_SQL}),
e AS (SELECT ecg_id, task, unnest(labels) AS label FROM r),
c AS (SELECT task, label, count(*) AS n FROM e GROUP BY 1, 2),
k AS (SELECT task, label FROM c WHERE task = 'diagnostic' OR n > {int(min_samples)}),
t AS (SELECT unnest(['all', 'diagnostic', 'subdiagnostic', 'superdiagnostic', 'form',
                     'rhythm']) AS task)
SELECT t.task,
  coalesce((SELECT count(DISTINCT e.ecg_id) FROM e JOIN k USING (task, label)
            WHERE e.task = t.task), 0) AS n_records,
  coalesce((SELECT count(*) FROM k WHERE k.task = t.task), 0) AS n_labels
FROM t
"""


LABEL_TASK_SIZES_SQL = label_task_sizes_sql()


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and prevalence of each diagnosis label."""
    return L.label_counts(Tables(spark, data_dir).study_labels)


LABEL_COUNTS_SQL = """
SELECT label, count(*) AS n,
       count(*) / (SELECT count(*) FROM study_labels) AS prevalence
FROM (SELECT unnest(labels) AS label FROM study_labels) GROUP BY label
"""


def prune_rare_labels(spark: SparkSession, data_dir: str,
                      min_count: int = MIMIC_MIN_COUNT) -> DataFrame:
    """Annotation lists without their rare labels; emptied rows dropped."""
    annotations = Tables(spark, data_dir).study_labels.select("study_id", "subject_id",
                                                              "labels")
    return L.prune_rare_labels(annotations, min_count).select(
        "study_id", "subject_id", "kept", "n_kept")


def prune_rare_labels_sql(min_count: int = MIMIC_MIN_COUNT) -> str:
    return f"""
WITH c AS (SELECT list(label) AS frequent FROM (
             SELECT label FROM (SELECT unnest(labels) AS label FROM study_labels)
             GROUP BY label HAVING count(*) >= {min_count})),
k AS (SELECT study_id, subject_id,
             list_filter(labels, lambda x: list_contains(coalesce(c.frequent, []), x)) AS kept
      FROM study_labels, c)
SELECT study_id, subject_id, kept, CAST(len(kept) AS INTEGER) AS n_kept FROM k
WHERE len(kept) > 0
"""


PRUNE_RARE_LABELS_SQL = prune_rare_labels_sql()


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct annotation labels with a stable 0-based index."""
    return L.build_vocab(Tables(spark, data_dir).study_labels)


BUILD_VOCAB_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT unnest(labels) AS label FROM study_labels)
"""


def top_labels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent diagnosis labels."""
    return L.top_labels(Tables(spark, data_dir).study_labels, k)


TOP_LABELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM (SELECT label, count(*) AS n FROM (SELECT unnest(labels) AS label FROM study_labels)
      GROUP BY label)
QUALIFY rank <= 10
"""


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement codes as a 0/1 vector over the PTB-XL vocabulary, decoded back."""
    t = Tables(spark, data_dir)
    return L.multi_hot_labels(t.ptbxl_records, t.label_knowledge, "ptbxl")


_PTBXL_VOCAB_SQL = """
v AS (SELECT list(label ORDER BY idx) AS labels,
             list(description ORDER BY idx) AS descriptions
      FROM label_knowledge WHERE dataset = 'ptbxl'
        AND label NOT IN ('delete', 'delete_all')),
r AS (SELECT ecg_id, json_keys(CAST(replace(scp_codes, '''', '"') AS JSON)) AS codes
      FROM ptbxl_records)
"""

MULTI_HOT_LABELS_SQL = f"""
WITH {_PTBXL_VOCAB_SQL}
SELECT r.ecg_id,
       list_transform(v.labels, lambda l: CASE WHEN list_contains(r.codes, l) THEN 1 ELSE 0 END)
         AS target,
       list_filter(v.labels, lambda l: list_contains(r.codes, l)) AS active,
       list_sort(list_distinct(list_filter(r.codes, lambda c: NOT list_contains(v.labels, c))))
         AS unknown
FROM r, v
"""


def label_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background knowledge text of each record from its labels' descriptions."""
    t = Tables(spark, data_dir)
    return L.label_background(t.ptbxl_records, t.label_knowledge, "ptbxl")


LABEL_BACKGROUND_SQL = f"""
WITH {_PTBXL_VOCAB_SQL},
used AS (SELECT r.ecg_id,
   list_filter(list_transform(list_zip(v.labels, v.descriptions),
               lambda e: CASE WHEN list_contains(r.codes, e[1]) THEN e[2] END),
               lambda d: d IS NOT NULL) AS ds
   FROM r, v)
SELECT ecg_id, array_to_string(ds, '. ') AS background,
       CAST(len(ds) AS INTEGER) AS n_described FROM used
"""


def label_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-shot query text of every vocabulary label."""
    return L.label_queries(Tables(spark, data_dir).label_knowledge)


LABEL_QUERIES_SQL = """
SELECT dataset, label, idx,
       CASE WHEN seen = 0 AND description IS NOT NULL THEN description ELSE name END AS query
FROM label_knowledge WHERE label NOT IN ('delete', 'delete_all')
"""


def label_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered display names per corpus."""
    return L.label_display_names(Tables(spark, data_dir).label_knowledge)


LABEL_DISPLAY_NAMES_SQL = """
SELECT dataset, names, CAST(len(names) AS INTEGER) AS n FROM (
  SELECT dataset,
         coalesce(list(name ORDER BY idx) FILTER (WHERE label NOT IN ('delete', 'delete_all')),
                  []) AS names
  FROM label_knowledge GROUP BY dataset)
"""


def superclass_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test records per diagnostic superclass (test = fold 10)."""
    t = Tables(spark, data_dir)
    return L.superclass_counts_by_split(t.ptbxl_records, t.scp_statements)


SUPERCLASS_COUNTS_BY_SPLIT_SQL = f"""
WITH {_CODES_SQL},
cls AS (SELECT DISTINCT j.ecg_id, j.diagnostic_class AS class FROM j
        WHERE j.diagnostic = 1.0 AND j.diagnostic_class IS NOT NULL)
SELECT cls.class, CASE WHEN c.strat_fold = 10 THEN 'test' ELSE 'train' END AS split,
       count(*) AS n
FROM cls JOIN codes c USING (ecg_id) GROUP BY 1, 2
"""


def form_rhythm_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of records carrying a form or a rhythm statement."""
    t = Tables(spark, data_dir)
    return L.form_rhythm_reports(t.ptbxl_records, t.scp_statements)


FORM_RHYTHM_REPORTS_SQL = f"""
WITH {_CODES_SQL}
SELECT DISTINCT j.ecg_id, 'form' AS subset, c.report FROM j JOIN codes c USING (ecg_id)
WHERE j.form = 1.0
UNION ALL
SELECT DISTINCT j.ecg_id, 'rhythm' AS subset, c.report FROM j JOIN codes c USING (ecg_id)
WHERE j.rhythm = 1.0
"""


def label_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tuning report text from each study's labels and their knowledge."""
    t = Tables(spark, data_dir)
    return L.label_reports(t.study_labels, t.label_knowledge, "mimic")


LABEL_REPORTS_SQL = """
WITH v AS (SELECT list(label ORDER BY idx) AS labels,
                  list(description ORDER BY idx) AS descriptions
           FROM label_knowledge WHERE dataset = 'mimic'
             AND label NOT IN ('delete', 'delete_all'))
SELECT s.study_id,
  ' This electrocardiogram exists: ' || array_to_string(s.labels, ', ')
  || chr(10) || 'Background information: '
  || array_to_string(list_filter(list_transform(list_zip(v.labels, v.descriptions),
        lambda e: CASE WHEN list_contains(s.labels, e[1]) THEN e[2] END), lambda d: d IS NOT NULL), '. ')
  AS text
FROM study_labels s, v WHERE len(s.labels) > 0
"""


def ptbxl_label_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tuning text of every PTB-XL record: its report (newest good
    translation, else the German report) followed by the background
    knowledge of its statement codes."""
    from ecgframe.operators.translation import latest_good
    t = Tables(spark, data_dir)
    records = L.with_vocab(L.with_codes(t.ptbxl_records.select("ecg_id", "scp_codes", "report")),
                           t.label_knowledge, "ptbxl")
    staged = records.join(latest_good(t.translation_log), "ecg_id", "left")
    bg = L.background_text(F.col("_codes"), F.col("_vocab"))
    return staged.select("ecg_id", tx.report_with_background(
        F.coalesce("translation", "report"), bg).alias("text"))


PTBXL_LABEL_REPORTS_SQL = f"""
WITH {_PTBXL_VOCAB_SQL},
g AS (SELECT ecg_id, arg_max(target, (attempt, logged_at, log_id)) AS translation
      FROM translation_log
      WHERE target IS NOT NULL AND target <> '' AND target <> 'error' GROUP BY ecg_id),
b AS (SELECT r.ecg_id, array_to_string(list_filter(list_transform(
        list_zip(v.labels, v.descriptions),
        lambda e: CASE WHEN list_contains(r.codes, e[1]) THEN e[2] END),
        lambda d: d IS NOT NULL), '. ') AS bg FROM r, v)
SELECT p.ecg_id,
  CASE WHEN coalesce(g.translation, p.report) IS NULL
       THEN 'Background information: ' || b.bg
       ELSE ' This ECG is: ' || coalesce(g.translation, p.report) || chr(10)
            || 'Background information: ' || b.bg END AS text
FROM ptbxl_records p JOIN b USING (ecg_id) LEFT JOIN g USING (ecg_id)
"""


def cjk_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label descriptions written in Chinese."""
    from ecgframe.operators.knowledge import cjk_descriptions as find
    return find(Tables(spark, data_dir).label_knowledge)


CJK_DESCRIPTIONS_SQL = """
SELECT dataset, label, description FROM label_knowledge
WHERE regexp_matches(description, '[\\x{4E00}-\\x{9FFF}]')
"""


def pending_label_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels still lacking a description, with the prompt asking for one."""
    from ecgframe.operators.knowledge import pending_label_descriptions as pending
    return pending(Tables(spark, data_dir).label_knowledge)


PENDING_LABEL_DESCRIPTIONS_SQL = f"""
SELECT dataset, label, '{tx.EXPLAIN_PROMPT_PREFIX}' || name || '{tx.EXPLAIN_PROMPT_SUFFIX}'
  AS prompt
FROM label_knowledge
WHERE label NOT IN ('delete', 'delete_all')
  AND (description IS NULL OR regexp_matches(description, '^\\s*$'))
"""

