"""End-to-end dataset jobs: record catalogs, labelled training sets, signal/text
pairs and training examples, each written where later jobs read it.

Labels, splits and texts are settled on narrow metadata first; wide signals
are joined in last and only where the output needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecgframe.functions import codes as K
from ecgframe.functions import text as tx
from ecgframe.functions.signal import is_finite, sanitize
from ecgframe.operators import labels as L
from ecgframe.operators.arrays import each_element
from ecgframe.operators import splits as S
from ecgframe.operators import translation as TR
from ecgframe.operators.lookup import map_each, small_side
from ecgframe.operators.ranking import exact_rank, hash_rank
from ecgframe.session import output_dir, scratch_path
from ecgframe.sources import headers as H
from ecgframe.sources.tables import Tables, table_path

SPLIT_SEED = 42
# Narrow per-record metadata up to this many rows is broadcast to the signals.
MAX_BROADCAST_RECORDS = 100_000


def written(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back, so the
    result is what was stored and later steps start from the table, not from
    the lineage that built it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def eight_one_one(df: DataFrame, keys: list[str], seed: int = SPLIT_SEED,
                  split_col: str = "split") -> DataFrame:
    """test = ceil(n/10) records, val = ceil((n - test)/9), train the rest;
    membership by seeded hash, exact in integer arithmetic. The ranking reads its
    rows twice, so they are stored first instead of being computed again."""
    stored = written(df, scratch_path(df.sparkSession, "unsplit"))
    ranked = hash_rank(stored, seed, keys)
    n = F.col("_n")
    n_test = F.floor((n + 9) / 10)
    n_val = F.floor((n - n_test + 8) / 9)
    return (ranked.withColumn(split_col, S.three_way_split(F.col("_rank"), n_test, n_val))
            .drop("_rank", "_n"))


# ------------------------------------------------------------- WFDB headers

def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate, lead names, gains and comment fields of every header."""
    headers = H.read_header_files(spark, table_path(data_dir, "header_files"))
    return H.parse_headers(headers)


def _header_comments(headers: DataFrame) -> DataFrame:
    return headers.select(H.record_name("path").alias("record"),
                          H.comments(H.header_lines("content")).alias("_cm"))


def prefer_names(terms: DataFrame, preferred: DataFrame) -> DataFrame:
    """``terms`` (code, name) with the names of ``preferred`` in place of their own;
    codes that only ``preferred`` has are added."""
    code = F.trim("code").alias("code")
    own = terms.select(code, "name").join(preferred.select(code).distinct(), "code", "left_anti")
    return own.unionByName(preferred.select(code, "name"))


def _code_names(snomed_terms: DataFrame, normalise: bool = False) -> DataFrame:
    """SNOMED code -> name as (key, value), unique keys; with ``normalise``
    codes lose their leading zeros like record codes do (first name wins)."""
    code = F.trim("code")
    if normalise:
        code = K.strip_leading_zeros(code)
    return (snomed_terms.select(code.alias("key"), "name")
            .groupBy("key").agg(F.min("name").alias("value")))


def build_chapman_catalog(headers: DataFrame, snomed_terms: DataFrame) -> DataFrame:
    """(record, age, sex, codes, report, strat_fold) from header texts.

    Codes are kept as written, in order with repeats; the report names each
    code (the code itself when unknown); strat_fold is the record's position
    in binary order, mod 10.
    """
    cm = F.col("_cm")
    rows = _header_comments(headers).select(
        "record",
        F.when(F.size(cm) >= 1, H.comment_value(cm[0], "Age:")).try_cast("int").alias("age"),
        F.when(F.size(cm) >= 2, H.comment_value(cm[1], "Sex:")).alias("sex"),
        F.when(F.size(cm) >= 3, K.split_code_text(H.comment_value(cm[2], "Dx:")))
        .otherwise(F.array().cast("array<string>")).alias("codes"))
    named = map_each(rows, "codes", _code_names(snomed_terms), "_names")
    ranked = exact_rank(named.select("record"), ["record"], "_pos")
    return (named.join(ranked, "record")
            .select("record", "age", "sex", "codes",
                    F.array_join("_names", " ").alias("report"),
                    F.pmod(F.col("_pos"), F.lit(10)).cast("int").alias("strat_fold")))


def chapman_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    names: DataFrame | None = None) -> DataFrame:
    """Record catalog of the Chapman-Shaoxing headers, written as a table. ``names``
    (code, name) are used in reports before those of the code table."""
    t = Tables(spark, data_dir)
    headers = H.read_header_files(spark, table_path(data_dir, "header_files"))
    terms = t.snomed_terms if names is None else prefer_names(t.snomed_terms, names)
    catalog = build_chapman_catalog(headers, terms)
    target = out_dir or output_dir(spark, "chapman_catalog")
    return written(catalog, f"{target}/catalog")


def build_shaoxing_labelled(headers: DataFrame, snomed_terms: DataFrame,
                            min_records: int = 100, seed: int = SPLIT_SEED) -> DataFrame:
    """Records with their frequent SNOMED codes (as a sorted set), code names,
    report and an 8:1:1 split."""
    cm = F.col("_cm")
    rows = _header_comments(headers).select(
        "record",
        F.when(F.size(cm) >= 3, K.normalized_code_set(H.comment_value(cm[2], "Dx:")))
        .otherwise(F.array().cast("array<string>")).alias("codes"))
    frequent = (each_element(rows, "codes", "label").groupBy("label")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_records))
    kept = L.keep_listed(rows, "codes", frequent, "_kept")
    kept = kept.filter(F.size("_kept") > 0).select("record", F.col("_kept").alias("codes"))
    named = map_each(kept, "codes", _code_names(snomed_terms, normalise=True), "names")
    labelled = named.select("record", "codes", "names",
                            F.array_join("names", " ").alias("report"))
    return eight_one_one(labelled, ["record"], seed)


def shaoxing_labelled(spark: SparkSession, data_dir: str, min_records: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    """Frequent-code labelled Shaoxing records, written per split."""
    t = Tables(spark, data_dir)
    headers = H.read_header_files(spark, table_path(data_dir, "header_files"))
    labelled = build_shaoxing_labelled(headers, t.snomed_terms, min_records)
    target = out_dir or output_dir(spark, "shaoxing_labelled")
    return written(labelled, f"{target}/labelled", ("split",)).select(
        "record", "codes", "names", "report", "split")


# ------------------------------------------------------------------- MIMIC

def build_mimic_text_pairs(studies: DataFrame, machine_reports: DataFrame,
                           n_test: int = 5000, n_val: int = 5000) -> DataFrame:
    """(study_id, path, split, text): hold-out split by file number and pool
    position, then one cleaned machine report per statement row."""
    distinct = studies.select("study_id", "file_name", "path").dropDuplicates(["study_id"])
    split = S.tail_holdout(distinct, n_test, n_val)
    text = tx.clean_machine_lines(tx.report_lines())
    reports = machine_reports.select("study_id", text.alias("text")).filter(
        F.col("text").isNotNull())
    # Report texts take far more memory than their files suggest: without the hint, all may be broadcast.
    return split.join(reports.hint("merge"), "study_id").select("study_id", "path", "split", "text")


def mimic_text_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """MIMIC (record path, cleaned report) pairs, written partitioned by split."""
    t = Tables(spark, data_dir)
    pairs = build_mimic_text_pairs(t.ecg_studies, t.machine_reports)
    target = out_dir or output_dir(spark, "mimic_text_pairs")
    return written(pairs, f"{target}/pairs", ("split",)).select(
        "study_id", "path", "split", "text")


def mimic_labelled_sql(min_count: int = 2000) -> str:
    lines = "[" + ", ".join(f"report_{i}" for i in range(18)) + "]"
    return f"""
WITH c AS (SELECT list(label) AS frequent FROM (
             SELECT label FROM (SELECT unnest(labels) AS label FROM study_labels)
             GROUP BY label HAVING count(*) >= {int(min_count)})),
k AS (SELECT study_id, subject_id,
             list_filter(labels, lambda x: list_contains(coalesce(c.frequent, []), x)) AS kept
      FROM study_labels, c),
j AS (SELECT k.study_id, k.subject_id, k.kept AS labels,
             array_to_string(list_filter({lines}, lambda x: x IS NOT NULL AND x <> ''), ', ')
             AS report
      FROM k JOIN machine_reports m ON k.subject_id = m.subject_id AND k.study_id = m.study_id
      WHERE len(k.kept) > 0),
p AS (SELECT subject_id,
             row_number() OVER (ORDER BY md5('42:' || CAST(subject_id AS VARCHAR)), subject_id)
             - 1 AS rk, count(*) OVER () AS n
      FROM (SELECT DISTINCT subject_id FROM j))
SELECT j.study_id, j.subject_id, j.labels, j.report,
       CASE WHEN rk < floor(n * 0.9) THEN 'train' WHEN rk < floor(n * 0.95) THEN 'val'
            ELSE 'test' END AS split
FROM j JOIN p USING (subject_id)
"""


MIMIC_LABELLED_SQL = mimic_labelled_sql()


def mimic_labelled(spark: SparkSession, data_dir: str, min_count: int = 2000,
                   seed: int = SPLIT_SEED, out_dir: str | None = None) -> DataFrame:
    """Frequent labels per study joined to the combined machine report, split
    90/5/5 by patient; the patient manifest and the per-split tables are written."""
    t = Tables(spark, data_dir)
    pruned = L.prune_rare_labels(t.study_labels.select("study_id", "subject_id", "labels"),
                                 min_count)
    reports = t.machine_reports.select(
        "study_id", "subject_id", tx.combine_report_lines(tx.report_lines()).alias("report"))
    joined = pruned.join(reports, ["subject_id", "study_id"]).select(
        "study_id", "subject_id", F.col("kept").alias("labels"), "report")
    target = out_dir or output_dir(spark, "mimic_labelled")
    joined = written(joined, f"{target}/unsplit")  # read for the patients and for the rows
    manifest = written(S.patient_split_manifest(joined, seed, 0.9, 0.95, "subject_id"),
                        f"{target}/patient_splits")
    labelled = joined.join(manifest, "subject_id").select(
        "study_id", "subject_id", "labels", "report", "split")
    return written(labelled, f"{target}/labelled", ("split",)).select(
        "study_id", "subject_id", "labels", "report", "split")


# ------------------------------------------------------------------ PTB-XL

def translated_text(records: DataFrame, log: DataFrame, carry: tuple[str, ...] = ()
                    ) -> DataFrame:
    """(ecg_id, *carry, text): newest good translation, else the German
    report, else ''. ``carry`` names record columns kept alongside."""
    good = TR.latest_good(log)
    return (records.select("ecg_id", "report", *carry).join(good, "ecg_id", "left")
            .select("ecg_id", *carry,
                    F.coalesce("translation", "report", F.lit("")).alias("text")))


def build_ptbxl_labelled(records: DataFrame, statements: DataFrame, log: DataFrame,
                         task: str, min_samples: int = 0, seed: int = SPLIT_SEED
                         ) -> DataFrame:
    labels = L.task_labels(records.select("ecg_id", "scp_codes"), statements, task)
    if task != "diagnostic":
        labels = L.prune_by_record_frequency(labels, min_samples)
    labelled = labels.filter(F.size("labels") > 0)
    with_text = labelled.join(translated_text(records, log), "ecg_id")
    return eight_one_one(with_text, ["ecg_id"], seed).select("ecg_id", "labels", "text",
                                                             "split")


PTBXL_LABELLED_SQL = """
WITH codes AS (SELECT ecg_id, report,
                      json_keys(CAST(replace(scp_codes, '''', '"') AS JSON)) AS codes
               FROM ptbxl_records),
rc AS (SELECT ecg_id, unnest(codes) AS code FROM codes),
sup AS (SELECT rc.ecg_id, list_sort(list_distinct(list(s.diagnostic_class))) AS labels
        FROM rc JOIN scp_statements s USING (code)
        WHERE s.diagnostic = 1.0 AND s.diagnostic_class IS NOT NULL GROUP BY rc.ecg_id),
g AS (SELECT ecg_id, arg_max(target, (attempt, logged_at, log_id)) AS translation
      FROM translation_log
      WHERE target IS NOT NULL AND target <> '' AND target <> 'error' GROUP BY ecg_id),
l AS (SELECT c.ecg_id, sup.labels, coalesce(g.translation, c.report, '') AS text
      FROM codes c JOIN sup USING (ecg_id) LEFT JOIN g USING (ecg_id)),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(ecg_id AS VARCHAR)), ecg_id) - 1
             AS rk, count(*) OVER () AS n FROM l),
s AS (SELECT *, (n + 9) // 10 AS nt FROM r)
SELECT ecg_id, labels, text,
       CASE WHEN rk < nt THEN 'test' WHEN rk < nt + (n - nt + 8) // 9 THEN 'val'
            ELSE 'train' END AS split
FROM s
"""


def ptbxl_labelled(spark: SparkSession, data_dir: str, task: str = "superdiagnostic",
                   min_samples: int = 0, out_dir: str | None = None) -> DataFrame:
    """One label task of PTB-XL with translated text and an 8:1:1 split,
    written per split."""
    t = Tables(spark, data_dir)
    out = build_ptbxl_labelled(t.ptbxl_records, t.scp_statements, t.translation_log, task,
                               min_samples)
    target = out_dir or output_dir(spark, f"ptbxl_labelled_{task}")
    return written(out, f"{target}/labelled", ("split",)).select(
        "ecg_id", "labels", "text", "split")


def examples_from(waveforms: DataFrame, records: DataFrame, knowledge: DataFrame,
                  max_broadcast: int = MAX_BROADCAST_RECORDS) -> DataFrame:
    """(ecg_id, signal, labels, target, text) from DataFrames.

    Labels, targets and texts are computed on the narrow record table; the
    signal table is joined last. The narrow side is broadcast when its row
    count is checked to be at most ``max_broadcast``; beyond that the join
    shuffles, unless both inputs are tables bucketed by ecg_id into the same
    number of buckets (``sources.bucketed``), in which case neither side moves.
    """
    codes, vocab = F.col("_codes"), F.col("_vocab")
    staged = L.with_vocab(L.with_codes(records.select("ecg_id", "scp_codes", "report")),
                          knowledge, "ptbxl")
    narrow = staged.select(
        "ecg_id", F.array_sort(F.array_distinct(codes)).alias("labels"),
        L.multi_hot(codes, vocab).alias("target"),
        tx.augment_report(F.col("report"), L.background_text(codes, vocab)).alias("text"))
    signals = waveforms.filter(F.col("signal").isNotNull()).select(
        "ecg_id", sanitize("signal").alias("signal"))
    return signals.join(small_side(narrow, max_broadcast), "ecg_id").select(
        "ecg_id", "signal", "labels", "target", "text")


def _ptbxl_vocab_sql() -> str:
    from ecgframe.plans.labels import _PTBXL_VOCAB_SQL
    return _PTBXL_VOCAB_SQL


BUILD_EXAMPLES_SQL = f"""
WITH {_ptbxl_vocab_sql()},
x AS (SELECT r.ecg_id, r.codes, p.report,
        array_to_string(list_filter(list_transform(list_zip(v.labels, v.descriptions),
          lambda e: CASE WHEN list_contains(r.codes, e[1]) THEN e[2] END),
          lambda d: d IS NOT NULL), '. ') AS bg,
        list_transform(v.labels, lambda l: CASE WHEN list_contains(r.codes, l) THEN 1 ELSE 0 END)
          AS target
      FROM r, v JOIN ptbxl_records p ON TRUE WHERE p.ecg_id = r.ecg_id)
SELECT w.ecg_id,
  list_transform(w.signal, lambda l: list_transform(l, lambda s:
    CASE WHEN isfinite(s) THEN s ELSE CAST(0 AS FLOAT) END)) AS signal,
  list_sort(list_distinct(x.codes)) AS labels, x.target,
  CASE WHEN x.report IS NULL THEN ''
       WHEN x.bg <> '' THEN ' This ECG is: ' || x.report || chr(10)
                            || 'Background information: ' || x.bg
       ELSE ' This ECG is: ' || x.report END AS text
FROM waveforms w JOIN x USING (ecg_id) WHERE w.signal IS NOT NULL
"""


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(signal, labels, multi-hot target, knowledge text) for every record that
    has a readable waveform."""
    t = Tables(spark, data_dir)
    return examples_from(t.waveforms, t.ptbxl_records, t.label_knowledge)


# ------------------------------------------------------------------ corpus

def build_text_corpus(t: Tables) -> DataFrame:
    """(dataset, record, split, text, ecg_id) of three corpora; ecg_id is null outside of PTB-XL."""
    none = F.lit(None).cast("bigint").alias("ecg_id")
    mimic = build_mimic_text_pairs(t.ecg_studies, t.machine_reports).select(
        F.lit("mimic").alias("dataset"), F.col("path").alias("record"), "split", "text", none)
    ptb = (translated_text(t.ptbxl_records, t.translation_log, ("filename_hr", "strat_fold"))
           .select(F.lit("ptbxl").alias("dataset"), F.col("filename_hr").alias("record"),
                   F.when(F.col("strat_fold") == 10, "test").otherwise("train").alias("split"),
                   tx.clean_translated_report("text").alias("text"), "ecg_id"))
    chapman = (build_chapman_catalog(t.header_files, t.snomed_terms).filter(F.col("report") != "")
               .select(F.lit("chapman").alias("dataset"), "record",
                       F.when(F.col("strat_fold") == 9, "test").otherwise("train")
                       .alias("split"), F.col("report").alias("text"), none))
    return mimic.unionByName(ptb).unionByName(chapman)


def text_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None
                ) -> DataFrame:
    """Signal/text pairs of three corpora with evaluation pairs, tagged by
    corpus and split, written partitioned by both."""
    corpus = build_text_corpus(Tables(spark, data_dir)).drop("ecg_id")
    target = out_dir or output_dir(spark, "text_corpus")
    return written(corpus, f"{target}/corpus", ("dataset", "split")).select(
        "dataset", "record", "split", "text")


# ------------------------------------------------------------------ runs

RUN_LINE_SCHEMA = "epoch: double, val_auc: double"


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs of each run whose validation AUC is above 0 and above that of every earlier epoch.

    Lines that aren't a single JSON object with a finite epoch and AUC are skipped."""
    log = Tables(spark, data_dir).run_log
    # As the only item of a list, an object can't be followed by other text.
    items = F.from_json(F.when(F.trim("line").startswith("{"), F.concat(F.lit("["), "line", F.lit("]"))),
                        f"array<struct<{RUN_LINE_SCHEMA}>>")
    parsed = log.select("run_id", "line_no", items.alias("_items")).filter(F.size("_items") == 1).select(
        "run_id", "line_no", F.col("_items")[0].alias("j"))
    epochs = (parsed.filter(is_finite(F.col("j.epoch")) & is_finite(F.col("j.val_auc")))
              .groupBy("run_id", F.col("j.epoch").cast("int").alias("epoch"))
              .agg(F.max_by("j.val_auc", "line_no").alias("val_auc")))
    # A run holds tens to hundreds of epochs, so one run per window partition is bounded.
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = F.coalesce(F.max("val_auc").over(earlier), F.lit(0.0))
    return (epochs.withColumn("_prior", prior).filter(F.col("val_auc") > F.col("_prior"))
            .select("run_id", "epoch", "val_auc"))


BEST_EPOCHS_SQL = """
WITH p AS (SELECT run_id, line_no,
             TRY_CAST(json_extract(line, '$.epoch') AS DOUBLE) AS epoch,
             TRY_CAST(json_extract(line, '$.val_auc') AS DOUBLE) AS val_auc
           FROM run_log WHERE json_valid(line) AND starts_with(trim(line), '{')
             AND json_type(line, '$.epoch') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND json_type(line, '$.val_auc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
e AS (SELECT run_id, CAST(epoch AS INTEGER) AS epoch, arg_max(val_auc, line_no) AS val_auc
      FROM p WHERE epoch IS NOT NULL AND val_auc IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, coalesce(max(val_auc) OVER (PARTITION BY run_id ORDER BY epoch
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior FROM e)
SELECT run_id, epoch, val_auc FROM w WHERE val_auc > prior
"""


# ------------------------------------------------------------ wave reports

def ptbxl_wave_reports(spark: SparkSession, data_dir: str, style: str = "plain") -> DataFrame:
    """Each PTB-XL record with a readable waveform: its translated report
    (newest good translation, else the German report, else '') with the
    record's eight measured wave features appended as text.

    Beats are measured on the signal table; only the narrow feature row per
    record meets the record metadata, so no signal is shuffled.
    """
    from ecgframe.operators import beats as B
    t = Tables(spark, data_dir)
    keys = t.ptbxl_records.select("ecg_id")
    features = B.wave_features(keys, t.waveforms).filter(F.col("wave_text").isNotNull())
    texts = translated_text(t.ptbxl_records, t.translation_log)
    joined = texts.join(features.select("ecg_id", "wave_text", "wave_status"), "ecg_id")
    return joined.select("ecg_id", tx.append_wave_text("text", F.col("wave_text"), style)
                         .alias("text"), "wave_text", "wave_status")


# -------------------------------------------------- SQL statements of results

def _holdout_split_sql(n_test: int = 5000, n_val: int = 5000) -> str:
    return f"""
studies AS (SELECT study_id, min(file_name) AS file_name, min(path) AS path
            FROM ecg_studies GROUP BY study_id),
pool AS (SELECT study_id, row_number() OVER (ORDER BY study_id DESC) - 1 AS from_end
         FROM studies WHERE file_name % 10 = 0),
split_studies AS (
  SELECT s.study_id, s.path,
         CASE WHEN s.file_name % 10 > 0 THEN 'train' WHEN p.from_end < {n_test} THEN 'test'
              WHEN p.from_end < {n_test + n_val} THEN 'val' ELSE 'train' END AS split
  FROM studies s LEFT JOIN pool p USING (study_id))"""


def _mimic_pairs_sql() -> str:
    from ecgframe.plans.reports import clean_machine_text_sql
    return f"""{_holdout_split_sql()},
texts AS ({clean_machine_text_sql()}),
pairs AS (SELECT sp.study_id, sp.path, sp.split, t.text
          FROM split_studies sp JOIN texts t USING (study_id))"""


MIMIC_TEXT_PAIRS_SQL = f"WITH {_mimic_pairs_sql()}\nSELECT * FROM pairs"

# Header comments: lines starting with '#', CR before a line end ignored.
_HEADER_SQL = r"""
h AS (SELECT path, regexp_replace(path, '\.hea$', '') AS record,
             string_split(regexp_replace(content, '\r(\n|$)', '\1', 'g'), chr(10)) AS lines
      FROM header_files),
hc AS (SELECT *, list_transform(list_filter(lines, lambda l: starts_with(l, '#')),
                                lambda l: trim(substr(l, 2))) AS cm FROM h)"""

READ_HEADERS_SQL = "WITH " + _HEADER_SQL + r""",
f AS (SELECT *, regexp_split_to_array(trim(lines[1]), '[ \t]+') AS rec FROM hc),
g AS (SELECT *, list_slice(lines, 2, 1 + greatest(coalesce(TRY_CAST(rec[2] AS INTEGER), 0), 0))
             AS sig FROM f)
SELECT path, TRY_CAST(rec[3] AS INTEGER) AS fs, TRY_CAST(rec[4] AS INTEGER) AS n_samples,
  list_transform(sig, lambda l: regexp_split_to_array(trim(l), '[ \t]+')[-1]) AS lead_names,
  list_transform(sig, lambda l: TRY_CAST(regexp_extract(
      coalesce(regexp_split_to_array(trim(l), '[ \t]+')[3], ''), '^([^/(]*)', 1) AS DOUBLE))
    AS gains,
  cm AS comments,
  CASE WHEN len(cm) >= 1 THEN trim(substr(cm[1], 6)) END AS age_text,
  CASE WHEN len(cm) >= 2 THEN trim(substr(cm[2], 6)) END AS sex,
  CASE WHEN len(cm) >= 3 THEN replace(trim(substr(cm[3], 5)), ',', ';') ELSE '' END
    AS codes_text
FROM g
"""


def _after(comment: str, tag: str) -> str:
    return (f"CASE WHEN position('{tag}' IN {comment}) > 0 THEN "
            f"trim(substr({comment}, position('{tag}' IN {comment}) + {len(tag)})) END")


_CHAPMAN_SQL = _HEADER_SQL + f""",
parsed AS (
  SELECT record,
    CASE WHEN len(cm) >= 1 THEN TRY_CAST({_after('cm[1]', 'Age:')} AS INTEGER) END AS age,
    CASE WHEN len(cm) >= 2 THEN {_after('cm[2]', 'Sex:')} END AS sex,
    CASE WHEN len(cm) >= 3 THEN list_filter(list_transform(
           regexp_split_to_array(coalesce({_after('cm[3]', 'Dx:')}, ''), '[,;]'),
           lambda p: trim(p)), lambda p: p <> '') ELSE [] END AS codes
  FROM hc),
terms AS (SELECT trim(code) AS code, min(name) AS name FROM snomed_terms GROUP BY 1),
named AS (
  SELECT e.record, string_agg(coalesce(t.name, e.code), ' ' ORDER BY e.pos) AS report
  FROM (SELECT record, unnest(codes) AS code, generate_subscripts(codes, 1) AS pos
        FROM parsed) e
  LEFT JOIN terms t USING (code) GROUP BY e.record),
catalog AS (
  SELECT p.record, p.age, p.sex, p.codes, coalesce(n.report, '') AS report,
         CAST((row_number() OVER (ORDER BY p.record) - 1) % 10 AS INTEGER) AS strat_fold
  FROM parsed p LEFT JOIN named n USING (record))"""

CHAPMAN_CATALOG_SQL = f"WITH {_CHAPMAN_SQL}\nSELECT * FROM catalog"


def shaoxing_labelled_sql(min_records: int = 100) -> str:
    zeros = "CASE WHEN ltrim(p, '0') = '' AND p <> '' THEN '0' ELSE ltrim(p, '0') END"
    return "WITH " + _HEADER_SQL + f""",
parsed AS (
  SELECT record,
    CASE WHEN len(cm) >= 3 THEN list_sort(list_distinct(list_transform(list_filter(
           list_transform(regexp_split_to_array(coalesce({_after('cm[3]', 'Dx:')}, ''),
                                                '[,;]'), lambda p: trim(p)),
           lambda p: p <> ''), lambda p: {zeros}))) ELSE [] END AS codes
  FROM hc),
freq AS (SELECT list(code) AS frequent FROM (
           SELECT code FROM (SELECT unnest(codes) AS code FROM parsed) GROUP BY code
           HAVING count(*) > {int(min_records)})),
kept AS (SELECT record, list_filter(codes, lambda c: list_contains(coalesce(freq.frequent, []), c))
                AS codes FROM parsed, freq),
terms AS (SELECT p AS code, min(name) AS name FROM (
            SELECT {zeros.replace('p', 'trim(code)')} AS p, name FROM snomed_terms) GROUP BY 1),
named AS (
  SELECT e.record, list(coalesce(t.name, e.code) ORDER BY e.pos) AS names
  FROM (SELECT record, unnest(codes) AS code, generate_subscripts(codes, 1) AS pos
        FROM kept WHERE len(codes) > 0) e
  LEFT JOIN terms t USING (code) GROUP BY e.record),
l AS (SELECT k.record, k.codes, n.names, array_to_string(n.names, ' ') AS report
      FROM kept k JOIN named n USING (record)),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || record), record) - 1 AS rk,
             count(*) OVER () AS n FROM l),
s AS (SELECT *, (n + 9) // 10 AS nt FROM r)
SELECT record, codes, names, report,
       CASE WHEN rk < nt THEN 'test' WHEN rk < nt + (n - nt + 8) // 9 THEN 'val'
            ELSE 'train' END AS split
FROM s
"""


SHAOXING_LABELLED_SQL = shaoxing_labelled_sql()

TEXT_CORPUS_SQL = f"""
WITH {_mimic_pairs_sql()}, {_CHAPMAN_SQL},
good AS (SELECT ecg_id, arg_max(target, (attempt, logged_at, log_id)) AS translation
         FROM translation_log
         WHERE target IS NOT NULL AND target <> '' AND target <> 'error' GROUP BY ecg_id)
SELECT 'mimic' AS dataset, path AS record, split, text FROM pairs
UNION ALL
SELECT 'ptbxl', p.filename_hr, CASE WHEN p.strat_fold = 10 THEN 'test' ELSE 'train' END,
  replace(replace(replace(replace(replace(replace(
    coalesce(g.translation, p.report, ''), 'ekg', 'ecg'), 'normales ', ''), '4.46 ', ''),
    'unconfirmed report', ''), 'unconfirmed', ''), ' age undetermined', '')
FROM ptbxl_records p LEFT JOIN good g USING (ecg_id)
UNION ALL
SELECT 'chapman', record, CASE WHEN strat_fold = 9 THEN 'test' ELSE 'train' END, report
FROM catalog WHERE report <> ''
"""
