"""Report text jobs: machine statements and the translation log, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.functions import text as tx
from ecgframe.operators import translation as TR
from ecgframe.sources.tables import REPORT_LINES, Tables


def combine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine_reports row's statement lines joined into one report."""
    rows = Tables(spark, data_dir).machine_reports
    lines = tx.report_lines()
    return rows.select("study_id", "subject_id",
                       tx.combine_report_lines(lines).alias("report"),
                       tx.count_nonempty(lines).cast("int").alias("n_lines"))


_LINES_SQL = "[" + ", ".join(REPORT_LINES) + "]"

COMBINE_REPORT_LINES_SQL = f"""
WITH l AS (SELECT study_id, subject_id,
                  list_filter({_LINES_SQL}, lambda x: x IS NOT NULL AND x <> '') AS kept
           FROM machine_reports)
SELECT study_id, subject_id, array_to_string(kept, ', ') AS report,
       CAST(len(kept) AS INTEGER) AS n_lines FROM l
"""


def clean_machine_report(spark: SparkSession, data_dir: str, literal: bool = False
                         ) -> DataFrame:
    """Cleaned machine report per row that keeps at least one statement line."""
    rows = Tables(spark, data_dir).machine_reports
    text = tx.clean_machine_lines(tx.report_lines(), literal=literal)
    return rows.select("study_id", text.alias("text")).filter(F.col("text").isNotNull())


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _whole_word_sql(expr: str, word: str, replacement: str) -> str:
    """Replace ``word`` where no letter touches it. Without look-behind the
    separators are captured and put back; a second pass catches words that
    shared a separator with a replaced one."""
    pattern = "(^|[^\\p{L}])" + "".join(
        "\\" + ch if not ch.isalnum() else ch for ch in word) + "([^\\p{L}]|$)"
    once = f"regexp_replace({expr}, '{pattern}', '\\1{replacement}\\2', 'g')"
    return f"regexp_replace({once}, '{pattern}', '\\1{replacement}\\2', 'g')"


def clean_machine_text_sql(table: str = "machine_reports") -> str:
    """SQL of (study_id, text) for rows keeping at least one statement line."""
    notices = " OR ".join(f"contains(x, {_sql_text(n)})" for n in tx.MACHINE_NOTICES)
    text = "lower(array_to_string(kept, ' '))"
    for deco in tx.REPORT_DECORATIONS:
        text = f"replace({text}, {_sql_text(deco)}, '')"
    for abbr, full in tx.ABBREVIATIONS:
        text = _whole_word_sql(text, abbr, full)
    return f"""
SELECT study_id, {text} AS text FROM (
  SELECT study_id, list_filter({_LINES_SQL}, lambda x: x IS NOT NULL AND NOT ({notices})) AS kept
  FROM {table}) WHERE len(kept) > 0
"""


CLEAN_MACHINE_REPORT_SQL = clean_machine_text_sql()


def clean_translated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed clean-up replacements applied to every usable logged translation."""
    return TR.clean_translated_reports(Tables(spark, data_dir).translation_log)


CLEAN_TRANSLATED_REPORT_SQL = """
SELECT log_id, min(ecg_id) AS ecg_id,
  min(replace(replace(replace(replace(replace(replace(target, 'ekg', 'ecg'), 'normales ', ''),
      '4.46 ', ''), 'unconfirmed report', ''), 'unconfirmed', ''), ' age undetermined', ''))
  AS text
FROM translation_log WHERE target IS NOT NULL AND target <> 'error' GROUP BY log_id
"""


def repair_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged answer repaired, with the ones to translate again flagged."""
    return TR.repair_translations(Tables(spark, data_dir).translation_log)


# Unicode white space as Java's (?U)\s sees it, for word counts in SQL.
_WS = "\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"


def _words_sql(expr: str) -> str:
    return f"coalesce(len(regexp_extract_all({expr}, '[^{_WS}]+')), 0)"


REPAIR_TRANSLATION_SQL = f"""
WITH d AS (SELECT DISTINCT log_id, ecg_id, attempt, source, target FROM translation_log),
f AS (SELECT *, replace(replace(target, chr(10) || chr(9), ''), chr(10), '') AS t FROM d),
w AS (SELECT *, {_words_sql('source')} AS ws, {_words_sql('t')} AS wt,
             position('Translation: ' IN t) AS mpos FROM f),
m AS (SELECT *, CASE WHEN mpos > 0 THEN
         CASE WHEN substr(t, 1, mpos - 1) = ''
                   OR {_words_sql('substr(t, 1, mpos - 1)')} <= ws / 2.0
              THEN substr(t, mpos + 13) ELSE substr(t, 1, mpos - 1) END END AS fix
      FROM w)
SELECT log_id, ecg_id, attempt,
  CASE WHEN target IS NULL OR target = 'error' THEN NULL
       WHEN ws >= 2 * wt AND mpos > 0 THEN fix
       WHEN ws >= 2 * wt THEN t
       WHEN contains(t, 'I''m sorry') THEN ''
       WHEN mpos > 0 THEN fix
       WHEN contains(t, '(The report indicates that the patient')
         THEN rtrim(substr(t, 1, position('(The report indicates that the patient' IN t) - 1),
                    ' ')
       ELSE t END AS repaired,
  CASE WHEN target IS NULL OR target = 'error' THEN 'failed'
       WHEN ws >= 2 * wt AND mpos > 0 THEN 'ok'
       WHEN ws >= 2 * wt THEN 'retry'
       WHEN contains(t, 'I''m sorry') THEN 'refused'
       ELSE 'ok' END AS status
FROM m
"""


def suspect_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and too-short / too-compressed flags per logged answer."""
    return TR.suspect_translations(Tables(spark, data_dir).translation_log)


SUSPECT_TRANSLATION_SQL = f"""
WITH d AS (SELECT DISTINCT log_id, source,
                  CASE WHEN target = 'error' THEN NULL ELSE target END AS target
           FROM translation_log),
w AS (SELECT log_id, CAST({_words_sql('source')} AS INTEGER) AS source_words,
             CAST({_words_sql('target')} AS INTEGER) AS target_words FROM d)
SELECT log_id, source_words, target_words, target_words < 4 AS too_short,
       source_words >= 2 * target_words AS too_compressed FROM w
"""


def latest_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PTB-XL record with its newest good translation."""
    t = Tables(spark, data_dir)
    return TR.latest_translation(t.ptbxl_records, t.translation_log)


LATEST_TRANSLATION_SQL = """
WITH g AS (SELECT ecg_id, arg_max(target, (attempt, logged_at, log_id)) AS translation
           FROM translation_log
           WHERE target IS NOT NULL AND target <> '' AND target <> 'error' GROUP BY ecg_id)
SELECT r.ecg_id, r.report, g.translation,
       CASE WHEN g.translation IS NOT NULL THEN 'translated' ELSE 'missing' END AS status
FROM ptbxl_records r LEFT JOIN g USING (ecg_id)
"""


def pending_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records still needing a translation, with the prompt and next attempt."""
    t = Tables(spark, data_dir)
    return TR.pending_translations(t.ptbxl_records, t.translation_log).select(
        "ecg_id", "prompt", "attempt")


PENDING_TRANSLATIONS_SQL = f"""
WITH done AS (SELECT DISTINCT ecg_id FROM translation_log
              WHERE target IS NOT NULL AND target <> '' AND target <> 'error'),
a AS (SELECT ecg_id, max(attempt) AS last FROM translation_log GROUP BY ecg_id)
SELECT r.ecg_id, '{tx.TRANSLATION_PROMPT_PREFIX}' || r.report AS prompt,
       CAST(coalesce(a.last, 0) + 1 AS INTEGER) AS attempt
FROM ptbxl_records r LEFT JOIN a USING (ecg_id)
WHERE r.report IS NOT NULL AND r.ecg_id NOT IN (SELECT ecg_id FROM done)
"""
