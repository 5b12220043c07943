"""Report text as Column expressions: machine statements, translations, prompts.

All rules run inside the JVM (``replace``, ``regexp_replace``, higher-order
array functions), so text clean-up stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecgframe.sources.tables import REPORT_LINES

# Machine notices that mark a statement line as not describing the ECG itself
# (data quality, lead reversal, paediatric criteria, unknown sex, pacer
# detection). "conduction defect" is a real finding but was filtered the same
# way; pass another list to keep it.
MACHINE_NOTICES = (
    "--- Warning: Data quality may affect interpretation ---",
    "--- Recording unsuitable for analysis - please repeat ---",
    "Analysis error",
    "conduction defect",
    "*** report made without knowing patient's sex ***",
    "--- Suspect arm lead reversal",
    "--- Possible measurement error ---",
    "--- Pediatric criteria used ---",
    "--- Suspect limb lead reversal",
    "-------------------- Pediatric ECG interpretation --------------------",
    "Lead(s) unsuitable for analysis:",
    "LEAD(S) UNSUITABLE FOR ANALYSIS:",
    "PACER DETECTION SUSPENDED DUE TO EXTERNAL NOISE-REVIEW ADVISED",
    "Pacer detection suspended due to external noise-REVIEW ADVISED",
)

# Decorations deleted from lower-cased machine reports, in order.
REPORT_DECORATIONS = ("---", "***", " - age undetermined")

# Abbreviation expansions for lower-cased machine reports, in order.
ABBREVIATIONS = (
    ("rbbb", "right bundle branch block"),
    ("lbbb", "left bundle branch block"),
    ("lvh", "left ventricle hypertrophy"),
    ("mi", "myocardial infarction"),
    ("lafb", "left anterior fascicular block"),
    ("pvc(s)", "ventricular premature complex"),
    ("pvcs", "ventricular premature complex"),
    ("pac(s)", "atrial premature complex"),
    ("pacs", "atrial premature complex"),
)
# The literal (substring) mode reproduces the historical output, in which the
# left bundle branch block abbreviation expanded to "light bundle branch block".
LITERAL_ABBREVIATIONS = tuple(
    (a, "light bundle branch block" if a == "lbbb" else b) for a, b in ABBREVIATIONS)

# Replacements applied to translated PTB-XL reports, in order (case-sensitive).
TRANSLATED_REPORT_FIXES = (
    ("ekg", "ecg"),
    ("normales ", ""),
    ("4.46 ", ""),
    ("unconfirmed report", ""),
    ("unconfirmed", ""),
    (" age undetermined", ""),
)

TRANSLATION_PROMPT_PREFIX = (
    "Help me translate the medical report from German into English. Please directly "
    "tell me the translation result, no other explanatory words. The origin medical "
    "report is: ")
EXPLAIN_PROMPT_PREFIX = ("I want you to play the role of a professional Electrocardiologist, "
                         "and I need you to explain the meaning of ")
EXPLAIN_PROMPT_SUFFIX = (" in a 12-lead electrocardiogram report. "
                         "Your answer must be less than 50 words.")
DIAGNOSE_PROMPT_PREFIX = ("I want you to play the role of a professional Electrocardiologist, "
                          "and I need you to teach me how to diagnose ")
DIAGNOSE_PROMPT_SUFFIX = (" from 12-lead ECG. such as what leads or what features to focus "
                          "on ,etc. Your answer must be less than 50 words.")

TRANSLATION_MARKER = "Translation: "
REFUSAL_MARKER = "I'm sorry"
COMMENTARY_MARKER = "(The report indicates that the patient"

WAVE_FEATURES = ("RR_Interval", "PR_Interval", "QRS_Complex", "QT_Interval",
                 "QTc_Interval", "P_Wave_Peak", "R_Wave_Peak", "T_Wave_Peak")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_lines(cols: Sequence[str] = REPORT_LINES) -> Column:
    """The statement line columns as one array, in column order."""
    return F.array(*[F.col(c) for c in cols])


def combine_report_lines(lines: Column, sep: str = ", ") -> Column:
    """Join the non-null, non-empty lines with ``sep``; '' when none remain."""
    return F.array_join(F.filter(lines, lambda x: x.isNotNull() & (x != "")), sep)


def count_nonempty(lines: Column) -> Column:
    return F.size(F.filter(lines, lambda x: x.isNotNull() & (x != "")))


def keep_lines(lines: Column, notices: Sequence[str] = MACHINE_NOTICES) -> Column:
    """Non-null lines that contain none of ``notices`` (case-sensitive)."""
    def ok(x: Column) -> Column:
        cond = x.isNotNull()
        for notice in notices:
            cond = cond & ~x.contains(notice)
        return cond
    return F.filter(lines, ok)


def _word_pattern(word: str) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
    return f"(?<!\\p{{L}}){escaped}(?!\\p{{L}})"


def normalize_report(text: str | Column, literal: bool = False) -> Column:
    """Lower-case, delete decorations, expand abbreviations.

    Expansion is by whole word (letters bounded by non-letters), so 'ischemia'
    keeps its 'mi'. ``literal=True`` replaces plain substrings instead.
    """
    out = F.lower(_col(text))
    for deco in REPORT_DECORATIONS:
        out = F.replace(out, F.lit(deco), F.lit(""))
    if literal:
        for abbr, full in LITERAL_ABBREVIATIONS:
            out = F.replace(out, F.lit(abbr), F.lit(full))
    else:
        for abbr, full in ABBREVIATIONS:
            out = F.regexp_replace(out, _word_pattern(abbr), full)
    return out


def clean_machine_lines(lines: Column, literal: bool = False,
                        notices: Sequence[str] = MACHINE_NOTICES) -> Column:
    """Kept lines joined by one space and normalised; null when no line is kept."""
    kept = keep_lines(lines, notices)
    return F.when(F.size(kept) > 0, normalize_report(F.array_join(kept, " "), literal))


def clean_translated_report(text: str | Column) -> Column:
    out = _col(text)
    for old, new in TRANSLATED_REPORT_FIXES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def flatten_response(text: str | Column) -> Column:
    """Delete newline+tab pairs, then the remaining newlines."""
    return F.replace(F.replace(_col(text), F.lit("\n\t"), F.lit("")), F.lit("\n"), F.lit(""))


def word_count(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters (Unicode white space); 0 for null."""
    return F.coalesce(F.regexp_count(_col(text), F.lit("(?U)\\S+")), F.lit(0)).cast("int")


def contains_cjk(text: str | Column) -> Column:
    """True when the text holds a CJK unified ideograph (U+4E00..U+9FFF)."""
    return F.coalesce(_col(text).rlike("[\\x{4E00}-\\x{9FFF}]"), F.lit(False))


def is_good_target(target: str | Column) -> Column:
    t = _col(target)
    return t.isNotNull() & (t != "") & (t != "error")


def repair_translation(source: str | Column, target: str | Column) -> tuple[Column, Column]:
    """Repaired answer and status for one logged translation.

    Rules by priority over the flattened target t: (1) the source has at least
    twice t's words: resolve a 'Translation: ' marker if present, else status
    'retry'; (2) a refusal gives '' and 'refused'; (3) a 'Translation: ' marker
    keeps the part after it when the part before is empty or at most half the
    source's words, else the part before; (4) trailing commentary is cut.
    """
    src, tgt = _col(source), _col(target)
    t = flatten_response(tgt)
    ws, wt = word_count(src), word_count(t)
    has_marker = t.contains(TRANSLATION_MARKER)
    at = F.instr(t, TRANSLATION_MARKER)
    before = F.substring_index(t, TRANSLATION_MARKER, 1)
    after = F.substr(t, at + F.lit(len(TRANSLATION_MARKER)))
    marker_fix = F.when((before == "") | (word_count(before) <= ws / 2.0), after).otherwise(before)
    cut = F.rtrim(F.substring_index(t, COMMENTARY_MARKER, 1))
    failed = tgt.isNull() | (tgt == "error")
    compressed = ws >= 2 * wt
    repaired = (F.when(failed, F.lit(None).cast("string"))
                .when(compressed & has_marker, marker_fix)
                .when(compressed, t)
                .when(t.contains(REFUSAL_MARKER), F.lit(""))
                .when(has_marker, marker_fix)
                .when(t.contains(COMMENTARY_MARKER), cut)
                .otherwise(t))
    status = (F.when(failed, F.lit("failed"))
              .when(compressed & has_marker, F.lit("ok"))
              .when(compressed, F.lit("retry"))
              .when(t.contains(REFUSAL_MARKER), F.lit("refused"))
              .otherwise(F.lit("ok")))
    return repaired, status


def translation_prompt(report: str | Column) -> Column:
    return F.concat(F.lit(TRANSLATION_PROMPT_PREFIX), _col(report))


def build_prompt(value: str | Column, kind: str = "explain", prefix: str | None = None,
                 suffix: str | None = None) -> Column:
    """Prompt text: prefix + value + suffix for 'explain', 'diagnose' or 'translate'."""
    defaults = {"explain": (EXPLAIN_PROMPT_PREFIX, EXPLAIN_PROMPT_SUFFIX),
                "diagnose": (DIAGNOSE_PROMPT_PREFIX, DIAGNOSE_PROMPT_SUFFIX),
                "translate": (TRANSLATION_PROMPT_PREFIX, "")}
    pre, suf = defaults[kind]
    return F.concat(F.lit(prefix if prefix is not None else pre), _col(value),
                    F.lit(suffix if suffix is not None else suf))


def wave_text(features: Sequence[str | Column] | None = None) -> Column:
    """The eight wave features as text; a missing feature reads 'NA'."""
    cols = [_col(c) for c in (features or WAVE_FEATURES)]
    v = [F.coalesce(c.cast("string"), F.lit("NA")) for c in cols]
    return F.concat(F.lit(" RR: "), v[0], F.lit(" PR: "), v[1], F.lit(" QRS: "), v[2],
                    F.lit(" QT/QTc: "), v[3], F.lit("/"), v[4],
                    F.lit(" P/R/T Wave: "), v[5], F.lit("/"), v[6], F.lit("/"), v[7])


def append_wave_text(report: str | Column, wave: Column, style: str = "plain") -> Column:
    """Append wave text in one of four styles: plain, dot, strip_dot, labelled.

    A missing report counts as ''.
    """
    r = F.coalesce(_col(report), F.lit(""))
    stripped = F.regexp_replace(r, "\\.+$", "")
    if style == "plain":
        return F.concat(r, wave)
    if style == "dot":
        return F.concat(r, F.lit("."), wave)
    if style == "strip_dot":
        return F.concat(stripped, F.lit("."), wave)
    if style == "labelled":
        return F.concat(stripped, F.lit(". Wave features:"), wave)
    raise ValueError(f"unknown style {style!r}")


def augment_report(report: str | Column, background: str | Column,
                   style: str = "report_first") -> Column:
    """Report text with label knowledge after (report_first) or before it.

    No background gives ' This ECG is: ' + report; a missing report gives ''.
    """
    r, bg = _col(report), _col(background)
    has_bg = bg.isNotNull() & (bg != "")
    if style == "report_first":
        with_bg = F.concat(F.lit(" This ECG is: "), r, F.lit("\nBackground information: "), bg)
    elif style == "background_first":
        with_bg = F.concat(F.lit("Background information: "), bg, F.lit(" This ECG is: "), r)
    else:
        raise ValueError(f"unknown style {style!r}")
    return (F.when(r.isNull(), F.lit(""))
            .when(has_bg, with_bg)
            .otherwise(F.concat(F.lit(" This ECG is: "), r)))


def augment_with_features(report: str | Column, phrases: str | Column,
                          background: str | Column | None = None) -> Column:
    """Prefix feature phrases (joined by ', ') to the report, optionally with knowledge."""
    r, ft = _col(report), F.array_join(_col(phrases), ", ")
    if background is None:
        text = F.concat(ft, F.lit(". ECG Report: "), r)
    else:
        text = F.concat(F.lit("Background information: "), _col(background),
                        F.lit("ECG feature: "), ft, F.lit(" ECG Report: "), r)
    return F.when(r.isNull(), F.lit("")).otherwise(text)


def report_with_background(report: str | Column, background: str | Column) -> Column:
    """Fine-tuning text of a record with a written report: the report first,
    then its label knowledge, even when that is empty; without a report only
    the knowledge remains."""
    r, bg = _col(report), F.coalesce(_col(background), F.lit(""))
    return F.when(r.isNull(), F.concat(F.lit("Background information: "), bg)).otherwise(
        F.concat(F.lit(" This ECG is: "), r, F.lit("\nBackground information: "), bg))


def report_from_labels(labels: str | Column, background: str | Column) -> Column:
    """Fine-tuning text written from a label list and its background knowledge."""
    return F.concat(F.lit(" This electrocardiogram exists: "), F.array_join(_col(labels), ", "),
                    F.lit("\nBackground information: "), F.coalesce(_col(background), F.lit("")))
