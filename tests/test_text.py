"""Report text rules on small rows built here, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecgframe.functions import text as tx
from ecgframe.sources.tables import REPORT_LINES

LINES_SCHEMA = "study_id long, " + ", ".join(f"{c} string" for c in REPORT_LINES)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("RBBB and LVH", "right bundle branch block and left ventricle hypertrophy"),
    ("Inferior MI, possible ischemia", "inferior myocardial infarction, possible ischemia"),
    ("PVC(s) noted; PVCs frequent", "ventricular premature complex noted; "
                                    "ventricular premature complex frequent"),
    ("PAC(s), PACs", "atrial premature complex, atrial premature complex"),
    ("--- LBBB ***", " left bundle branch block "),
    ("Sinus rhythm - age undetermined.", "sinus rhythm."),
    ("mi-mi", "myocardial infarction-myocardial infarction"),
    ("LAFB  x", "left anterior fascicular block  x"),
    ("admit", "admit"),
])
def test_normalize_report_whole_words(spark, text, expected):
    assert one(spark, tx.normalize_report(F.col("v")), text) == expected


def test_normalize_report_literal_mode(spark):
    out = one(spark, tx.normalize_report(F.col("v"), literal=True), "LBBB, ischemia")
    assert out == "light bundle branch block, ischemyocardial infarctiona"


def test_clean_machine_lines_drops_notices(spark):
    lines = ["Sinus rhythm", None, "--- Warning: Data quality may affect interpretation ---",
             "Analysis error here", "  RBBB  ", "conduction defect"] + [None] * 12
    df = spark.createDataFrame([tuple([1] + lines)], LINES_SCHEMA)
    out = df.select(tx.clean_machine_lines(tx.report_lines()).alias("t")).first()["t"]
    assert out == "sinus rhythm   right bundle branch block  "
    only_notices = spark.createDataFrame([tuple([2, "Analysis error"] + [None] * 17)],
                                         LINES_SCHEMA)
    assert only_notices.select(tx.clean_machine_lines(tx.report_lines())).first()[0] is None


def test_combine_report_lines_keeps_text_as_written(spark):
    lines = ["  Sinus  rhythm ", "", None, "Normal ECG."] + [None] * 14
    df = spark.createDataFrame([tuple([1] + lines)], LINES_SCHEMA)
    row = df.select(tx.combine_report_lines(tx.report_lines()).alias("r"),
                    tx.count_nonempty(tx.report_lines()).alias("n")).first()
    assert row["r"] == "  Sinus  rhythm , Normal ECG."
    assert row["n"] == 2


@pytest.mark.parametrize("source,target,repaired,status", [
    ("ein zwei drei vier", None, None, "failed"),
    ("ein zwei drei vier", "error", None, "failed"),
    # (1) too compressed without a marker: retry, text kept
    ("a b c d e f g h", "short one", "short one", "retry"),
    # (1) too compressed with a marker: resolved as rule 3
    ("a b c d e f g h", "Translation: x y", "x y", "ok"),
    # (2) refusal
    ("a b c", "I'm sorry, I cannot do x y", "", "refused"),
    # (3) marker with a short preamble keeps the part after it
    ("a b c d", "Here: Translation: one two three", "one two three", "ok"),
    # (3) marker with a long part before keeps the part before
    ("a b c d", "one two three four Translation: x", "one two three four ", "ok"),
    # (4) trailing commentary cut, trailing spaces removed
    ("a b c", "sinus rhythm normal   (The report indicates that the patient is fine)",
     "sinus rhythm normal", "ok"),
    # newline+tab pairs and newlines removed first
    ("a b", "line one\n\tline\ntwo", "line onelinetwo", "ok"),
])
def test_repair_translation_rules(spark, source, target, repaired, status):
    df = spark.createDataFrame([(source, target)], "source string, target string")
    rep, st = tx.repair_translation("source", "target")
    row = df.select(rep.alias("r"), st.alias("s")).first()
    assert (row["r"], row["s"]) == (repaired, status)


def test_word_count_unicode_spaces(spark):
    df = spark.createDataFrame([("a b　c  d",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(tx.word_count("v")).collect()] == [4, 0, 0]


def test_contains_cjk(spark):
    df = spark.createDataFrame([("心电图 ok",), ("naïve – ok",), (None,), ("カタカナ",)],
                               "v string")
    assert [r[0] for r in df.select(tx.contains_cjk("v")).collect()] == [True, False, False,
                                                                           False]


def test_clean_translated_report_order(spark):
    out = one(spark, tx.clean_translated_report(F.col("v")),
              "ekg normales 4.46 unconfirmed report EKG unconfirmed age undetermined")
    assert out == "ecg  EKG "


def test_wave_text_and_styles(spark):
    df = spark.createDataFrame([(800, 160, None, 400, 447, 10, 20, 30, "Sinus rhythm..")],
                               ", ".join(f"{c} int" for c in tx.WAVE_FEATURES) + ", r string")
    wave = tx.wave_text()
    row = df.select(wave.alias("w"),
                    tx.append_wave_text("r", wave, "strip_dot").alias("s"),
                    tx.append_wave_text("r", wave, "labelled").alias("l"),
                    tx.append_wave_text(F.lit(None).cast("string"), wave, "dot").alias("d")
                    ).first()
    expected = " RR: 800 PR: 160 QRS: NA QT/QTc: 400/447 P/R/T Wave: 10/20/30"
    assert row["w"] == expected
    assert row["s"] == "Sinus rhythm." + expected
    assert row["l"] == "Sinus rhythm. Wave features:" + expected
    assert row["d"] == "." + expected


@pytest.mark.parametrize("report,bg,style,expected", [
    ("sinus", "B1. B2", "report_first", " This ECG is: sinus\nBackground information: B1. B2"),
    ("sinus", "", "report_first", " This ECG is: sinus"),
    ("sinus", None, "report_first", " This ECG is: sinus"),
    (None, "B1", "report_first", ""),
    ("sinus", "B1", "background_first", "Background information: B1 This ECG is: sinus"),
])
def test_augment_report(spark, report, bg, style, expected):
    df = spark.createDataFrame([(report, bg)], "r string, b string")
    assert df.select(tx.augment_report("r", "b", style)).first()[0] == expected


def test_flatten_and_prompts(spark):
    assert one(spark, tx.flatten_response(F.col("v")), "a\n\tb\nc") == "abc"
    assert one(spark, tx.build_prompt(F.col("v"), "diagnose"), "AF").startswith(
        "I want you to play the role of a professional Electrocardiologist, and I need you "
        "to teach me how to diagnose AF from 12-lead ECG.")
