"""Physical-plan properties of the jobs: relational work stays in the JVM, no
job pairs rows by a nested loop or cartesian product, only the needed columns
leave the Parquet scan, and expensive expressions are evaluated once."""

from __future__ import annotations

import re

import pytest

from ecgframe.plans import cohort, datasets, labels, reports, signals, splits
from ecgframe.sources.tables import Tables

RELATIONAL = [
    cohort.ecgs_during_admission, cohort.cohort_summary, cohort.dedupe_study_arrivals,
    splits.flag_repeat_patients, splits.split_repeats_to_test, splits.downsample_split,
    splits.assign_batches, splits.count_batches, splits.mimic_holdout_split,
    labels.parse_scp_codes, labels.rollup_labels, labels.label_counts, labels.prune_rare_labels,
    labels.build_vocab, labels.top_labels, labels.multi_hot_labels, labels.label_background,
    labels.label_queries, labels.label_display_names, labels.superclass_counts_by_split,
    labels.form_rhythm_reports, labels.label_reports, labels.cjk_descriptions,
    labels.pending_label_descriptions, reports.combine_report_lines,
    reports.clean_machine_report, reports.clean_translated_report, reports.repair_translation,
    reports.suspect_translation, reports.latest_translation, reports.pending_translations,
    signals.sanitize_signals, signals.select_lead, signals.swap_leads, signals.quantize_signals,
    signals.flat_leads, signals.quarantine_signals, datasets.read_headers, datasets.best_epochs,
    labels.label_task_sizes, labels.ptbxl_label_reports, datasets.chapman_catalog,
    datasets.ptbxl_labelled, datasets.mimic_labelled, datasets.shaoxing_labelled,
    datasets.mimic_text_pairs, datasets.text_corpus, cohort.admission_ecg_counts,
]
PYTHON_NODES = re.compile(r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_relational_jobs_stay_in_the_jvm(spark, small_dir, fresh_dir, job):
    kwargs = {"out_dir": fresh_dir} if "out_dir" in job.__code__.co_varnames else {}
    plan = physical(job(spark, small_dir, **kwargs))
    assert not PYTHON_NODES.search(plan)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job,columns", [
    (signals.select_lead, "ecg_id:bigint,fs:int,lead_names:array<string>,signal:"),
    (signals.quantize_signals, "ecg_id:bigint,signal:"),
    (signals.pool_tokens, "ecg_id:bigint,signal:"),
    (cohort.ecgs_during_admission, "study_id:bigint,subject_id:bigint,ecg_time:timestamp_ntz>"),
])
def test_scans_read_only_needed_columns(spark, small_dir, job, columns):
    plan = physical(job(spark, small_dir))
    assert "ReadSchema: struct<" + columns in plan


def test_report_texts_are_not_broadcast(spark, small_dir):
    t = Tables(spark, small_dir)
    assert "SortMergeJoin [study_id" in physical(datasets.build_mimic_text_pairs(t.ecg_studies, t.machine_reports))


def test_codes_parsed_once_per_row(spark, small_dir):
    for job in (labels.multi_hot_labels, labels.superclass_counts_by_split,
                labels.rollup_labels, labels.label_background):
        assert physical(job(spark, small_dir)).count("from_json") == 1, job.__name__


def test_signal_column_read_once_for_wave_features(spark, small_dir):
    plan = physical(signals.wave_features(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*signal", plan)) == 1


def test_frequent_labels_are_an_inline_set(spark, small_dir):
    plan = physical(labels.prune_rare_labels(spark, small_dir, 2))
    assert "INSET" in plan and "Exchange" not in plan


def test_bucketed_tables_join_signals_without_moving_them(spark, odd_dir, fresh_dir):
    from ecgframe.plans.datasets import examples_from
    from ecgframe.sources.bucketed import save_bucketed
    name = fresh_dir.rsplit("/", 1)[-1].replace("-", "_")
    waves = save_bucketed(spark.read.parquet(f"{odd_dir}/waveforms.parquet"), f"w_{name}",
                          "ecg_id", 4, f"{fresh_dir}/w")
    records = save_bucketed(spark.read.parquet(f"{odd_dir}/ptbxl_records.parquet"),
                            f"r_{name}", "ecg_id", 4, f"{fresh_dir}/r")
    knowledge = spark.read.parquet(f"{odd_dir}/label_knowledge.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = examples_from(waves, records, knowledge, max_broadcast=0)
        plan = physical(df)
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(ecg_id" not in plan
        assert df.count() == waves.filter("signal is not null").join(records, "ecg_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_written_datasets_are_built_in_the_jvm(spark, small_dir):
    def read(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet")
    built = [
        datasets.build_chapman_catalog(read("header_files"), read("snomed_terms")),
        datasets.build_shaoxing_labelled(read("header_files"), read("snomed_terms"), 5),
        datasets.build_mimic_text_pairs(read("ecg_studies"), read("machine_reports")),
        datasets.build_ptbxl_labelled(read("ptbxl_records"), read("scp_statements"),
                                      read("translation_log"), "superdiagnostic"),
    ]
    for df in built:
        plan = physical(df)
        assert not PYTHON_NODES.search(plan)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hot_keys_are_not_windowed_or_joined_alone(spark, small_dir):
    plan = physical(cohort.ecgs_during_admission(spark, small_dir))
    joins = [line for line in plan.splitlines() if "Join" in line and "subject_id" in line]
    assert joins and all("_cell" in line for line in joins)
    # Records per patient: an aggregate joined back, never a window over a patient.
    assert "Window" not in physical(splits.flag_repeat_patients(spark, small_dir))
