"""Complete training sets and the decoding of record files that lie in a table."""

from __future__ import annotations

import numpy as np
from ecgframe.operators import cohort, signals
from ecgframe.plans import datasets
from ecgframe.plans import signals as plans
from ecgframe.sources.tables import Tables


def zscored(lead) -> np.ndarray:
    x = np.nan_to_num(np.asarray(lead, np.float64), nan=0.0, posinf=0.0, neginf=0.0)
    return (x - x.mean()) / (x.std() + 1e-8) if x.size else x


def assert_signal(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        np.testing.assert_allclose(np.asarray(a, np.float64), zscored(b), atol=1e-4)


def brute_status(text: str, files: dict[str, bytes], folder: str) -> tuple:
    """Faults of one record, from the header's own words."""
    lines = [x.split() for x in text.splitlines() if x and not x.startswith("#")]
    n_leads, n_samples = int(lines[0][1]), int(lines[0][3])
    leads = lines[1:1 + n_leads]
    missing = [f for f in dict.fromkeys(x[0] for x in leads) if folder + f not in files]
    if missing:
        return "missing file", missing, []
    bad = []
    for name in dict.fromkeys(x[0] for x in leads):
        own = [x for x in leads if x[0] == name]
        fmt, _, offset = own[0][1].partition("+")
        size = n_samples * len(own) * int(fmt) // 8
        content = files[folder + name][int(offset or 0):][:size]
        if len(content) < size:
            return "truncated", [], []
        data = np.frombuffer(content, f"<i{int(fmt) // 8}")
        bad += [x[-1] for i, x in enumerate(own) if (int(data[i::len(own)].astype(np.int64).sum()) - int(x[6])) % 65536]
    return ("checksum" if bad else "ok"), [], bad


def test_verify_record_files(spark, odd_dir, fresh_dir):
    rows = [(r["path"], bytes(r["content"])) for r in Tables(spark, odd_dir).record_files.collect()]
    # Made up: one altered sample and one surplus byte in two files that are right.
    good = [i for i, (p, c) in enumerate(rows) if p.endswith(".dat") and len(c) > 20_000]
    rows[good[0]] = (rows[good[0]][0], bytes([rows[good[0]][1][0] ^ 1]) + rows[good[0]][1][1:])
    rows[good[1]] = (rows[good[1]][0], rows[good[1]][1] + b"x")
    spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary").write.parquet(
        f"{fresh_dir}/record_files.parquet")
    files = dict(rows)
    found = {r["record"]: (r["status"], r["missing_files"], r["bad_leads"])
             for r in plans.verify_record_files(spark, fresh_dir).collect()}
    assert found == {p[:-4]: brute_status(c.decode(), files, p.rpartition("/")[0] + "/") for p, c in rows if p.endswith(".hea")}
    assert {"ok", "checksum"} <= {s for s, _, _ in found.values()}


def zeroed(signal) -> list[list[float]]:
    return [[x if np.isfinite(x) else 0.0 for x in lead] for lead in signal]


def test_best_epochs_take_whole_json_lines(spark, fresh_dir):
    # Made-up log lines.
    lines = ['{"epoch":0,"val_auc":0}', '{"epoch":1,"val_auc":0.6} junk', '{"epoch":2,"val_auc":0.5}',
             '{"epoch":3,"val_auc":NaN}', '{"epoch":4,"val_auc":Infinity}', '{"epoch":5,"val_auc":0.5}',
             '{"epoch":6,"val_auc":0.9},{"epoch":7,"val_auc":0.95}', ' {"epoch":8,"val_auc":0.7,"x":[1]} ', '[1]', 'best']
    rows = [("r", i, line) for i, line in enumerate(lines)] + [("s", 0, '{"epoch":0,"val_auc":0.1}')]
    spark.createDataFrame(rows, "run_id string, line_no int, line string").write.parquet(f"{fresh_dir}/run_log.parquet")
    found = sorted(map(tuple, datasets.best_epochs(spark, fresh_dir).collect()))
    assert found == [("r", 2, 0.5), ("r", 8, 0.7), ("s", 0, 0.1)]


def test_stays_of_any_length_are_matched(spark):
    # Made-up stays: a few hours, two months, and one with a placeholder discharge date.
    stays = spark.sql("""SELECT * FROM VALUES
        (1L, 7L, timestamp_ntz'2110-01-01 10:00', timestamp_ntz'2110-01-01 12:00'),
        (2L, 7L, timestamp_ntz'2109-12-01 00:00', timestamp_ntz'2110-02-10 00:00'),
        (3L, 7L, timestamp_ntz'2110-01-01 11:00', timestamp_ntz'9999-12-31 00:00'),
        (4L, 7L, timestamp_ntz'2110-01-01 11:00', NULL)
        AS t(hadm_id, subject_id, admittime, dischtime)""")
    studies = spark.sql("""SELECT * FROM VALUES
        (10L, 7L, timestamp_ntz'2110-01-01 12:00'), (11L, 7L, timestamp_ntz'2110-02-10 00:00'),
        (12L, 7L, timestamp_ntz'2300-01-01 00:00'), (13L, 8L, timestamp_ntz'2110-01-01 12:00')
        AS t(study_id, subject_id, ecg_time)""")
    found = cohort.ecgs_during_admission(studies, stays, carry=())
    assert sorted((r["study_id"], r["hadm_id"]) for r in found.collect()) == [
        (10, 1), (10, 2), (10, 3), (11, 2), (11, 3), (12, 3)]


def test_counts_beyond_the_integer_range(spark):
    rows = spark.sql("SELECT 1L AS ecg_id, array(array(3e9F, -3e9F, float('nan'), 0.0019F)) AS signal")
    assert signals.quantize_signals(rows).first()["counts"] == [[2147483647, -2147483647, 0, 1]]


def test_standardizer_leaves_signals_in_place(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = signals.fit_standardizer(t.waveforms, t.ptbxl_records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython")  # statistics are made below the join
