"""Metadata readers, WFDB decoding and record-table operators on small inputs
built here (files are written to a fresh folder per test)."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from ecgframe.sources import exports as X
from ecgframe.sources import readers as RD


def test_csv_json_and_dictionary_readers(spark, fresh_dir):
    csv = f"{fresh_dir}/db.csv"
    with open(csv, "w") as f:
        f.write('ecg_id,report,strat_fold\n1,"sinus, normal",3\n2,,10\n')
    df = RD.read_csv_table(spark, csv, "ecg_id long, report string, strat_fold int")
    assert [tuple(r) for r in df.orderBy("ecg_id").collect()] == [(1, "sinus, normal", 3),
                                                                  (2, None, 10)]
    assert RD.read_csv_table(spark, csv, all_strings=True).schema["ecg_id"].dataType \
        .simpleString() == "string"
    js = f"{fresh_dir}/ann.json"
    with open(js, "w") as f:
        json.dump([{"study_id": "7", "labels": ["a", "b"]}, {"study_id": "8", "labels": []}], f)
    ann = RD.read_json_records(spark, js, "study_id string, labels array<string>")
    assert sorted((r[0], r[1]) for r in ann.collect()) == [("7", ["a", "b"]), ("8", [])]
    dct = f"{fresh_dir}/desc.json"
    with open(dct, "w") as f:
        json.dump({"AF": "Atrial fibrillation", "心房": "中文"}, f, ensure_ascii=False)
    got = {r["key"]: r["value"] for r in RD.read_json_dictionary(spark, dct).collect()}
    assert got == {"AF": "Atrial fibrillation", "心房": "中文"}
    txt = f"{fresh_dir}/lines.txt"
    with open(txt, "w") as f:
        f.write(" first \r\nsecond\n\nfourth\n")
    lines = [tuple(r) for r in RD.read_line_list(spark, txt).orderBy("line_no").collect()]
    assert lines == [(0, "first"), (1, "second"), (2, ""), (3, "fourth")]


def test_list_records_matches_extension_only(spark, fresh_dir):
    for rel in ("a/r1.mat", "a/r1.hea", "matlab/r2.mat", "b/format.txt", "b/r3.mat"):
        os.makedirs(os.path.dirname(f"{fresh_dir}/{rel}"), exist_ok=True)
        with open(f"{fresh_dir}/{rel}", "wb") as f:
            f.write(b"x")
    got = sorted(r["record"] for r in RD.list_records(spark, fresh_dir).collect())
    assert got == ["a/r1", "b/r3", "matlab/r2"]


def test_write_splits(spark, fresh_dir):
    df = spark.createDataFrame([(1, "x", "train"), (2, "y", "test")],
                               "id long, text string, split string")
    RD.write_splits(df, f"{fresh_dir}/out", ["id"])
    assert {"split=test", "split=train"} <= set(os.listdir(f"{fresh_dir}/out"))
    back = spark.read.parquet(f"{fresh_dir}/out")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "train"), (2, "test")]


def write_record(root, name, fmt, leads, fs=500, gain=200.0, baseline=0, offset=0):
    """A WFDB record written here: header plus little-endian samples."""
    digital = np.asarray(leads, dtype=np.int64)
    fmt_text = f"{fmt}+{offset}" if offset else str(fmt)
    lines = [f"{name} {len(leads)} {fs} {digital.shape[1]}"]
    for i in range(len(leads)):
        lines.append(f"{name}.dat {fmt_text} {gain:g}({baseline})/mV 16 0 0 0 0 L{i}")
    lines.append("#Age: 50")
    with open(f"{root}/{name}.hea", "w") as f:
        f.write("\n".join(lines) + "\n")
    dtype = "<i2" if fmt == 16 else "<i4"
    with open(f"{root}/{name}.dat", "wb") as f:
        f.write(b"\0" * offset + digital.T.astype(dtype).tobytes())


def test_background_with_a_large_vocabulary(spark):
    from ecgframe.operators import labels as L
    knowledge = spark.range(6000).selectExpr(
        "'ptbxl' dataset", "concat('L', id) label", "cast(id as int) idx", "'n' name", "concat('about ', id) description",
        "0 seen")
    records = spark.createDataFrame([(1, "{'L5999': 100.0, 'L3': 0.0, 'X': 0.0}")], "ecg_id long, scp_codes string")
    row = L.label_background(records, knowledge).first()
    assert (row["background"], row["n_described"]) == ("about 3. about 5999", 2)
    assert sum(L.multi_hot_labels(records, knowledge).first()["target"]) == 2
