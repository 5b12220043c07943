"""Statement dictionary literals and SNOMED code lists, including odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ecgframe.functions import codes as K
from ecgframe.session import prepare


def test_parse_code_map_literals(spark):
    prepare(spark)
    rows = [("{'NORM': 100.0, 'SR': 0.0}",), ("{}",), ("{'A': 1.0, 'B': 2.0, 'A': 3.0}",),
            ("{'IMI': 15, 'LNGQT': 100.0}",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r["m"], r["k"], r["n"]) for r in df.select(
        K.parse_code_map("s").alias("m"), K.code_keys("s").alias("k"),
        F.size(K.parse_code_map("s")).alias("n")).collect()]
    assert got == [({"NORM": 100.0, "SR": 0.0}, ["NORM", "SR"], 2), ({}, [], 0),
                   ({"A": 3.0, "B": 2.0}, ["A", "B"], 2),
                   ({"IMI": 15.0, "LNGQT": 100.0}, ["IMI", "LNGQT"], 2)]


def test_code_lists(spark):
    df = spark.createDataFrame([("0123, 45;,",), (None,), (" 7 ; 007 ;0",), ("",)], "s string")
    got = [(r["a"], r["b"]) for r in df.select(K.split_code_text("s").alias("a"),
                                               K.normalized_code_set("s").alias("b")).collect()]
    assert got == [(["0123", "45"], ["123", "45"]), ([], []), (["7", "007", "0"], ["0", "7"]),
                   ([], [])]


def test_parse_code_list(spark):
    df = spark.createDataFrame([("['A', 'B']",), ("[]",)], "s string")
    assert [r[0] for r in df.select(K.parse_code_list("s")).collect()] == [["A", "B"], []]
