"""What each stage of the pipeline drops and keeps, over made-up texts. Some rows share an
id or have none; each is judged by its own text."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, record string"


@pytest.fixture(scope="module")
def prose() -> list[str]:
    rng = random.Random(8)
    words = ["".join(rng.choices(["tha", "er", "on", "ing", "sto", "ble"], k=rng.randint(1, 4))) for _ in range(900)]
    return [" ".join(rng.choices(words, k=rng.randint(40, 120))) + "." for _ in range(200)]


def table(spark, rows):
    return spark.createDataFrame([(i, "s", "en", len(t or ""), t, "clash") for i, t in rows], SCHEMA)


def kept(stage, spark, rows, folder) -> Counter:
    docs = table(spark, rows)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in out.collect())


def test_quality_rules_drop_junk_row_by_row(spark, prose, fresh_dir):
    junk = [" ".join(w + "###" for w in t.split()) for t in prose]
    good = [*enumerate(prose[:90]), (None, prose[91]), (500, prose[92])]
    bad = [*enumerate(junk[:90], 100), (None, junk[93]), (500, junk[94]), (501, None), (None, ""), (502, "too short")]
    spark.createDataFrame([(i, int(i < 90)) for i in range(190)], "doc_id bigint, quality int") \
        .write.parquet(f"{fresh_dir}/labels.parquet")
    assert kept(corpus_pipeline.drop_low_quality, spark, good + bad, fresh_dir) == Counter(good)


def test_texts_without_letters_are_dropped_row_by_row(spark, prose):
    good = [*enumerate(prose[:60]), (None, prose[61]), (70, prose[62])]
    bad = [(70, "12 34 !?"), (None, None), (71, ""), (None, "---")]
    assert kept(corpus_pipeline.drop_unknown_languages, spark, good + bad, "") == Counter(good)


def test_one_document_of_each_group_stays(spark, prose):
    near = prose[0].replace(prose[0].split()[-1], "changed.")
    good = [(3, prose[0]), (4, prose[1]), (6, prose[2]), (6, prose[3]), (None, prose[4]), (None, prose[5])]
    copies = [(8, prose[0]), (9, near), (None, near), (None, prose[4]), (4, prose[1]), (6, prose[1])]
    found = kept(corpus_pipeline.drop_near_duplicates, spark, good + copies, "")
    # Prose 1 has no row with an id of its own, so either of its ids may stay.
    assert sum(found.values()) == len(good) and set(found) - {(6, prose[1])} <= set(good)
    assert {text for _, text in found} == {text for _, text in good}


def test_benchmark_passages_are_dropped_row_by_row(spark, prose, fresh_dir):
    item = " ".join(prose[150].split()[:20])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    good = [*enumerate(prose[:20]), (None, prose[21]), (30, prose[22]), (31, None)]
    bad = [(30, f"{prose[23]} {item}"), (None, f"{item} {prose[24]}"), (32, item.upper())]
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, good + bad, fresh_dir) == Counter(good)
