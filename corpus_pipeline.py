"""Turn a documents table into clean, tokenised training data, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table: the documents it
keeps with their columns unchanged, and in the last stage also their token ids.
``run`` writes the result of each stage to the shared folder and reads it back, so
that a lost executor or a restart never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.boosted_rules import quality_rules
from ecgframe.llm.decontamination import contaminated
from ecgframe.llm.jaccard_join import similar_documents
from ecgframe.llm.language_filters import fit_language_filter, predict_languages
from ecgframe.llm.pieces import encode_pieces
from ecgframe.llm.storage import documents, stored

#: A text without a language must score at least this part of what 99 % of the texts
#: that carry the language reach; related languages share up to two thirds of their n-grams.
LANGUAGE_ROOM = 0.85


#: Ids that are sent to every task at most, 16 bytes each; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000

#: Rows without an id of their own are judged under a number from here on.
OWN_IDS = 1 << 62


def _checked(ids: DataFrame) -> DataFrame:
    """Stored ids, to be broadcast if they are few."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _judged_rows(docs: DataFrame) -> tuple[DataFrame, bool]:
    """(record, doc_id, lang, text) of every document, and whether some share an id or have none.

    Those get a hash of their id, language and text as doc_id, so that a verdict on one
    of them does not fall on others. ``record`` holds the row as it was."""
    shared = stored(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select("doc_id"), "shared")
    record = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("record")
    if shared.isEmpty():
        return docs.select(record, "doc_id", "lang", "text"), False
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "lang", "text"), 2) + F.lit(OWN_IDS)
    marked = docs.select(record, "doc_id", "lang", "text").join(
        _checked(shared.filter("doc_id is not null")).withColumn("many", F.lit(True)), "doc_id", "left")
    return marked.select("record", F.when(F.col("many") | F.col("doc_id").isNull(), own).otherwise(
        F.col("doc_id")).alias("doc_id"), "lang", "text"), True


def _drop(rows: DataFrame, dropped_ids: DataFrame) -> DataFrame:
    """The records of the judged ``rows`` whose id is not among ``dropped_ids``."""
    ids = stored(dropped_ids.select("doc_id").distinct(), "dropped")
    return rows.join(_checked(ids), "doc_id", "left_anti").select("record.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    rows, _ = _judged_rows(docs)
    return _drop(rows, stored(quality_rules(rows, labels), "judged").filter("not kept"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the table names.

    A document that carries a language is in a named one. Others are compared with the
    scores of the documents that carry the language they are most like."""
    rows, _ = _judged_rows(docs)
    found = stored(predict_languages(rows, fit_language_filter(docs), also=("lang",)), "languages")
    least = found.filter("lang = lang_pred").groupBy("lang_pred").agg(
        (F.percentile_approx("score", 0.01) * LANGUAGE_ROOM).alias("least"))
    return _drop(rows, found.join(F.broadcast(least), "lang_pred", "left").filter(
        "lang_pred = 'und' or (lang is null and score < least)"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or
    any if none has an id of its own."""
    rows, shared = _judged_rows(docs)
    if shared:  # equal rows have equal numbers; one of them is enough
        again = rows.filter(F.col("doc_id") >= OWN_IDS).dropDuplicates(["doc_id"])
        rows = rows.filter(F.col("doc_id") < OWN_IDS).union(again)
    return _drop(rows, stored(similar_documents(rows), "similar").filter("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    rows, _ = _judged_rows(docs)
    return _drop(rows, contaminated(rows, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
