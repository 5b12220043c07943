"""Label knowledge: descriptions still to write, CJK descriptions, generation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecgframe.functions import text as tx
from ecgframe.operators.labels import MARKERS
from ecgframe.operators.calls import FAILED, CallPlan, store_answers
from ecgframe.operators.translation import call_client
from ecgframe.session import path_exists

STORE_SCHEMA = "dataset string, label string, target string"


def pending_label_descriptions(knowledge: DataFrame, kind: str = "explain") -> DataFrame:
    """Labels with a null or blank description, with the prompt asking for one."""
    missing = knowledge.filter(~F.col("label").isin(*MARKERS)
                               & (F.col("description").isNull()
                                  | F.col("description").rlike("^\\s*$")))
    return missing.select("dataset", "label", tx.build_prompt(F.col("name"), kind)
                          .alias("prompt"))


def cjk_descriptions(knowledge: DataFrame) -> DataFrame:
    """Descriptions containing a CJK unified ideograph (to regenerate in English)."""
    return (knowledge.filter(tx.contains_cjk("description"))
            .select("dataset", "label", "description"))


def describe_labels(knowledge: DataFrame, client_factory: Callable[[], object],
                    out_path: str | None = None, kind: str = "explain",
                    plan: CallPlan = CallPlan()) -> DataFrame:
    """Generate one description per label lacking one (or written in Chinese).

    Returns one row (dataset, label, description, status) for each label; with
    ``out_path`` every answer is appended there as it comes, and the
    result also covers earlier runs, a successful attempt before a failed one. A failed
    call gives status 'error' and an empty description, and is asked
    again next time.
    """
    spark = knowledge.sparkSession
    todo = pending_label_descriptions(knowledge, kind).unionByName(
        cjk_descriptions(knowledge).join(knowledge, ["dataset", "label", "description"])
        .filter(~F.col("label").isin(*MARKERS))
        .select("dataset", "label", tx.build_prompt(F.col("name"), kind).alias("prompt")))
    if out_path is None:
        todo = todo.repartition(plan.tasks) if plan.tasks else todo
        answers = todo.mapInPandas(call_client(client_factory, "prompt", plan), STORE_SCHEMA)
    else:
        if path_exists(spark, out_path):
            done = spark.read.schema(STORE_SCHEMA).parquet(out_path).filter(F.col("target") != FAILED)
            todo = todo.join(done.select("dataset", "label"), ["dataset", "label"], "left_anti")
        store_answers(todo, out_path, client_factory, STORE_SCHEMA, plan)
        answers = spark.read.schema(STORE_SCHEMA).parquet(out_path)
    failed = F.col("target") == FAILED
    described = answers.select(
        "dataset", "label", F.when(failed, F.lit("")).otherwise(F.trim(tx.flatten_response("target"))).alias("description"),
        F.when(failed, "error").otherwise("ok").alias("status"))
    best = F.max(F.struct((F.col("status") == "ok").alias("good"), "description", "status")).alias("best")
    return described.groupBy("dataset", "label").agg(best).select("dataset", "label", "best.description", "best.status")


def pair_descriptions(vocab: DataFrame, lines: DataFrame) -> DataFrame:
    """Line i (stripped) of a description file describes label i."""
    return vocab.join(lines.select(F.col("line_no").alias("idx"),
                                   F.trim("value").alias("description")), "idx", "left")
