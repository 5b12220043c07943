"""Applying caller models to signals and judging their scores.

* ``score_signals`` runs a caller's model over waveforms in Arrow batches.
* ``global_embedding`` projects mean-pooled token features with caller weights
  as native array arithmetic.
* ``roc_auc`` computes exact per-label ROC AUC (ties count half) and the macro
  mean from (label, score, truth) rows, distributed.
* ``tokenize_texts`` lower-cases texts and runs a caller's tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecgframe.operators.lookup import small_side
from ecgframe.session import cap_arrow_batches
from ecgframe.operators.ranking import MAX_SINGLE_TASK_ROWS, running_totals


def _dense(signal) -> np.ndarray:
    leads = [np.nan_to_num(np.asarray(x, dtype=np.float32), nan=0.0, posinf=0.0, neginf=0.0)
             for x in signal]
    mat = np.zeros((len(leads), max((x.size for x in leads), default=0)), dtype=np.float32)
    for i, x in enumerate(leads):
        mat[i, :x.size] = x
    return mat


def score_signals(waveforms: DataFrame, make_model: Callable[[], Callable[[np.ndarray, int],
                                                                          np.ndarray]],
                  n_outputs: int, key: str = "ecg_id", output: str = "scores") -> DataFrame:
    """(key, fs, output array<float>) with the caller's model applied to every
    readable waveform.

    ``make_model()`` runs once per task and returns ``model(batch, fs)``
    mapping a (rows, leads, samples) float32 array of one sampling rate to a
    (rows, n_outputs) array. A batch holds records of equal rate and shape, so no
    record is padded and a score never depends on the records beside it. Leads shorter than
    the record's longest are filled with zeros.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            outs = []
            mats = pd.Series([_dense(s) for s in pdf["signal"]], index=pdf.index, dtype=object)
            shapes = mats.map(lambda m: m.shape)
            for (fs, _), part in pdf.groupby([pdf["fs"], shapes], sort=False):
                batch = np.stack(mats[part.index].tolist())
                scores = np.asarray(model(batch, int(fs)), dtype=np.float32).reshape(
                    len(part), n_outputs)
                outs.append(pd.DataFrame({key: part[key].to_numpy(), "fs": int(fs),
                                          output: list(scores)}))
            if outs:
                yield pd.concat(outs, ignore_index=True)
    cap_arrow_batches(waveforms.sparkSession)
    rows = waveforms.filter(F.col("signal").isNotNull()).select(key, "fs", "signal")
    return rows.mapInPandas(run, f"{key} long, fs int, {output} array<float>")


def mean_tokens(tokens: str | Column) -> Column:
    """Mean over tokens of a lead-major pooled matrix (features x tokens):
    one mean per feature."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(t, lambda feat: F.aggregate(feat, F.lit(0.0), lambda a, x: a + x)
                       / F.size(feat))


def global_embedding(pooled: DataFrame, weights: Sequence[Sequence[float]],
                     bias: Sequence[float] | None = None, tokens: str = "pooled",
                     key: str = "ecg_id") -> DataFrame:
    """(key, embedding array<double>): mean over tokens, then ``weights``
    (out x in) times that vector plus ``bias``, as native array expressions.
    The weights are literals in the plan, so they reach every task with it."""
    w = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in weights])
    b = F.array(*[F.lit(float(v)) for v in (bias or [0.0] * len(weights))])
    mean = mean_tokens(tokens)
    emb = F.transform(w, lambda row, i: F.aggregate(
        F.zip_with(row, F.col("_mean"), lambda a, x: a * x), F.lit(0.0),
        lambda acc, v: acc + v) + b[i])
    return (pooled.select(key, mean.alias("_mean"))
            .select(key, emb.alias("embedding")))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            truth: str = "truth", max_single_task: int = MAX_SINGLE_TASK_ROWS) -> DataFrame:
    """Exact ROC AUC per label: (label, n_pos, n_neg, auc, macro_auc).

    Rows are first reduced to counts per (label, score), so repeated scores
    cost one row. Negatives ranked below each score come from a distributed
    running total in (label, score) order minus the label's starting offset;
    ties count half. auc is null for a label lacking either class; macro_auc
    is the mean of the non-null aucs, attached to every row.
    """
    from ecgframe.session import shared_dir
    shared_dir(scored.sparkSession)
    # Scoring upstream is expensive; the counts are checkpointed once so the
    # size checks and the two passes below read them instead of rescoring.
    counts = (scored.groupBy(label, score)
              .agg(F.sum(F.when(F.col(truth) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
                   F.sum(F.when(F.col(truth) == 1, 0).otherwise(1)).cast("long").alias("_neg"))
              .checkpoint(eager=True))
    ranked = running_totals(counts, [label, score], ["_neg"],
                            max_single_task=max_single_task)
    per_label = counts.groupBy(label).agg(F.sum("_neg").alias("_label_neg"))
    label_start = running_totals(per_label, [label], ["_label_neg"],
                                 max_single_task=max_single_task)
    joined = ranked.join(small_side(label_start.select(label, "_before__label_neg")), label)
    below = F.col("_before__neg") - F.col("_before__label_neg")
    wins = F.col("_pos") * (below + F.col("_neg") * 0.5)
    per = joined.groupBy(label).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                                    F.sum(wins).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    out = per.select(label, "n_pos", "n_neg", auc.alias("auc"))
    return out.withColumn("macro_auc", out.select(F.avg("auc")).scalar())


def tokenize_texts(df: DataFrame, text: str, make_tokenizer: Callable[[], Callable[[str],
                                                                                  list[int]]],
                   max_tokens: int = 256, output: str = "tokens") -> DataFrame:
    """Add ``output`` (array<int>, at most ``max_tokens``) and ``n_tokens``:
    the caller's tokenizer applied to the lower-cased text (lower-casing runs
    in the JVM). One tokenizer per task, texts in Arrow batches."""
    @F.pandas_udf("array<int>")
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = make_tokenizer()
        for texts in batches:
            yield pd.Series([[] if t is None else list(tokenizer(t))[:max_tokens]
                             for t in texts])
    out = df.withColumn(output, tokenize(F.lower(F.coalesce(F.col(text), F.lit("")))))
    return out.withColumn("n_tokens", F.size(output))

