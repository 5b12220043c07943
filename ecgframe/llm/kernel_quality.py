"""Quality classifier: random Fourier features, ridge scores and isotonic calibration.

Cosines of random projections of the document statistics stand in for a Gaussian
kernel. A ridge regression on them needs only the sums of products that each
partition adds up, so the fit takes one small table however many rows are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.document_stats import FEATURES, document_stats, feature_matrix
from ecgframe.llm.storage import documents, share, stored

KERNEL_FEATURES = 160
KERNEL_WIDTH = 3.0
SCORE_BINS = 1000


@dataclass
class FourierFeatures:
    """Maps statistics, scaled by the training rows, to cosine features and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 7

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        direction = rng.normal(size=(len(self.mean), KERNEL_FEATURES)) / KERNEL_WIDTH
        phase = rng.uniform(0, 2 * np.pi, KERNEL_FEATURES)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        cosines = np.cos(x @ direction + phase) * np.sqrt(2 / KERNEL_FEATURES)
        return np.concatenate([cosines, np.ones((len(x), 1))], 1)


def _scaling(rows: DataFrame) -> FourierFeatures:
    each = [F.col("features")[i] for i in range(len(FEATURES))]
    row = rows.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    values = np.array([v or 0.0 for v in row])
    mean, scale = np.split(values, 2)
    return FourierFeatures(mean, np.where(scale > 1e-9, scale, 1.0))


def _normal_equations(rows: DataFrame, features: FourierFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products over all rows: each partition adds up its own, Spark the rest."""
    width = KERNEL_FEATURES + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = features(feature_matrix(batch["features"]))
            x = np.concatenate([x, batch["quality"].to_numpy()[:, None]], 1)
            total += x.T @ x
        i, j = np.triu_indices(width)
        yield pa.record_batch({"at": i * width + j, "value": total[i, j]})

    total = np.zeros(width * width)
    sums = rows.mapInArrow(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    for row in sums.collect():  # one row for each pair of features
        total[row["at"]] = row["value"]
    total = total.reshape(width, width)
    total = total + np.triu(total, 1).T
    return total[:-1, :-1], total[:-1, -1]


def isotonic(score: np.ndarray, weight: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that break the order until the means rise with the score."""
    pooled: list[list[float]] = []
    for s, w, m in zip(score, weight, mean, strict=True):
        pooled.append([s * w, w, m * w])
        while len(pooled) > 1 and pooled[-2][2] / pooled[-2][1] >= pooled[-1][2] / pooled[-1][1]:
            last = pooled.pop()
            pooled[-1] = [a + b for a, b in zip(pooled[-1], last, strict=True)]
    table = np.array(pooled)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def _bin(score: np.ndarray) -> np.ndarray:
    return np.clip((score + 0.5) * SCORE_BINS / 2, 0, SCORE_BINS - 1).astype(np.int64)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, ridge: float = 1.0) -> DataFrame:
    """Score the quality of every document from 0 to 1.

    Returns doc_id, held_out, score and predicted. Documents whose id's crc32 is a multiple
    of 5 are held out: their labels are never read. Of the other labelled rows
    three quarters fit the regression and one quarter the calibration. Null and
    empty texts are scored like any other. Without labels every score is 0.5.
    """
    stats = stored(document_stats(docs), "stats")
    known = stored(stats.join(labels.filter("quality is not null").select(
        "doc_id", F.col("quality").cast("double")), "doc_id")
        .withColumn("share", share("doc_id", 5)).filter("share > 0"), "labelled")
    fitting = known.filter("share < 4")
    features = _scaling(fitting)
    products, targets = _normal_equations(fitting, features)
    weights = np.linalg.solve(products + ridge * np.eye(len(products)), targets)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"bin": _bin(features(feature_matrix(batch["features"])) @ weights),
                                   "quality": batch["quality"]})

    binned = (known.filter("share = 4").mapInArrow(rate, "bin bigint, quality double")
              .groupBy("bin").agg(F.count("*").alias("n"), F.avg("quality").alias("mean")).orderBy("bin").collect())
    at, level = (isotonic(*(np.array([float(r[c]) for r in binned]) for c in ("bin", "n", "mean")))
                 if binned else (np.zeros(1), np.full(1, 0.5)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (features(feature_matrix(batch["features"])) @ weights + 0.5) * SCORE_BINS / 2
            # A trace of the raw score keeps the order where the calibration is flat.
            fine = np.clip(np.interp(raw, at, level) * 0.998 + 0.002 * np.clip(raw / SCORE_BINS, 0, 1), 0, 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": fine})

    return (stats.select("doc_id", "features").mapInArrow(score, "doc_id bigint, score double")
            .select("doc_id", (share("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of a data folder's documents, learnt from its labels."""
    return quality_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
