"""Quality rules: boosted trees over document statistics with monotonic constraints.

Fixed base rules reject texts that are too short or mostly repeat themselves.
Gradient-boosted trees then judge the rest. They are trained on a bounded sample
of labelled rows and kept as plain node arrays, so that tasks score whole batches
with a few array operations for each tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecgframe.llm.document_stats import COUNTS, FEATURES, document_stats, feature_matrix
from ecgframe.llm.storage import documents, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Features that may only lower the verdict as they grow.
FALLING = ("symbols", "exclamations", "dup_lines", "repeats", "next_same")


@dataclass
class TreeArrays:
    """Complete trees of equal depth: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> TreeArrays:
    """Fit boosted trees for 0/1 labels on a logistic loss.

    ``direction`` has -1, 0 or 1 for each feature: the score may only fall, do
    anything, or only rise with it. A split that breaks its constraint is not
    taken, and each side keeps to its half of the parent's range, so the
    constraint holds for the whole tree.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1)
             for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], 1)
    prior = np.clip(y.mean() if n else 0.5, 0.01, 0.99)
    start = float(np.log(prior / (1 - prior)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, raw = np.zeros((trees, leaves)), np.full(n, start)
    slot = np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            size, first = 2 ** level, 2 ** level - 1
            at = ((node * width * bins)[:, None] + slot + binned).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), size * width * bins).reshape(size, width, bins).cumsum(2)
                    for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            value = lambda a, b: np.clip(a / (b + ridge), low[:, None, None], high[:, None, None])
            left, right = value(g, h), value(all_g - g, all_h - h)
            worth = lambda v, a, b: v * a - 0.5 * v * v * (b + ridge)
            gain = worth(left, g, h) + worth(right, all_g - g, all_h - h) - worth(value(all_g, all_h), all_g, all_h)
            allowed = ((right - left) * direction[:, None] >= 0) & (h > 1) & (all_h - h > 1)
            gain = np.where(allowed, gain, -1.0).reshape(size, -1)
            best = gain.argmax(1)
            f, b = best // bins, best % bins
            split = gain[np.arange(size), best] > 1e-6
            chosen = np.array([edges[i][j] if ok and j < len(edges[i]) else np.inf
                               for i, j, ok in zip(f, b, split, strict=True)])
            feature[t, first:first + size], threshold[t, first:first + size] = f, chosen
            middle = (left + right).reshape(size, -1)[np.arange(size), best] / 2
            way = np.where(np.isinf(chosen), 0, direction[f])
            low = np.stack([np.where(way < 0, middle, low), np.where(way > 0, middle, low)], 1).ravel()
            high = np.stack([np.where(way > 0, middle, high), np.where(way < 0, middle, high)], 1).ravel()
            node = 2 * node + (x[np.arange(n), f[node]] > chosen[node])
        g, h = np.bincount(node, gradient, leaves), np.bincount(node, weight, leaves)
        leaf[t] = rate * np.clip(g / (h + ridge), low, high)
        raw += leaf[t][node]
    return TreeArrays(feature, threshold, leaf, start)


def fit_rules(stats: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> TreeArrays:
    """Train the trees on at most ``sample_rows`` labelled documents, those whose
    ids have the smallest hashes. Rows without a quality label are left out."""
    rows = (stats.join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
            .select("features", F.col("quality").cast("double")).toArrow())
    x = feature_matrix(rows["features"]) if rows.num_rows else np.zeros((0, len(FEATURES)))
    direction = np.array([-1 if name in FALLING else 0 for name in FEATURES])
    return fit_trees(x, rows["quality"].to_numpy(), direction)


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  sample_rows: int = 20_000) -> DataFrame:
    """Judge every document by the base rules and the trained trees.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score. ``base_failed`` marks texts under 10 words or with more
    than a fifth of their words in repeated 5-word windows; null and empty texts
    are among them. ``kept`` is false for these and else says whether the trees'
    score reaches ``threshold``. Without any labels the trees score 0.5.
    """
    stats = stored(document_stats(docs), "stats")
    trees = fit_rules(stats, labels, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, repeats = batch["n_words"].to_numpy(), batch["n_repeat_words"].to_numpy()
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            score = trees.score(feature_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], **{name: batch[name] for name in COUNTS},
                                   "base_failed": failed, "kept": ~failed & (score >= threshold), "score": score})

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return stats.mapInArrow(judge, f"doc_id bigint, {counts}, base_failed boolean, kept boolean, score double")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over a data folder's documents, trained on its labels."""
    return quality_rules(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
