"""A quality classifier: histogram gradient-boosted trees over document statistics.

Features are cut into bins once, so that a split is found from sums per bin. The trees are complete
and of equal depth; their splits lie in flat arrays, and a batch of documents walks down each
tree together, one array operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.llm.quality_rules import labelled_sample
from statefold.llm.text_measures import document_features


@dataclass
class Trees:
    """``feature`` and ``threshold``: per tree the inner nodes, level by level; ``leaf``: its leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 per row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 5.0
) -> Trees:
    """Boost trees on the logistic loss. Without both labels, every document scores their mean."""
    inner = 2**depth - 1
    positive = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    base = float(np.log(positive / (1 - positive)))
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    total = np.full(len(y), base)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = y - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(e)]
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], cut[k], feature[first + k], threshold[first + k] = top[k], at[k], f, e[at[k]]
            k = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[k])
        place = node - inner
        leaf = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + ridge)
        total += leaf[place]
        grown.append((feature, threshold, leaf))
    return Trees(base, *(np.array(part) for part in zip(*grown)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 12000) -> Trees:
    """Fit the trees on up to ``most`` labelled documents (quality 1 or 0)."""

    def of_batches(batches):
        for batch in batches:
            rows = [document_features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "quality", "x"]
            )

    sample = labelled_sample(docs, labels, most).select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")
    rows = sample.mapInArrow(of_batches, "doc_id bigint, quality int, x array<double>").toArrow().sort_by("doc_id")
    return fit_trees(np.array(rows["x"].to_pylist(), dtype=float), np.array(rows["quality"].to_pylist(), dtype=float))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of the ids, chosen by checksum. A missing id isn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (score at least 0.5) per row.

    Missing texts count as empty and are scored like any others.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([document_features(t.as_py()) for t in texts])))

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
