"""A document quality classifier: gradient-boosted trees over document statistics.

Each text is reduced to a few statistics: how its characters divide into
kinds, how long its words and lines are, and how much repeats. A boosted
ensemble of small trees learns from labelled documents which mixtures mark
poor text. Training works on histograms of the statistics, so the cost of a
split does not depend on how many values a statistic takes.

The trained trees are flattened into arrays of split columns, thresholds and
leaf values, which score a whole batch of documents level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, fold, text_slices

MOST_LABELLED = 20_000
ACCEPT = 0.3
BINS = 64
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?",
          b"|", b"#*$%&<>=~^_{}[]\\@+/", b"\"'`()-:;", bytes(range(128, 256))]
_KIND = np.zeros((256, len(_KINDS)))
for _column, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _column] = 1


def statistics(text: str | None) -> np.ndarray:
    """The statistics of a text; all zero without words."""
    content = (text or "").encode()
    words = content.split()
    if not words:
        return np.zeros(len(_KINDS) + 8)
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    lines = [line for line in content.split(b"\n") if line.strip()]
    follows = sum(map(bytes.__eq__, words, words[1:]))
    threes = list(zip(words, words[1:], words[2:]))
    return np.concatenate([counts @ _KIND / len(content), [
        np.log1p(len(words)), len(content) / len(words), len(set(words)) / len(words), follows / len(words),
        len(set(threes)) / max(1, len(threes)), len(words) / len(lines), len(set(lines)) / len(lines),
        sum(word.isupper() for word in words) / len(words)]])


@dataclass
class Trees:
    """Complete binary trees of one depth: row per tree, nodes in level order."""

    column: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.column))
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            right = np.take_along_axis(rows, self.column[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[tree, node - self.column.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
          penalty: float = 5.0) -> Trees:
    """Boost ``trees`` trees on the log loss, growing each level from gradient histograms."""
    nodes, columns = 2 ** depth - 1, rows.shape[1]
    rate_of_one = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = Trees(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes + 1)),
                  float(np.log(rate_of_one / (1 - rate_of_one))))
    if not len(rows):
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, c], rows[:, c]) for c in range(columns)], axis=1)
    total = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * columns + np.arange(columns)) * BINS + binned
            shape = (many, columns, BINS)
            sums = [np.bincount(place.ravel(), np.repeat(v, columns), many * columns * BINS).reshape(shape).cumsum(axis=2)
                    for v in (slope, curve)]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g * g / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
            best = gain[:, :, :-1].reshape(many, -1).argmax(axis=1)
            column, cut = best // (BINS - 1), best % (BINS - 1)
            model.column[tree, first:first + many], model.threshold[tree, first:first + many] = column, edges[cut, column]
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), column[mine]] > cut[mine])
        leaf = node - nodes
        model.leaf[tree] = rate * np.bincount(leaf, slope, nodes + 1) / (np.bincount(leaf, curve, nodes + 1) + penalty)
        total += model.leaf[tree, leaf]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, most: int = MOST_LABELLED) -> Trees:
    """Train on the documents that ``labels`` (``doc_id, quality``) marks 0 or 1 and ``usable`` admits.

    At most about ``most`` labels are used, chosen by a hash of the id, so
    reruns learn the same. The statistics are taken by Spark; only they and
    the labels reach the driver. Without any label every score is one half.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & usable).select("doc_id", "quality")
    share = most / max(most, marked.count())
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [statistics(text).tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "quality", "row"])

    found = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
             .mapInArrow(measured, "doc_id long, quality int, row array<double>").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    rows = np.array(found.column("row").to_pylist(), np.float64).reshape(-1, len(_KINDS) + 8)
    return train(rows, found.column("quality").to_numpy().astype(np.float64))


def quality_score(spark: SparkSession, model: Trees, text: str = "text") -> Column:
    """The score of a text column: 0 to 1, higher for better text. A null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([statistics(text) for text in batch]).reshape(-1, len(_KINDS) + 8)
            yield pd.Series(shared.value.scores(rows))

    return score(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold 0 of 5."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = learn_quality(docs, labels, fold("doc_id") != 0)
    scored = docs.select("doc_id", quality_score(spark, model).alias("score"))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
