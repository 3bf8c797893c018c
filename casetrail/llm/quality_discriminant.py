"""A quality score from a regularised quadratic discriminant.

Good and bad documents are each described by the mean and covariance of their text
statistics, after transformations that make these roughly normal.  Covariances are
shrunk towards the pooled one and towards the identity, which keeps them invertible where
a statistic hardly varies within a class.  A document's score is the probability that
follows from the difference of the two log densities: each is a Mahalanobis distance,
computed with the Cholesky factor found once when fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table
from .text_stats import labelled_sample, with_text_stats

# Labelled documents that the classes are described from, at most.
LABELLED_ROWS = 20_000
# Share of a class's covariance that comes from the pooled one, and from the identity.
POOLED, IDENTITY = 0.1, 0.05

FEATURES = [
    "ln(_stats.n_words + 1)",
    "ln(_stats.word_chars / greatest(_stats.n_words, 1) + 1)",
    "ln(_stats.n_distinct + 1) / ln(_stats.n_words + 2)",
    "ln(100 * _stats.n_symbols / greatest(_stats.n_words, 1) + 1)",
    "ln(100 * _stats.n_upper / greatest(_stats.word_chars, 1) + 1)",
    "ln(100 * _stats.n_marks / greatest(_stats.n_words, 1) + 1)",
]


def fold(doc_id: Column | str = "doc_id") -> Column:
    """A document's fold, 0 to 4; fold 0, which also takes rows without an ID, is held out from
    learning."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text) % 5, F.lit(0))


@dataclass
class Discriminant:
    """Per class (0, 1): log prior less half the log determinant, mean, and the inverse of
    the covariance's Cholesky factor, all over features divided by ``scale``."""

    scale: np.ndarray
    offsets: list[float]
    means: list[np.ndarray]
    whiten: list[np.ndarray]

    def score(self) -> Column:
        """Probability of class 1 for a row with ``_stats``, from 0 to 1."""
        x = [F.expr(f) / float(s) for f, s in zip(FEATURES, self.scale)]
        density = []
        for offset, mean, rows in zip(self.offsets, self.means, self.whiten):
            distance = F.lit(0.0)
            for i, row in enumerate(rows):
                z = F.lit(0.0)
                for j in range(i + 1):
                    z = z + (x[j] - float(mean[j])) * float(row[j])
                distance = distance + z * z
            density.append(F.lit(offset) - distance / 2)
        return 1 / (1 + F.exp(F.least(density[0] - density[1], F.lit(700.0))))


def fit_discriminant(rows: DataFrame) -> Discriminant:
    """Describe both classes from rows with ``_stats`` and ``_label`` (0 or 1).

    One aggregation gives the sums and products of the features.  A class without rows is
    taken to look like all rows together, so that its prior alone decides.
    """
    d = len(FEATURES)
    x = [F.expr(f) for f in FEATURES]
    sums = rows.groupBy("_label").agg(
        F.count(F.lit(1)), *[F.sum(a) for a in x], *[F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    ).collect()
    counts, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    lower = np.tril_indices(d)
    for label, n, *values in sums:
        c = int(label != 0)
        counts[c] += n
        first[c] += values[:d]
        half = np.zeros((d, d))
        half[lower] = values[d:]
        second[c] += half + np.tril(half, -1).T

    def spread(n: float, total: np.ndarray, products: np.ndarray) -> np.ndarray:
        return products / n - np.outer(total, total) / n**2

    n = max(1.0, counts.sum())
    scale = np.sqrt(np.maximum(np.diag(spread(n, first.sum(0), second.sum(0))), 1e-6))
    first, second = first / scale, second / np.outer(scale, scale)
    whole = spread(n, first.sum(0), second.sum(0))
    within = [spread(k, a, b) if k else whole for k, a, b in zip(counts, first, second)]
    pooled = sum(k * w for k, w in zip(np.maximum(counts, 1), within)) / np.maximum(counts, 1).sum()
    offsets, means, whiten = [], [], []
    for k, total, own in zip(counts, first, within):
        cov = (1 - IDENTITY) * ((1 - POOLED) * own + POOLED * pooled) + IDENTITY * np.eye(d)
        factor = np.linalg.cholesky(cov)
        offsets.append(float(np.log((k + 1) / (n + 2)) - np.log(np.diag(factor)).sum()))
        means.append(total / k if k else first.sum(0) / n)
        whiten.append(np.linalg.inv(factor))
    return Discriminant(scale, offsets, means, whiten)


def score_quality(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Every row of ``documents`` with ``score``, the probability that it is of good quality.

    ``labels`` has doc_id and quality (0 or 1); only its folds 1 to 4 are learned from, about
    ``most`` rows of them.  Without labels every score is 0.5.  An empty or NULL text
    is scored like any other, from statistics of 0.
    """
    sample = labelled_sample(documents, labels, "quality", most, fold() != 0)
    model = fit_discriminant(with_text_stats(sample, repeats=False))
    return with_text_stats(documents, repeats=False).withColumn("score", model.score()).drop("_stats")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score and predicted label of every document of the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, read_table(spark, data_dir, "labels")).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
