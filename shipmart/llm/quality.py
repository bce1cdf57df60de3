"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: A document is kept if the chance that it is good text reaches this.
THRESHOLD = 0.3
#: Share of each class covariance that is replaced by its own diagonal.
SHRINKAGE = 0.02
#: Smallest variance of a statistic, so that a constant one can't decide alone.
LEAST_VARIANCE = 0.05

#: What is measured, in order: sizes, then log shares of characters and words.
STATISTICS = ("length", "word_length", "upper", "symbols", "digits", "bars", "stops", "same_as_last", "distinct", "marked_words")
_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_SYMBOLS = b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"


def _share(part: int, whole: int) -> float:
    return math.log(part / max(whole, 1) + 0.003)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n, m = len(data), len(words)

    def count(kind: bytes) -> int:
        return n - len(data.translate(None, kind))

    marked = sum(w[-1] in _SYMBOLS for w in words)
    return [math.log1p(n), math.log1p((n - m) / max(m, 1)), _share(count(_UPPER), n), _share(count(_SYMBOLS), n), _share(count(_DIGITS), n),
            _share(data.count(b"|"), m), _share(data.count(b". ") + data.count(b".\n"), m), _share(sum(map(eq, words, words[1:])), m),
            math.log((len(set(words)) + 1) / (m + 1)) / math.log(m + 3), _share(marked, m)]


@dataclass
class Discriminant:
    """Two Gaussian classes: means, inverse Cholesky factors of their covariances, and log weights."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of statistics."""
        away = [self.weights[k] - 0.5 * (((rows - self.means[k]) @ self.factors[k].T) ** 2).sum(1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(away[0] - away[1], -500, 500)))


def discriminant(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit from each class's count, sums and sums of products; None unless both classes have rows."""
    if not all(moments.get(k, (0,))[0] for k in (0, 1)):
        return None
    means, factors, weights = [], [], []
    for k in (0, 1):
        n, sums, products = moments[k]
        mean = sums / n
        spread = products / n - np.outer(mean, mean)
        own = np.diag(np.maximum(np.diag(spread), 0) + LEAST_VARIANCE)
        factor = np.linalg.cholesky((1 - shrinkage) * (spread + LEAST_VARIANCE * np.eye(len(mean))) + shrinkage * own)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        weights.append(math.log(n) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def class_moments(docs: DataFrame, labels: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sums and sums of products of the statistics for each class of labelled documents.

    ``docs`` is (doc_id, text) and ``labels`` (doc_id, quality). All labelled rows
    count; only two small rows reach the driver.
    """
    @arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    size = len(STATISTICS)
    values = docs.select("doc_id", measured("text").alias("x")).join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    values = values.select("quality", *(F.col("x")[i].alias(f"x{i}") for i in range(size)))
    rows = values.groupBy("quality").agg(
        F.count("*"), *(F.sum(f"x{i}") for i in range(size)), *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(size) for j in range(size))).collect()
    return {r[0]: (r[1], np.array(r[2:2 + size]), np.array(r[2 + size:]).reshape(size, size)) for r in rows}


def _scored(model: Discriminant | None):
    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts])))
    return scored


def _held_out() -> Column:
    return F.coalesce(F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"), F.lit(False))


def _fitted(docs: DataFrame, labels: DataFrame) -> Discriminant | None:
    return discriminant(class_moments(docs.select("doc_id", "text").where(~_held_out()), labels))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for quality, learning from ``labels`` (doc_id, quality).

    A fifth of the documents, chosen by a hash of the id, is held out of the fit.
    score is the chance that the text is good and predicted is 1 from
    ``threshold`` on. Null texts count as empty, rows without an id are scored but
    not learned from, and repeated rows count as often as they occur. If a class
    has no labelled text, every score is 0.5. Other columns are ignored.
    """
    model = _fitted(docs, labels)
    scores = docs.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), _scored(model)("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    return docs.where(_scored(_fitted(docs, labels))("text") >= threshold)
