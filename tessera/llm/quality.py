"""Quality scores from document statistics by a regularised quadratic discriminant.

Each class is a normal distribution over transformed statistics of whole texts.
Covariances are shrunk towards the pooled diagonal, factored once, and the score is
the probability that follows from the difference of the two log densities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WordTable, columns
from tessera.session import ship_package

SIZE = 9
_SYMBOLS = frozenset(b"#$%&*+/<=>@[]^_`{|}~!\\")


def _word(word: bytes) -> tuple[float, ...]:
    """Bytes, capitals, digits, symbols, and whether the word has no letter, of one word."""
    capitals = sum(65 <= c <= 90 for c in word)
    digits = sum(48 <= c <= 57 for c in word)
    symbols = sum(c in _SYMBOLS for c in word)
    letters = sum(c >= 128 or 65 <= c <= 90 or 97 <= c <= 122 for c in word)
    return len(word), capitals, digits, symbols, letters == 0


def statistics(text: bytes | None, table: WordTable) -> np.ndarray:
    """Transformed statistics of a whole text; an empty text has those of no words."""
    words = (text or b"").split()
    lines = [line for line in (text or b"").split(b"\n") if line]
    n, size, capitals, digits, symbols, bare = max(1, len(words)), *table.totals(words)
    size = max(1, size)
    repeats = sum(map(operator.eq, words, words[1:]))
    share = np.array([capitals / size, digits / size, symbols / size, bare / n, repeats / n,
                      1 - len(set(lines)) / max(1, len(lines))])
    return np.array([np.log1p(len(words)), np.log(size / n), np.log(len(set(words)) + 1) / np.log(n + 1),
                     *np.log(share + 0.01)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics array<double>) for every row of ``docs`` (doc_id, text)."""
    ship_package(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(5, _word)
        for batch in batches:
            values = [statistics(text, table) for (text,) in columns(batch, "text")]
            ends = np.arange(len(values) + 1, dtype=np.int32) * SIZE
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0)]))],
                ["doc_id", "statistics"])

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(step, "doc_id long, statistics array<double>"))


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        z = np.einsum("cij,ncj->nci", self.factors, x[:, None, :] - self.means)
        density = self.weights - 0.5 * (z * z).sum(2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def fit(labelled: DataFrame, shrink: float = 0.1) -> Discriminant:
    """Fit to all rows of (statistics, label 0 or 1); rows with another label don't count.

    Only sums of values and of their products reach the Spark driver.  A class
    without rows takes the figures of all rows, so scores stay defined.
    """
    x = F.col("statistics")
    rows = labelled.where("label IN (0, 1)")
    sums = rows.groupBy("label").agg(
        F.count("*"), *[F.sum(x[i]) for i in range(SIZE)],
        *[F.sum(x[i] * x[j]) for i in range(SIZE) for j in range(SIZE)]).collect()
    moments = np.zeros((2, 1 + SIZE + SIZE * SIZE))
    for row in sums:
        moments[int(row[0])] = row[1:]
    whole = moments.sum(0)

    def spread(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = m[1:1 + SIZE] / max(1, m[0])
        return mean, m[1 + SIZE:].reshape(SIZE, SIZE) / max(1, m[0]) - np.outer(mean, mean)

    within = sum(m[0] * np.diag(spread(m)[1]) for m in moments) / max(1, whole[0])
    means, factors, weights = [], [], []
    for m in moments:
        mean, cov = spread(m if m[0] else whole)
        cov = (1 - shrink) * cov + np.diag(shrink * within + 1e-4)
        root = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(root))
        weights.append(np.log((m[0] + 1) / (whole[0] + 2)) - np.log(np.diag(root)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, statistics)."""
    ship_package(measured.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(step, "doc_id long, score double")
