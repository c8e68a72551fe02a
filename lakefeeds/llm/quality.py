"""Document quality from surface statistics.

Random Fourier features approximate a Gaussian kernel over a short vector of
document statistics. Ridge weights come from normal equations that every task
sums over its own rows, and isotonic regression turns the raw scores into
probabilities of the good label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from lakefeeds.llm.batches import float_rows, summed

FEATURES = 256
RIDGE = 1e-3
# Raw scores are binned this finely between the bounds before calibration.
BINS, LOWEST, HIGHEST = 3000, -1.0, 2.0

# Byte classes whose share of a text is a statistic of its own.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'\"-()",
           b"!", b"#$%&*@^~=+", b"|<>[]{}\\/_`", bytes(range(128, 256)))
SIZE = len(CLASSES) + 7


def statistics_of(text: str) -> np.ndarray:
    """The statistics of one text; every ratio of an empty text is 0."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, m = max(len(data), 1), max(len(words), 1)
    distinct = set(words)
    shares = [counts[list(c)].sum() / n for c in CLASSES]
    return np.array([*shares, np.log1p(len(data)), np.log1p(len(words)), min(n / m, 50),
                     len(distinct) / m, sum(map(len, distinct)) / n,
                     len(set(lines)) / max(len(lines), 1),
                     sum(not word[-1].isalnum() for word in words) / m])


@pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """Document statistics of a text column; a null text counts as an empty one."""
    return texts.fillna("").map(statistics_of)


@dataclass
class QualityModel:
    """Kernel features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = (rows - self.mean) / self.scale @ self.waves + self.phases
        return np.hstack([np.cos(angles), np.ones((len(rows), 1))])

    def bins(self, rows: np.ndarray) -> np.ndarray:
        scores = self.features(rows) @ self.weights
        return np.clip((scores - LOWEST) / (HIGHEST - LOWEST) * BINS, 0, BINS - 1)

    def score(self, stats: Column | str) -> Column:
        """Calibrated probability of the good label, from a statistics column."""
        model = self

        @pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            return pd.Series(np.interp(model.bins(np.stack(rows.to_numpy())), model.raw,
                                       model.calibrated))
        return scored(stats)


def monotone(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest non-decreasing values by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1:] = [last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(rows: DataFrame, features: int = FEATURES, ridge: float = RIDGE,
        seed: int = 7) -> QualityModel:
    """Fit on all rows of (``stats`` array<double>, ``label`` 0..1).

    Three passes add up fixed-size totals: moments, normal equations and the
    binned scores of the calibration. Without any rows every score is 0.5.
    """
    rows = rows.select("stats", F.col("label").cast("double").alias("label"))

    def moments():
        def step(batch):
            x = float_rows(batch.column("stats"))
            return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
        return step

    total = summed(rows, 1 + 2 * SIZE, moments)
    count = max(total[0], 1)
    mean = total[1:SIZE + 1] / count
    spread = np.sqrt(np.maximum(total[SIZE + 1:] / count - mean**2, 0))
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0),
                         rng.normal(0, 1 / np.sqrt(SIZE), (SIZE, features)),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1),
                         np.array([0.0]), np.array([0.5]))
    if not total[0]:
        return model
    width = features + 1

    def equations():
        def step(batch):
            z = model.features(float_rows(batch.column("stats")))
            return np.concatenate([(z.T @ z).ravel(), z.T @ batch.column("label").to_numpy()])
        return step

    total = summed(rows, width * width + width, equations)
    matrix = total[:-width].reshape(width, width) + ridge * count * np.eye(width)
    model.weights = np.linalg.solve(matrix, total[-width:])

    def outcomes():
        def step(batch):
            at = model.bins(float_rows(batch.column("stats"))).astype(int)
            labels = batch.column("label").to_numpy()
            return np.concatenate([np.bincount(at, minlength=BINS),
                                   np.bincount(at, labels, minlength=BINS)])
        return step

    seen, good = np.split(summed(rows, 2 * BINS, outcomes), 2)
    held = np.flatnonzero(seen)
    model.raw = held + 0.5
    model.calibrated = monotone(good[held] / seen[held], seen[held])
    return model


def labelled(documents: DataFrame, labels: DataFrame, trained_on: Column) -> DataFrame:
    """Statistics and mean quality label of the labelled documents to learn from.

    ``trained_on`` chooses them by ``doc_id``. Statistics are taken before the
    join, so no text is shuffled. Null ids match nothing; several labels of one
    document are averaged.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.avg("quality").alias("label"))
    rows = documents.where(trained_on).select("doc_id", statistics("text").alias("stats"))
    return rows.join(marks, "doc_id")
