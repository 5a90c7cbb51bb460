"""Logistic regression on the driver for bounded samples and over Spark tables of any size, and the learning split."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy, never for learning: a quarter, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Logistic:
    """Ridge-penalised logistic regression on standardised features, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15):
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        z = self._design(x)
        self.weights = np.zeros(z.shape[1])
        for _ in range(steps):
            slope, curve = newton_sums(z, y, self.weights)
            self.weights = newton_step(self.weights, slope, curve, ridge)

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack(((x - self.mean) / self.scale, np.ones(len(x))))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._design(x) @ self.weights, -30, 30)


def newton_sums(z: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the loss over some rows; those of disjoint rows add up."""
    p = sigmoid(z @ weights)
    return z.T @ (p - y), (z * (p * (1 - p) + 1e-6)[:, None]).T @ z


def newton_step(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: float = 1.0, longest: float = np.inf) -> np.ndarray:
    """Weights after one step; the last one, the intercept, is hardly penalised.

    A step that moves a weight by more than ``longest`` is shortened to that, which keeps
    it from overshooting when the rows changed since the step before.
    """
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    step = np.linalg.solve(curve + np.diag(penalty), slope + penalty * weights)
    return weights - step * min(1.0, longest / max(np.abs(step).max(), 1e-12))


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """``measure`` of every batch, a vector of ``size`` figures, added up over the whole table by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "value"])

    found = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return out
