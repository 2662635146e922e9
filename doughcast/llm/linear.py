"""Logistic regression on sparse rows, for models fitted on a bounded sample of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a model learns from.
SAMPLE_ROWS = 4_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, learnable: Column, measure: Callable[[pd.Series], pd.DataFrame], schema: str,
    doc_id: str = "doc_id", text: str = "text",
) -> pd.DataFrame:
    """What ``measure`` finds in about ``SAMPLE_ROWS`` labelled texts, drawn by a hash of their id, with ``target``.

    ``learnable`` says which ids a model may learn from. Whole texts are measured in Spark tasks, and only the
    measures, columns of ``schema``, are collected. Null texts and null labels are left out.
    """
    known = labels.where(F.col(target).isNotNull() & learnable).groupBy(doc_id).agg(F.max(target).alias("target"))
    share = SAMPLE_ROWS / max(SAMPLE_ROWS, known.count())
    drawn = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id), F.col(text).alias("text"))
    found = rows.join(F.broadcast(drawn), doc_id)  # about SAMPLE_ROWS pairs of numbers
    found = found.select(F.col(doc_id).cast("string").alias("doc_id"), F.xxhash64("text").alias("mark"), "text", F.col("target").cast("int").alias("target"))

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.concat([frame.drop(columns="text"), measure(frame["text"])], axis=1)

    rows = found.mapInPandas(measured, f"doc_id string, mark long, target int, {schema}")
    return rows.orderBy("mark", "doc_id").toPandas()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class SparseRows:
    """Rows of a wide matrix, each given as its columns and their values."""

    def __init__(self, columns: list[np.ndarray], values: list[np.ndarray], width: int):
        self.rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
        self.columns = np.concatenate([*columns, np.empty(0, dtype=np.int64)]).astype(np.int64)
        self.values = np.concatenate([*values, np.empty(0)])
        self.height, self.width = len(columns), width

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], minlength=self.height)

    def transposed_dot(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], minlength=self.width)


def fit_logistic(
    rows: SparseRows, target: np.ndarray, sparsity: float, steps: int = 120, rate: float = 0.5
) -> tuple[np.ndarray, float]:
    """Weights and intercept for targets between 0 and 1.

    Adaptive gradient steps over all rows; ``sparsity`` is the L1 penalty that
    keeps columns without a clear effect at exactly 0.
    """
    weights, scale = np.zeros(rows.width), np.full(rows.width, 1e-12)
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    intercept, intercept_scale = float(np.log(share / (1 - share))), 1e-12
    for _ in range(steps if rows.height else 0):
        errors = (sigmoid(rows.dot(weights) + intercept) - target) / rows.height
        slope = rows.transposed_dot(errors)
        scale += slope**2
        step = rate / np.sqrt(scale)
        moved = weights - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        intercept_scale += errors.sum() ** 2
        intercept -= rate * errors.sum() / np.sqrt(intercept_scale)
    return weights, intercept


def calibrate(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores of unseen rows into log-odds of the truth (Platt scaling)."""
    positive = truth.sum()
    # Targets just inside 0 and 1 keep the slope finite where the scores part the classes cleanly.
    goal = np.where(truth > 0, (positive + 1) / (positive + 2), 1 / (len(truth) - positive + 2))
    design = np.stack([scores, np.ones(len(scores))], axis=1)
    found = np.array([1.0, 0.0])
    if not 0 < positive < len(truth):
        return 1.0, 0.0
    for _ in range(50):
        chance = sigmoid(design @ found)
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, design.T @ (chance - goal) + 1e-3 * (found - [1.0, 0.0])), -2, 2)
    return float(max(found[0], 1e-3)), float(found[1])
