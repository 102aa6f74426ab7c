"""Bounded samples of labelled texts, and probabilities from scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, the same ones on every run.

    The chosen keys are few enough to broadcast, so the texts are not shuffled.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(rows)
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.coalesce(text, F.lit("")).alias("text"), "label")


def fit_logistic(values: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of the label's log-odds as a line in ``values``.

    Targets are pulled in a little from 0 and 1, so that separable classes keep
    finite odds.
    """
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.stack([values, np.ones(len(values))], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - target) + ridge * beta
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return float(beta[0]), float(beta[1])
