"""Logistic regression on a bounded sample, and the choice of that sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_column: str = "doc_id") -> DataFrame:
    """(doc_id, text columns..., label) of at most ``max_rows`` labelled documents.

    The choice depends on the ids alone.  The chosen labels are few, so they
    are broadcast and no text is shuffled.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(max_rows))
    return docs.join(F.broadcast(chosen), id_column)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0,
                 steps: int = 30) -> np.ndarray:
    """Weights (the constant first) by Newton's method; ``y`` may hold probabilities."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights
