"""Bounded samples of labelled documents, and the logistic regression that is fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the third that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """`doc_id`, `text` and `label` of about `max_rows` labelled documents at most, without the held-out ones.

    Rows are chosen by a hash of `doc_id`; if there are fewer, all are taken. Rows whose label is null are left out.
    """
    known = labels.where(~held_out("doc_id")).select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return documents.select("doc_id", "text").join(chosen, "doc_id")


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept for targets from 0 to 1, by Newton's method; `ridge` holds the weights near 0."""
    rows = np.column_stack([features, np.ones(len(features))]).astype(float)
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        chance = logistic(rows @ weights)
        slope = rows.T @ (chance - targets) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -500, 500)))
