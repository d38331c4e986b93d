"""Bounded, reproducible training samples of labelled documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, modulus: int) -> Column:
    """crc32 of an id's text modulo ``modulus``; NULL for a NULL id."""
    return F.crc32(F.col(column).cast("string")) % modulus


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int
) -> tuple[pd.DataFrame, float]:
    """(text, label) of at most ``per_class`` labelled documents of class 0 and of class 1.

    The choice follows a hash of doc_id, so it does not depend on order or partitions. Rows
    with a null label, id or text are left out.

    The second result makes up for a class of which only a part was taken: added to the log odds
    of class 1 that hold in the sample, it gives those among all labelled documents.
    """
    rows = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    per_taken = [max(1.0, sizes.get(c, 0) / per_class) for c in (0, 1)]
    order = F.xxhash64("doc_id")
    chosen = [rows.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_class ids
    texts = documents.select("doc_id", F.col("text").cast("string")).where(F.col("text").isNotNull())
    found = texts.join(chosen, "doc_id").toPandas()
    examples = found.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]
    return examples, float(np.log(per_taken[1] / per_taken[0]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a constant last feature, by Newton's method."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (labels - p) - 1e-2 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights
