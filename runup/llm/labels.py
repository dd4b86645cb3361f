"""Labelled documents for training classifiers, and those held out for testing them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of so many documents, by a checksum of the id, one is held out from training.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document serves only to test what was learnt from the others."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of about ``rows`` labelled documents, or of all if they are fewer.

    Held-out documents, null texts and null labels are left out.  A document labelled
    more than once counts with its largest label.  The sample is drawn by a hash of the
    id, so it is the same on every run.  The drawn labels, at most about ``rows``, are
    broadcast to the documents, whose texts aren't shuffled.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    share = int(min(1.0, rows / max(1, known.count())) * 1_000_000)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(drawn), "doc_id")
    )


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression of a few columns, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights
