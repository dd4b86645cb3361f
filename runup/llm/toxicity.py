"""Toxicity by logistic regression over hashed word sequences, trained with FTRL-proximal.

Features are the distinct words, word pairs and pairs with one word left out between
them, each hashed to one of ``DIMENSIONS`` coordinates.  FTRL-proximal gives every
coordinate its own learning rate, and its L1 penalty keeps the weights of all but telling
features at exactly zero.  What is left is small enough to broadcast, at most
``DIMENSIONS`` numbers, and texts are scored where they lie.

FTRL learns row by row, so training is one task.  It streams at most about
``SAMPLE_ROWS`` labelled documents, ``EPOCHS`` times, and keeps only the coordinates and
two numbers for each document: its last sum of weights, taken before it was learnt from,
and its label.  These calibrate the sums to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm.labels import held_out, labelled_sample, logistic
from runup.llm.words import PLAIN, WordHashes, mixed

SAMPLE_ROWS = 12_000
EPOCHS = 2
DIMENSIONS = 1 << 20
#: Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.1
#: Scores from here on count as toxic.
THRESHOLD = 0.5


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Coordinates of a text's words, pairs and skip-pairs, with repeats.  Coordinate 0 is the constant."""
    words = hashes.of(text.lower().encode("utf-8").translate(PLAIN).split())
    found = [words, mixed(words[:-1], words[1:]), mixed(words[:-2] + np.uint64(1), words[2:])]
    return (np.concatenate(found) % np.uint64(DIMENSIONS - 1)).astype(np.int64) + 1


class Ftrl:
    """The state of FTRL-proximal: two numbers for each coordinate."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, penalty = self.z[at], np.where(at == 0, 0.0, L1)
        rate = (BETA + np.sqrt(self.n[at])) / ALPHA + L2
        return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / rate

    def learn(self, at: np.ndarray, label: int) -> float:
        """Updates the coordinates ``at`` and returns the sum of their weights before that."""
        weights = self.weights(at)
        total = float(weights.sum())
        slope = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = n + slope**2
        return total


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The weight of every coordinate, learnt from labelled documents that aren't held out.

    Without any labelled document nothing counts as toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)
    epochs = F.explode(F.sequence(F.lit(1), F.lit(EPOCHS)))
    ordered = (
        sample.select("doc_id", "text", "label", epochs.alias("epoch"))
        .repartition(1)
        .sortWithinPartitions("epoch", F.xxhash64("doc_id", "epoch"), "text")
        .select("text", "label")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes, seen = Ftrl(), WordHashes(), []
        for batch in batches:
            for text, label in zip(*batch.columns, strict=True):
                at = np.concatenate([[0], np.unique(features(text.as_py(), hashes))])
                seen.append((model.learn(at, label.as_py()), label.as_py()))
        total, label = np.array(seen[len(seen) * (EPOCHS - 1) // EPOCHS :]).reshape(-1, 2).T
        weights = model.weights(np.arange(DIMENSIONS))
        if label.any():
            constant, slope = logistic(np.stack([np.ones(len(total)), total], 1), label)
            weights *= slope
            weights[0] += constant
        kept = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(kept), pa.array(weights[kept])], ["at", "weight"])

    learnt = ordered.mapInArrow(train, "at long, weight double").collect()
    weights = np.zeros(DIMENSIONS)
    weights[0] = 0 if learnt else -30
    for at, weight in learnt:
        weights[at] = weight
    return weights


def toxicity(spark: SparkSession, weights: np.ndarray):
    """A function from a text column to the probability that the text is toxic.

    Null and empty texts get the score of a text without words.
    """
    at = np.flatnonzero(weights)
    shared = spark.sparkContext.broadcast((at, weights[at]))
    hashes = WordHashes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = np.zeros(DIMENSIONS)
        weight[shared.value[0]] = shared.value[1]
        telling, total = weight != 0, np.full(len(texts), weight[0])
        for row, text in enumerate(texts):
            found = features(text.as_py() or "", hashes)
            total[row] += weight[np.unique(found[telling[found]])].sum()
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    score = toxicity(spark, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
