"""Draws the documents that read most like a target text collection, by importance resampling.

A text's features are its runs of one to ``WIDTH`` words, hashed to ``BUCKETS``.  How much more often the
target uses a bucket than the documents do is its gain, kept in one array of fixed size.  The sum
of a document's gains is its log weight.  Adding Gumbel noise to it and taking the highest sums
draws without replacement in proportion to the weights.  The noise comes from a hash of the
id, so a repeated run draws the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm.regular_sampling import with_ranks
from runup.llm.words import PLAIN
from runup.operators.lineage import materialize

WIDTH, BUCKETS = 3, 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Documents to draw, in per cent of those that are long enough.
PER_CENT = 5


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``WIDTH`` words.

    Words are runs of ASCII letters and digits and of everything outside ASCII; A-Z count as a-z.
    """
    words = (text or "").encode("utf-8").translate(PLAIN).lower().split()
    if not words:
        return 0, np.zeros(0, np.int64)
    # A checksum goes on from that of the run without its last word, over a space and that word.
    spaced = (b" " + b" ".join(words)).replace(b" ", b"\n ").split(b"\n")[1:]
    sums = found = list(map(crc32, words))
    for width in range(1, WIDTH):
        sums = list(map(crc32, spaced[width:], sums))
        found = found + sums
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, rounded down."""
    all_documents, all_target = float(documents.sum()), float(target.sum())
    return np.array(
        [
            floor(1000 * log((t + 1) * (all_documents + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel number, rounded down, drawn by a hash of the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / (1 << 32)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, per_cent: int = PER_CENT, seed: int = 42) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words, n_features, weight, score, rank``.

    ``rank`` counts the drawn documents from 1 by falling score, then by id; it is null for the others.
    ``doc_id`` is a whole number; null comes before all others.  Null texts have no words.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = [(n, len(at), gains[at].sum()) for n, at in (feature_buckets(t.as_py()) for t in texts)]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", weigh(F.col("text")).alias("w")).select("doc_id", "w.*")
    score = F.col("weight") + noise(F.col("doc_id"), seed)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")
    scored = materialize(weighed.select("*", score.alias("score"), order), "document-weights")
    long_enough = F.col("n_words") >= LEAST_WORDS
    ranked = with_ranks(scored.where(long_enough), per_cent * scored.where(long_enough).count() // 100)
    return ranked.unionByName(scored.where(~long_enough), allowMissingColumns=True).drop("id")


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighs every document by its likeness to the benchmark texts and ranks the drawn ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
