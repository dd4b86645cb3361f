"""Text quality from compressed sizes.

A compressor that knows good texts packs good texts tighter than one that knows bad
texts.  Two zstandard dictionaries are built, one from documents labelled good and one
from documents labelled bad.  Every text is compressed with both, in pieces, so that the
dictionaries matter as much at the end of a long text as at its start.  The difference of
the two sizes, divided by the text's size, is calibrated to a probability by logistic
regression on labelled documents that the dictionaries haven't seen.

Training reads at most about ``SAMPLE_ROWS`` labelled documents.  The dictionaries have
at most ``DICTIONARY_BYTES`` each and are broadcast.  Scoring shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm.labels import held_out, labelled_sample, logistic

SAMPLE_ROWS = 16_000
DICTIONARY_BYTES = 112_640
#: Characters of a labelled text that go into a dictionary's training, from a place drawn at random.
EXCERPT = 3_000
#: Bytes compressed at a time.
PIECE = 2_000
LEVEL = 3
#: Documents below this probability of being good are rejected.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights of the calibration: constant, difference, packed share."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


def _dictionary(excerpts: list[bytes]) -> bytes:
    """A dictionary of the excerpts; of very few, which can't be trained on, the excerpts themselves."""
    if len(excerpts) >= 100:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, excerpts, k=200, d=8, steps=1
        ).as_bytes()
    return b"".join(excerpts)[-DICTIONARY_BYTES:]


def packed_sizes(spark: SparkSession, good: bytes, bad: bytes):
    """A function from texts to their size in bytes, plain and packed with either dictionary."""
    shared = spark.sparkContext.broadcast((good, bad))

    @F.arrow_udf("struct<plain: long, good: long, bad: long>")
    def sizes(texts: pa.Array) -> pa.Array:
        by = [_compressor(d).compress for d in shared.value]
        out = np.zeros((3, len(texts)), np.int64)
        for row, text in enumerate(texts):
            data = memoryview((text.as_py() or "").encode("utf-8"))
            pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
            out[:, row] = len(data), *(sum(len(pack(p)) for p in pieces) for pack in by)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["plain", "good", "bad"])

    return sizes


def _signals(sizes: str) -> list[Column]:
    """What the calibration weighs: a constant, the difference of sizes, the packed share."""
    plain = F.col(f"{sizes}.plain") + 100.0
    good, bad = F.col(f"{sizes}.good"), F.col(f"{sizes}.bad")
    return [F.lit(1.0), 100 * (bad - good) / plain, 4 * F.least(good, bad) / plain]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from the labelled documents that aren't held out.

    With no labelled documents of either kind every score is near the share of good ones,
    or one half without any label.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS)
    for_dictionary = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)) == 0
    room = F.greatest(F.length("text") - EXCERPT, F.lit(1))
    start = (1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), room)).cast("int")
    excerpts: tuple[list[bytes], list[bytes]] = [], []
    rows = sample.where(for_dictionary).select(
        "label", F.substring("text", start, F.lit(EXCERPT)).alias("excerpt")
    )
    for label, excerpt in sorted(rows.collect()):
        excerpts[label > 0].append(excerpt.encode("utf-8"))
    bad, good = map(_dictionary, excerpts)
    measured = sample.where(~for_dictionary).select(
        "label", packed_sizes(spark, good, bad)(F.col("text")).alias("sizes")
    )
    table = np.array(sorted(measured.select("label", *_signals("sizes")).collect()), np.float64)
    weights = logistic(table[:, 1:], table[:, 0]) if len(table) else np.zeros(3)
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """``docs`` with the probability of being good in column ``out``, which replaces one of that name.

    Each row is scored by its whole text alone.  Null and empty texts get the score of
    a text of no bytes.
    """
    sizes = packed_sizes(docs.sparkSession, model.good, model.bad)
    # A name that is longer than every column's is none of them.
    name = "_" * (1 + max(map(len, docs.columns)))
    total = sum(w * s for w, s in zip(model.weights, _signals(name), strict=True))
    return (
        docs.withColumn(name, sizes(F.col("text")))
        .withColumn(out, 1 / (1 + F.exp(-total)))
        .drop(name)
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
