"""Exact ranks of the highest rows of a table, by parallel sorting with regular samples.

Each partition is sorted into a run, and rows at regular distances are taken from it.  The samples of all
runs give splitters, which cut the whole order into segments of about equal size.  The rows of a
segment are exchanged and merged in one task, and the number of rows in the segments before it
turns their places there into ranks.  Segments that start after the last rank asked for stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows taken from each run, at least, if it has as many; less than twice that are taken.
SAMPLES = 128
#: Segments at most, whatever the number of partitions.
MOST_SEGMENTS = 1000


def _regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (score, id) at regular distances of one sorted run, and the distance."""
    step, seen, taken = 1, 0, []
    for batch in batches:
        at = np.arange(-seen % step, batch.num_rows, step)
        taken += zip(*(c.take(pa.array(at)).to_pylist() for c in batch.columns), strict=True)
        seen += batch.num_rows
        while len(taken) >= 2 * SAMPLES:
            taken, step = taken[::2], step * 2
    scores, ids = zip(*taken, strict=True) if taken else ((), ())
    steps = np.full(len(taken), step)
    yield pa.record_batch([pa.array(scores, pa.int64()), pa.array(ids, pa.int64()), steps], ["score", "id", "step"])


def _splitters(samples: list[tuple[int, int, int]], segments: int) -> list[tuple[int, int]]:
    """Distinct rows (minus score, id) that cut the order into segments of about equal size."""
    samples = sorted((-score, i, step) for score, i, step in samples)
    before = np.cumsum([0, *(step for *_, step in samples)])
    at = np.searchsorted(before, np.arange(1, segments) * before[-1] / segments)
    return sorted({samples[min(k, len(samples) - 1)][:2] for k in at}) if samples else []


def with_ranks(rows: DataFrame, count: int) -> DataFrame:
    """Adds ``rank`` to ``rows``: 1 to ``count`` by falling ``score``, then rising ``id``; else null.

    ``score`` and ``id`` are whole numbers, not null.  ``rows`` is read several times, so it should be a
    written table.  Rows that are equal in both get different ranks, in any order.
    """
    spark = rows.sparkSession
    segments = min(MOST_SEGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    runs = rows.select("score", "id").sortWithinPartitions(F.desc("score"), "id")
    samples = runs.mapInArrow(_regular, "score long, id long, step long").collect()
    splitters = _splitters([tuple(r) for r in samples], segments)

    @F.arrow_udf("int")
    def segment_of(scores: pa.Array, ids: pa.Array) -> pa.Array:
        first = np.array([s for s, _ in splitters], np.int64)
        scores = -scores.to_numpy()
        at = np.searchsorted(first, scores)
        # Where a splitter has the same score, the id decides.
        for row in np.flatnonzero(np.searchsorted(first, scores, "right") > at):
            at[row] = bisect_left(splitters, (scores[row], ids[row].as_py()))
        return pa.array(at, pa.int32())

    dealt = rows.withColumn("segment", segment_of("score", "id"))
    sizes = dict(map(tuple, dealt.groupBy("segment").count().collect()))
    before = [0, *accumulate(sizes.get(k, 0) for k in range(len(splitters) + 1))]
    asked = F.lit(bisect_left(before, count))
    merged = Window.partitionBy("segment").orderBy(F.desc("score"), "id")
    offset = F.element_at(F.lit(before), F.col("segment") + 1)
    rank = (F.row_number().over(merged) + offset).cast("long")
    ranked = dealt.where(F.col("segment") < asked).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    rest = dealt.where(F.col("segment") >= asked).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("segment")
