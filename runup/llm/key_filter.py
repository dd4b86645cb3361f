"""A small filter that leaves out most rows whose key isn't in a table, before they are shuffled.

Each key sets one of ``2 ** FILTER_BITS`` bits.  Spark builds the bits in parallel, as bitmaps; together they
take 16 MB at most.  While few bits are set, the upper half is folded onto the lower one, so that
the filter of a small table is small.  A key that isn't in the table passes if it shares a
bit with one that is, so a join or count still has to follow.  A very large table sets most bits and
lets everything pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27
#: Bits of one of Spark's bitmaps.
BITMAP = 8 * 4096
#: A filter is folded while it has more bits than this for each one set.
SPARSE = 128


def _folded(bits: np.ndarray) -> np.ndarray:
    """The same filter over the fewest bits, a power of two, that leave it sparse."""
    while len(bits) > BITMAP // 8 and SPARSE * int(np.bitwise_count(bits).sum()) < 8 * len(bits):
        lower, upper = np.split(bits, 2)
        bits = lower | upper
    return bits


def key_filter(keys: DataFrame) -> Callable[[Column | str], Column]:
    """A function that tells whether a column of whole numbers may be among ``keys`` (first column)."""
    bits = F.pmod(F.col(keys.columns[0]).cast("long"), F.lit(1 << FILTER_BITS))
    number, place = F.floor(bits / BITMAP).cast("int"), (bits % BITMAP)
    maps = keys.select(number.alias("number"), place.alias("place")).where("place is not null")
    found = np.zeros(((1 << FILTER_BITS) // BITMAP, BITMAP // 8), np.uint8)
    for row in maps.groupBy("number").agg(F.bitmap_construct_agg("place").alias("bits")).toLocalIterator():
        found[row.number] = np.frombuffer(row.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(_folded(found.reshape(-1)))

    @F.arrow_udf("boolean")
    def may_be(column: pa.Array) -> pa.Array:
        bits = shared.value
        at = column.fill_null(0).to_numpy(zero_copy_only=False) & (8 * len(bits) - 1)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return may_be
