"""Running aggregates in a global order, computed without a single-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task.  :func:`running_before` gives the same result in two levels instead:

1. Range-partition the rows on the order keys and write them to a scratch
   table with their partition id, so each id stands for a fixed, ordered
   slice of the data.
2. Within each slice, a window partitioned by the slice id gives the running
   aggregate of the rows before each row.
3. One row per slice carries the slice total; a window over these few rows
   (at most the number of partitions) gives each slice's offset, which is
   broadcast back - its size is bounded by the partition count.

The order keys must be unique, so the order is total and the result is
deterministic.  The written table fixes the slices even if a partition has to
be recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runup.operators.lineage import materialize

_AGGS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
}


def running_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` aggregate of ``value`` over all rows before each row.

    Rows are ordered by the unique keys ``order``.  The first row gets null.
    ``how`` is ``'sum'`` or ``'max'``.
    """
    agg, combine = _AGGS[how]
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order]).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "ranged",
    )
    in_slice = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = ranged.withColumn(
        "_local", agg(value).over(in_slice.rowsBetween(Window.unboundedPreceding, -1))
    )
    slices = ranged.groupBy("_slice").agg(agg(value).alias("_total"))
    offsets = slices.withColumn(
        "_offset",
        agg("_total").over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("_slice", "_offset")
    joined = local.join(F.broadcast(offsets), "_slice", "left")
    result: Column = F.coalesce(
        combine(F.col("_offset"), F.col("_local")), F.col("_offset"), F.col("_local")
    )
    if how == "max":
        # greatest() skips nulls already; keep the same null rule as sum.
        result = F.greatest(F.col("_offset"), F.col("_local"))
    return joined.withColumn(out, result).drop("_slice", "_local", "_offset")
