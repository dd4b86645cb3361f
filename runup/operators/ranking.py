"""Ranking operators: top-k groups and top-n members per group, pivoted.

Both are built from aggregates and a ranked window so that Spark plans them as
``TakeOrderedAndProject`` (top-k) or a ``WindowGroupLimit`` that runs once
before the shuffle and once after it (top-n per group).  The partial limit
means a group holding a third of the data still ships at most n rows per input
partition to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    measure: str,
    key: str,
    k: int = 5,
) -> DataFrame:
    """The ``k`` rows with the largest ``measure``.

    Nulls rank below every number; ties go to the smaller ``key``, with a null
    key last.  Fewer rows give fewer results.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    name: str = "pos",
) -> DataFrame:
    """Number the rows of each ``group`` from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))


def top_n_pivot(
    counts: DataFrame,
    group: str,
    item: str,
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per ``group``: its first ``len(columns)`` items in ``order``.

    ``counts`` holds one row per (group, item).  The item ranked i-th lands in
    ``columns[i - 1]``; missing ranks stay null.  The ranking filter sits right
    after the window, so Spark applies a group limit before and after the
    shuffle instead of ranking every row of a large group in one task.
    """
    n = len(columns)
    ranked = rank_within(counts, group, order).where(F.col("pos") <= n)
    pivoted = ranked.groupBy(group).pivot("pos", list(range(1, n + 1))).agg(F.first(item))
    return pivoted.select(
        F.col(group), *[F.col(str(i + 1)).alias(c) for i, c in enumerate(columns)]
    )
