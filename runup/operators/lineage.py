"""Cutting lineage by writing intermediate results to shared storage.

Iterative and multi-use plans are materialised as Parquet tables in a new
folder under the session's checkpoint folder (``spark.checkpoint.dir``), the
shared location the cluster names for durable intermediate data.  Reading the
table back starts a fresh plan, so recomputing a lost partition never replays
earlier rounds, and the result is computed once even when used twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the session's checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or pass an explicit folder")
    return os.path.join(base, "runup", f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that file system names it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(found)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a new scratch table and return it read back."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

