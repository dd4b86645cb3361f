"""Delivered files as they arrive: plain text in a folder, read into numbered lines.

Spark splits a large text file among many tasks, so no task knows the number of the line it
starts with.  Each row therefore carries its file, the byte at which its split starts and an
id that rises by one from row to row of a split.  The rows are written once, which fixes
these ids.  The lines of each split are then counted, and a running sum over this small table
of splits gives each split its first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runup.operators.lineage import hadoop_path, materialize
from runup.schema import LINES_SCHEMA

# For batch and streaming text readers alike.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def text_rows(raw: DataFrame, folder: str) -> DataFrame:
    """Rows of a text reader over ``folder`` with the file, its time and the split they are from.

    ``file_name`` is the path below the folder.
    """
    _, root = hadoop_path(raw.sparkSession, folder)
    path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    below = F.substr(path, F.lit(len(root.toUri().getRawPath().rstrip("/")) + 2))
    return raw.select(
        # A plus sign stands for itself in a path, not for a space.
        F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        # What Spark split at line feeds may still hold carriage returns that end lines.
        F.explode(F.split(F.regexp_replace("value", r"\r\z", ""), "\r")).alias("line"),
    )


def number_text_rows(rows: DataFrame) -> DataFrame:
    """Lines of delivered files, numbered from 1 in each file, from the rows of :func:`text_rows`.

    A plain file doesn't say when it was sent, so ``sent_at`` equals ``landed_at``.
    """
    rows = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()), "text-rows")
    split = ["file_name", "split_start"]
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        rows.groupBy(*split)
        .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    line_no = F.col("before") + F.col("row_id") - F.col("first_id") + 1
    numbered = rows.join(splits, split).withColumn("line_no", line_no)
    return numbered.withColumn("sent_at", F.col("landed_at")).select(LINES_SCHEMA.names)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files in ``folder`` and below it, whatever ends their lines (LF, CR or CRLF)."""
    return number_text_rows(text_rows(spark.read.options(**TEXT_OPTIONS).text(folder), folder))
