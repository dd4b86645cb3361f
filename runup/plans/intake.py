"""Intake of delivered files: parsing, preamble, width, inventory and arrival checks.

All jobs read ``catalogue_lines`` (one row per physical line of a delivered
file).  File-level facts are aggregated per file before anything is ordered,
so even a file holding a third of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.operators.lineage import materialize
from runup.operators.prefix import running_before
from runup.schema import PREAMBLE_RECORDS, RAW_WIDTH
from runup.sources.delimited import number_lines, scan_records
from runup.sources.tables import read_lines

# A file sent this long before an earlier-landed file's sending time is late.
LATE_AFTER_MICROS = 48 * 3600 * 1_000_000


def csv_scan(lines: DataFrame) -> DataFrame:
    """Every record of every file, preamble included, with its fields."""
    return scan_records(lines).select("file_name", "record_no", "n_fields", "fields")


def skip_preamble(records: DataFrame) -> DataFrame:
    """Records after the first two of each file: ``file_name, record_no, n_fields``."""
    return records.where(F.col("record_no") > PREAMBLE_RECORDS).select(
        "file_name", "record_no", "n_fields"
    )


def width_errors(records: DataFrame) -> DataFrame:
    """Data records whose field count is not 26."""
    return skip_preamble(records).where(F.col("n_fields") != RAW_WIDTH)


def file_times(lines: DataFrame) -> DataFrame:
    """One row per file: its landing and sending time (the earliest if lines disagree)."""
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.min("sent_at").alias("sent_at")
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: physical and blank lines, records, data records and its times."""
    physical = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("blank_lines"),
        F.min("landed_at").alias("landed_at"),
        F.min("sent_at").alias("sent_at"),
    )
    records = (
        number_lines(lines.select("file_name", "line_no", "line"))
        .groupBy("file_name")
        .agg(F.count(F.when(F.col("starts"), 1)).alias("records"))
    )
    return physical.join(records, "file_name", "left").select(
        "file_name",
        "lines",
        "blank_lines",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.greatest(F.coalesce(F.col("records"), F.lit(0)) - PREAMBLE_RECORDS, F.lit(0))
        .cast("long")
        .alias("data_records"),
        "landed_at",
        "sent_at",
    )


def late_files(lines: DataFrame) -> DataFrame:
    """Files sent more than 48 hours before a file that landed earlier was sent.

    Files are ordered by landing time, ties by name.  ``lag`` is the whole
    seconds between the latest earlier sending time and the file's own.
    """
    files = file_times(lines)
    ordered = running_before(files, ["landed_at", "file_name"], "sent_at", "latest_before", "max")
    gap = F.expr("timestampdiff(MICROSECOND, sent_at, latest_before)")
    return ordered.where(gap > LATE_AFTER_MICROS).select(
        "file_name",
        "landed_at",
        "sent_at",
        F.expr("timestampdiff(SECOND, sent_at, latest_before)").cast("long").alias("lag"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats a file that landed earlier.

    A file's content is its lines in order.  Each file gets a fingerprint from
    its line count, its total length and two independent 64-bit hash sums over
    (line number, line); files sharing a fingerprint form a group, and the
    first to land (ties by name) is the original.  Every reported pair is then
    verified line by line with an equi-join, so a hash collision can never
    report different content as a copy.
    """
    per_line = lines.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        F.xxhash64("line_no", "line").cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.lit("runup"), "line", "line_no").cast("decimal(20,0)").alias("h2"),
    )
    prints = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("line")).alias("chars"),
        F.sum("h1").alias("s1"),
        F.sum("h2").alias("s2"),
        F.min("landed_at").alias("landed_at"),
    )
    # Written once: one row per file, used on both sides of the search.
    files = materialize(prints, "file-prints")
    key = ["n", "chars", "s1", "s2"]
    originals = files.groupBy(*key).agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    found = files.join(originals, key).where(F.col("file_name") != F.col("original"))
    pairs = materialize(found.select("file_name", "original", "n"), "resent-pairs")
    copy_lines = per_line.select("file_name", "line_no", "line").join(
        pairs.select("file_name", "original"), "file_name"
    )
    # Only lines of files that were sent again take part.
    orig_lines = per_line.select(
        F.col("file_name").alias("original"),
        "line_no",
        F.col("line").alias("orig_line"),
    ).join(pairs.select("original"), "original", "left_semi")
    matched = (
        copy_lines.join(orig_lines, ["original", "line_no"])
        .where(F.col("line") == F.col("orig_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return (
        pairs.join(matched, "file_name")
        .where(F.col("matched") == F.col("n"))
        .select("file_name", "original")
    )


# --------------------------------------------------------------------------
# Jobs over a tables folder


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every delivered file into records of positional text fields."""
    return csv_scan(read_lines(spark, tables_dir))


def csv_skip_preamble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data records of each file, after its two preamble records."""
    return skip_preamble(scan_records(read_lines(spark, tables_dir)))


def csv_width_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records that do not have exactly 26 fields."""
    return width_errors(scan_records(read_lines(spark, tables_dir)))


def file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each delivered file on intake."""
    return file_inventory(read_lines(spark, tables_dir))


def late_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after files sent more than two days later."""
    return late_files(read_lines(spark, tables_dir))


def resent_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content repeats an earlier-landed file."""
    return resent_files(read_lines(spark, tables_dir))


LATE_FILES_SQL = """
WITH f AS (SELECT file_name, min(landed_at) AS landed_at, min(sent_at) AS sent_at
           FROM catalogue_lines GROUP BY file_name),
o AS (SELECT *, max(sent_at) OVER (ORDER BY landed_at, file_name
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM f)
SELECT file_name, landed_at, sent_at,
       CAST(floor((epoch_us(prev) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag
FROM o WHERE epoch_us(prev) - epoch_us(sent_at) > 172800000000
"""

RESENT_FILES_SQL = """
WITH c AS (SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS content,
                  min(landed_at) AS landed_at
           FROM catalogue_lines GROUP BY file_name),
r AS (SELECT file_name,
             first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original
      FROM c)
SELECT file_name, original FROM r WHERE file_name <> original
"""
