"""Loads that look at what the model already holds: new records only, corrected files, and a fresh start."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.operators.lineage import materialize, scratch_folder
from runup.operators.prefix import running_before
from runup.plans.cleanse import clean_rows
from runup.plans.intake import file_inventory
from runup.plans.load import (
    RESULT_COLUMNS,
    damage_rows,
    delivered_files,
    event_rows,
    file_plan,
    load_catalogue,
    number_files,
    open_model,
    tsunami_rows,
)
from runup.plans.quality import catalogue_wide
from runup.schema import MODEL_SCHEMAS, PREAMBLE_RECORDS
from runup.sources.delimited import scan_records
from runup.sources.store import LINKED, ModelStore
from runup.sources.tables import read_lines, read_table

#: What a record says: every column of the three linked tables but ids and links.
CONTENT = [
    f.name for t in LINKED for f in MODEL_SCHEMAS[t].fields if f.name not in ("id", "event_id", "tsunami_id")
]


def first_occurrences(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``ordinal`` of each record of ``delivered`` that neither ``stored`` nor an earlier one equals.

    Both have the ``CONTENT`` columns.  Nulls are equal to each other, and so are 0.0 and -0.0.
    """
    known = stored.select(*CONTENT, F.lit(0).cast("long").alias("ordinal"))
    both = known.unionByName(delivered.select(*CONTENT, "ordinal"))
    return both.groupBy(*CONTENT).agg(F.min("ordinal").alias("ordinal")).where("ordinal > 0").select("ordinal")


def load_new_records(store: ModelStore, lines: DataFrame) -> DataFrame:
    """Load the records of valid files that the model doesn't hold yet.

    Files are checked as in :func:`~runup.plans.load.load_catalogue`, whether or not they were loaded
    before.  Returns ``file_name, status, records, new_records, first_event_id, last_event_id``,
    one row per file.  Repeating a load stores nothing.
    """
    rows = clean_rows(scan_records(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = materialize(number_files(file_plan(delivered_files(lines), rows), 0), "load-plan")
        joined = rows.join(plan.select("file_name", "status", "offset"), "file_name")
        ordinal = F.col("offset") + F.col("record_no") - PREAMBLE_RECORDS
        delivered = joined.where("status = 'loaded'").withColumn("ordinal", ordinal)
        new = first_occurrences(catalogue_wide(store.model()), delivered).withColumn("one", F.lit(1))
        numbered = running_before(new, ["ordinal"], "one", "before")
        numbered = numbered.select("ordinal", (F.coalesce("before", F.lit(0)) + 1).alias("number"))
        fresh = delivered.join(numbered, "ordinal").withColumn("ordinal", F.col("number"))
        fresh = materialize(fresh.select("file_name", "ordinal", *CONTENT), "new-records")
        failed = joined.where("status = 'rejected'").select("file_name", "record_no", F.inline("findings"))
        rejects = materialize(failed, "new-rejects")
    finally:
        rows.unpersist()
    base, batch = store.max_ids(), uuid.uuid4().hex
    added = fresh.groupBy("file_name").agg(
        F.count("*").alias("new_records"),
        (F.min("ordinal") + base["event"]).alias("first_event_id"),
        (F.max("ordinal") + base["event"]).alias("last_event_id"),
    )
    files = plan.drop("first_event_id", "last_event_id").join(added, "file_name", "left")
    files = files.withColumn("new_records", F.coalesce("new_records", F.lit(0)).cast("long"))
    files = materialize(files, "new-record-counts")
    seen = store.rows("loads").select("file_name")
    # A file that is known and adds nothing leaves the log as it is.
    logged = files.where("new_records > 0").unionByName(
        files.where("new_records = 0").join(seen, "file_name", "left_anti")
    )
    logged = materialize(logged.withColumn("loaded_at", F.current_timestamp()), "new-log-rows")
    store.append("event", event_rows(fresh, base["event"]), batch)
    store.append("tsunami", tsunami_rows(fresh, base["tsunami"], base["event"]), batch)
    store.append("damage", damage_rows(fresh, base["damage"], base["tsunami"]), batch)
    store.append("rejects", rejects.join(logged, "file_name", "left_semi"), batch)
    store.append("loads", logged, batch)
    return files.select(*RESULT_COLUMNS[:3], "new_records", *RESULT_COLUMNS[3:])


def retry_rejected_files(store: ModelStore, corrected: DataFrame) -> DataFrame:
    """Load the corrected versions of files that were rejected under the same name.

    Files that had loaded, or were never delivered, are ``skipped``.  Returns one row per corrected file:
    ``file_name, status, records, first_event_id, last_event_id``.
    """
    rejected = store.loads().where("status = 'rejected'").select("file_name", F.lit(True).alias("tried"))
    rejected = materialize(rejected, "files-to-retry")
    load_catalogue(store, corrected, retry=True)
    latest = store.loads().join(rejected, "file_name").drop("records")
    files = file_inventory(corrected).select("file_name", F.col("data_records").alias("records"))
    result = files.join(latest, "file_name", "left")
    return result.withColumn("status", F.coalesce("status", F.lit("skipped"))).select(*RESULT_COLUMNS)


def rebuild_model(spark: SparkSession, lines: DataFrame, model_dir: str | None = None) -> ModelStore:
    """A new, empty model filled with all delivered files, in order of their names.

    Ids start at 1.  An earlier model stays as it is, for whoever still reads it.
    """
    store = ModelStore(spark, model_dir or scratch_folder(spark, "rebuilt-model"))
    load_catalogue(store, lines.withColumn("landed_at", F.lit("1970-01-01").cast("timestamp_ntz")))
    return store


def load_new_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the new records of all delivered files to the stored tables."""
    return load_new_records(open_model(spark, tables_dir), read_lines(spark, tables_dir))


def retry_rejected_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all delivered files, then the corrected versions of those that were rejected."""
    store = open_model(spark, tables_dir)
    load_catalogue(store, read_lines(spark, tables_dir))
    return retry_rejected_files(store, read_table(spark, tables_dir, "catalogue_corrections"))
