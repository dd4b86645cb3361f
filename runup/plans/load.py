"""Load delivered files into the model, file by file, all or nothing per file.

The load runs in three phases:

1. **Stage.**  Files already in the model's load log are skipped, so a rerun after a stop never
   stores a file twice.  The others are grouped into batches in landing order, never splitting a
   file.  Their data records are parsed, cleaned and checked once, and written by batch.
2. **Number.**  One row per file says whether it loads (every data record has 26 fields and
   passes every check) and how many records it adds.  A distributed running sum over this file
   table, ordered by landing time, then name, gives each file the number of
   records loaded before it; a record's ordinal is that offset plus its
   position among the file's data records, and each table's new ids continue
   from its own maximum.  Ids are thus a pure function of the
   stored model and the input: a restart computes exactly the same ids.
3. **Write.**  Each batch appends its event, tsunami and damage rows, its
   rejects and, last, its files to the log.  The rows of a batch that didn't get so far
   don't count; the next run writes them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runup.operators.lineage import hadoop_path, materialize, scratch_folder
from runup.operators.prefix import running_before
from runup.plans.cleanse import clean_rows
from runup.schema import DAMAGE_SCHEMA, EVENT_SCHEMA, PREAMBLE_RECORDS, TSUNAMI_SCHEMA
from runup.sources.delimited import scan_records
from runup.sources.store import ModelStore
from runup.sources.tables import read_lines

# Fewest lines per load batch; a batch counts as a whole or not at all.
DEFAULT_BATCH_ROWS = 5_000_000
# A larger load has larger batches, not more: each batch costs a fixed number of Spark jobs.
MAX_BATCHES = 8

RESULT_COLUMNS = ["file_name", "status", "records", "first_event_id", "last_event_id"]


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: landing time and number of lines."""
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )


def file_plan(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per file of ``files``: landing time, data records and load status."""
    stats = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("valid"), 1)).alias("failed"),
    )
    return files.join(stats, "file_name", "left").select(
        "file_name",
        "landed_at",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.when(F.coalesce(F.col("failed"), F.lit(0)) > 0, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
        .alias("status"),
    )


def number_files(pending: DataFrame, base_event_id: int) -> DataFrame:
    """Give each pending file its record offset and event id range."""
    loads = F.when(F.col("status") == "loaded", F.col("records")).otherwise(F.lit(0))
    ordered = running_before(
        pending.withColumn("_adds", loads), ["landed_at", "file_name"], "_adds", "offset"
    ).withColumn("offset", F.coalesce(F.col("offset"), F.lit(0)).cast("long"))
    has_rows = (F.col("status") == "loaded") & (F.col("records") > 0)
    return ordered.select(
        "file_name",
        "landed_at",
        "records",
        "status",
        "offset",
        F.when(has_rows, F.lit(base_event_id) + F.col("offset") + 1).alias("first_event_id"),
        F.when(has_rows, F.lit(base_event_id) + F.col("offset") + F.col("records")).alias(
            "last_event_id"
        ),
    )


def assign_batches(files: DataFrame, batch_rows: int) -> DataFrame:
    """Add ``batch_no``: runs of files of at least ``batch_rows`` lines, ``MAX_BATCHES`` at most."""
    total = files.agg(F.sum("lines")).first()[0] or 0
    if total <= batch_rows:
        return files.withColumn("batch_no", F.lit(0).cast("long"))
    size = max(batch_rows, total // MAX_BATCHES + 1)
    ordered = running_before(files, ["landed_at", "file_name"], "lines", "earlier")
    batch = F.floor(F.coalesce("earlier", F.lit(0)) / F.lit(size))
    return materialize(ordered.withColumn("batch_no", batch.cast("long")).drop("earlier"), "load-batches")


def event_rows(staged: DataFrame, base: int) -> DataFrame:
    cols = [c.name for c in EVENT_SCHEMA.fields if c.name != "id"]
    return staged.select((F.lit(base) + F.col("ordinal")).alias("id"), *cols)


def tsunami_rows(staged: DataFrame, base: int, event_base: int) -> DataFrame:
    cols = [c.name for c in TSUNAMI_SCHEMA.fields if c.name not in ("id", "event_id")]
    return staged.select(
        (F.lit(base) + F.col("ordinal")).alias("id"),
        *cols,
        (F.lit(event_base) + F.col("ordinal")).alias("event_id"),
    )


def damage_rows(staged: DataFrame, base: int, tsunami_base: int) -> DataFrame:
    cols = [c.name for c in DAMAGE_SCHEMA.fields if c.name not in ("id", "tsunami_id")]
    return staged.select(
        (F.lit(base) + F.col("ordinal")).alias("id"),
        *cols,
        (F.lit(tsunami_base) + F.col("ordinal")).alias("tsunami_id"),
    )


def load_catalogue(
    store: ModelStore,
    lines: DataFrame,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    on_commit: Callable[[int], None] | None = None,
    retry: bool = False,
) -> DataFrame:
    """Load every delivered file not yet in the model; return the load log.

    Files once rejected are skipped like loaded ones.  With ``retry``, only these are loaded: use it
    with the lines of corrected files under their old names.
    ``on_commit`` is called with each batch number after the batch is stored,
    for progress reporting.  Returns one row per file in the model's log:
    ``file_name, status, records, first_event_id, last_event_id``.
    """
    # Files that aren't to be loaded are left out before anything is parsed.
    if retry:
        rejected = materialize(store.loads().where("status = 'rejected'").select("file_name"), "rejected-files")
        lines = lines.join(rejected, "file_name", "left_semi")
    else:
        lines = lines.join(store.rows("loads").select("file_name"), "file_name", "left_anti")
    files = assign_batches(materialize(delivered_files(lines), "delivered-files"), batch_rows)
    batches = [r[0] for r in files.select("batch_no").distinct().orderBy("batch_no").collect()]
    if batches:
        staging = store.path(f"_staging/{uuid.uuid4().hex[:12]}")
        staged = _stage(clean_rows(scan_records(lines)), files, batches, staging)
        base = store.max_ids()
        plan = number_files(file_plan(files, staged), base["event"])
        plan = materialize(plan.join(files.select("file_name", "batch_no"), "file_name"), "load-plan")
        _write_batches(store, plan, staged, batches, base, on_commit)
        # Made above and committed by now; a stopped load leaves its own behind.
        fs, path = hadoop_path(store.spark, staging)
        fs.delete(path, True)
    return store.loads().select(*RESULT_COLUMNS)


def _stage(rows: DataFrame, files: DataFrame, batches: list[int], staging: str) -> DataFrame:
    """Write the cleaned rows of all files, partitioned by batch, and return them read back."""
    if len(batches) == 1:
        # The same folders as below, without sorting the rows by their batch.
        rows.write.parquet(f"{staging}/batch_no={batches[0]}")
    else:
        by_batch = rows.join(files.select("file_name", "batch_no"), "file_name")
        by_batch.write.partitionBy("batch_no").parquet(staging)
    schema = T.StructType([*rows.schema.fields, T.StructField("batch_no", T.LongType())])
    return rows.sparkSession.read.schema(schema).parquet(staging)


def _write_batches(store, plan, staged, batches, base, on_commit) -> None:
    for batch_no in batches:
        token = uuid.uuid4().hex
        files = plan.where(F.col("batch_no") == batch_no)
        rows = staged.where(F.col("batch_no") == batch_no).drop("batch_no")
        rows = rows.join(files.select("file_name", "status", "offset"), "file_name")
        loaded = rows.where("status = 'loaded'").withColumn(
            "ordinal", F.col("offset") + F.col("record_no") - PREAMBLE_RECORDS
        )
        rejected = rows.where("status = 'rejected'").select("file_name", "record_no", F.inline("findings"))
        added = {
            "event": event_rows(loaded, base["event"]),
            "tsunami": tsunami_rows(loaded, base["tsunami"], base["event"]),
            "damage": damage_rows(loaded, base["damage"], base["tsunami"]),
            "rejects": rejected,
        }
        # Small batches leave most cores idle, so the tables are written at the same time.
        with ThreadPool(len(added)) as pool:
            pool.starmap(lambda name, rows: store.append(name, rows, token), added.items())
        store.append("loads", files.withColumn("loaded_at", F.current_timestamp()), token)
        if on_commit is not None:
            on_commit(batch_no)


# --------------------------------------------------------------------------
# Jobs over a tables folder


def open_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> ModelStore:
    """A model that starts from the stored tables of ``tables_dir``.

    Without ``model_dir`` a new folder is made under the checkpoint folder.
    """
    return ModelStore(spark, model_dir or scratch_folder(spark, "model"), tables_dir)


def load_catalogue_job(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load every delivered file of ``tables_dir`` into a model started from its tables."""
    store = open_model(spark, tables_dir, model_dir)
    return load_catalogue(store, read_lines(spark, tables_dir))
