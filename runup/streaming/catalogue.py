"""Load delivered files continuously as they land.

Delivered files land in a *landing folder* as Parquet files of catalogue
lines (``file_name, line_no, landed_at, sent_at, line``), one or more whole
delivered files per Parquet file, written once when the delivery has fully
arrived.  A Structured Streaming file source picks them up oldest first, a
few per micro-batch, and ``foreachBatch`` hands every micro-batch to two
idempotent steps:

* **load**: :func:`runup.plans.load.load_catalogue` validates and appends the
  micro-batch's files, skipping files already in the load log;
* **intake**: one row per delivered file (landing and sending time, data
  records as the load counted them, and whether it came more than two days late) is appended
  to the model's intake log, skipping files already logged.

The stream's checkpoint records which landing files were handed over; both
steps record what they stored.  After a stop, the stream replays at most the
micro-batch in flight, and the replay stores nothing twice.  Ids continue in
arrival order, so once every file has arrived the model equals a batch load
of the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runup.operators.lineage import materialize
from runup.operators.prefix import running_before
from runup.plans.intake import LATE_AFTER_MICROS
from runup.plans.load import load_catalogue
from runup.schema import LINES_SCHEMA
from runup.sources.store import ModelStore
from runup.sources.text_files import TEXT_OPTIONS, number_text_rows, text_rows

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("data_records", T.LongType()),
        T.StructField("late", T.BooleanType()),
    ]
)

# Landing files handed to each micro-batch.
FILES_PER_TRIGGER = 8


def _intake_rows(lines: DataFrame, loads: DataFrame, latest_before: str | None) -> DataFrame:
    """Per file of a micro-batch: times, data records and the late flag.

    The load counted the data records of every file, also of rejected ones.
    """
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.min("sent_at").alias("sent_at")
    )
    files = files.join(loads.select("file_name", F.col("records").alias("data_records")), "file_name")
    ordered = running_before(files, ["landed_at", "file_name"], "sent_at", "_within", "max")
    latest = F.col("_within")
    if latest_before is not None:
        latest = F.greatest(latest, F.lit(latest_before).cast("timestamp_ntz"))
    gap = F.expr("timestampdiff(MICROSECOND, sent_at, _latest)")
    return ordered.withColumn("_latest", latest).select(
        "file_name",
        "landed_at",
        "sent_at",
        "data_records",
        F.coalesce(gap > LATE_AFTER_MICROS, F.lit(False)).alias("late"),
    )


# By default Spark forgets files whose modification time is a week older than the newest one
# seen, and copying may keep old times.  Remembering every file costs the driver about a
# hundred bytes for each.
NEVER_TOO_OLD = "36500d"


def record_intake(store: ModelStore, lines: DataFrame) -> None:
    """Adds the loaded and rejected files of ``lines`` that aren't there yet to the model's intake log."""
    seen = store.rows("intake", INTAKE_SCHEMA)
    # The latest sending time so far, as text so no time zone is involved.
    latest_before = seen.agg(F.max("sent_at").cast("string")).first()[0]
    fresh = lines.join(seen.select("file_name"), "file_name", "left_anti")
    # Written first, as the log is read and added to at once.
    rows = materialize(_intake_rows(fresh, store.loads(), latest_before), "intake")
    store.append("intake", rows, "stream", INTAKE_SCHEMA)


def run_catalogue_stream(
    spark: SparkSession,
    landing_dir: str,
    store: ModelStore,
    checkpoint_dir: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
    text_files: bool = False,
    on_batch: Callable[[int], None] | None = None,
) -> None:
    """Process every delivery in ``landing_dir`` that has not been processed yet.

    Runs the stream until all landed files are handled (an available-now
    trigger), so it can be scheduled repeatedly or run after a stop; the
    stream checkpoint (by default inside the model folder) makes each run
    continue where the previous one ended.  ``on_batch`` is called with each
    micro-batch id after it is stored.

    With ``text_files``, the folder holds the delivered text files themselves, each moved
    there when complete, instead of Parquet files of their lines.
    """
    checkpoint_dir = checkpoint_dir or store.path("_stream_checkpoint")
    reader = (
        spark.readStream.options(**TEXT_OPTIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NEVER_TOO_OLD)
    )
    if text_files:
        source = text_rows(reader.text(landing_dir), landing_dir)
    else:
        source = reader.schema(LINES_SCHEMA).parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = number_text_rows(batch) if text_files else batch.select(LINES_SCHEMA.names)
        load_catalogue(store, lines)
        record_intake(store, lines)
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def intake_by_day(store: ModelStore) -> DataFrame:
    """Files and data records per sending day (UTC), late files left out."""
    rows = store.rows("intake", INTAKE_SCHEMA).where(~F.col("late"))
    return rows.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_records").cast("long").alias("data_records")
    )


def streamed_deaths_by_country(store: ModelStore) -> DataFrame:
    """Events and deaths per country over the rows loaded since the model started.

    Every loaded record adds one linked row to each table, so joining the loaded rows
    gives each record once.
    """
    ev = store.loaded("event").select(F.col("id").alias("event_id"), "country")
    ts = store.loaded("tsunami").select(F.col("id").alias("tsunami_id"), "event_id")
    dm = store.loaded("damage").select("tsunami_id", "total_deaths")
    rows = dm.join(ts, "tsunami_id").join(ev, "event_id")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_deaths").cast("long").alias("total_deaths")
    )
