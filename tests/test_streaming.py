"""Streaming load of a landing folder: stops, restarts and equality with a batch load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runup.plans.intake import late_files
from runup.plans.load import load_catalogue, open_model
from runup.sources.tables import read_lines
from runup.streaming.catalogue import intake_by_day, run_catalogue_stream


def land(spark, lines, folder, names):
    """Write the named delivered files to ``folder``, one Parquet file each, in order."""
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, name in enumerate(names, start):
        target = os.path.join(folder, f"delivery-{i:04d}")
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(target)
        for part in os.listdir(target):
            if part.endswith(".parquet"):
                os.utime(os.path.join(target, part), (1_700_000_000 + i,) * 2)


def ordered_files(lines):
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return [r.file_name for r in files.orderBy("landed_at", "file_name").collect()]


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def setting(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = read_lines(spark, tables)
    batch = open_model(spark, tables, os.path.join(scratch, "stream-batch"))
    expected = [tuple(r) for r in load_catalogue(batch, lines).collect()]
    return tables, lines, batch, expected


def test_stream_intake_drops_late_files(spark, scratch, data_root):
    from runup.plans.intake import file_inventory

    tables = os.path.join(data_root, "sf0.001")
    lines = read_lines(spark, tables)
    names = ordered_files(lines)
    # Made-up lateness: the third delivery claims to be sent five days before the first.
    late_name = names[2]
    first_sent = lines.where(F.col("file_name") == names[0]).agg(F.min("sent_at")).first()[0]
    shifted = lines.withColumn(
        "sent_at",
        F.when(
            F.col("file_name") == late_name,
            F.lit(str(first_sent)).cast("timestamp_ntz") - F.expr("INTERVAL 5 DAYS"),
        ).otherwise(F.col("sent_at")),
    )
    landing = os.path.join(scratch, "landing-late")
    land(spark, shifted, landing, names)
    store = open_model(spark, tables, os.path.join(scratch, "stream-late"))
    run_catalogue_stream(spark, landing, store, files_per_trigger=2)

    late = {r.file_name for r in late_files(shifted).collect()}
    assert late_name in late
    inventory = file_inventory(shifted).where(~F.col("file_name").isin(list(late)))
    expected = {
        r.day: (r.files, r.data_records)
        for r in inventory.groupBy(F.to_date("sent_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("data_records").alias("data_records"))
        .collect()
    }
    got = {r.day: (r.files, r.data_records) for r in intake_by_day(store).collect()}
    assert got == expected


def test_stream_loads_files_with_old_times(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    lines = read_lines(spark, tables)
    names = ordered_files(lines)[:3]
    landing = os.path.join(scratch, "landing-old")
    store = open_model(spark, tables, os.path.join(scratch, "model-old"))
    land(spark, lines, landing, names[:1])
    run_catalogue_stream(spark, landing, store)
    land(spark, lines, landing, names[1:])
    late = os.path.join(landing, "delivery-0001")
    for part in os.listdir(late):
        os.utime(os.path.join(late, part), (1_600_000_000,) * 2)
    run_catalogue_stream(spark, landing, store)
    assert {r.file_name for r in store.loads().collect()} == set(names)
