"""Batch load of delivered files into the model, against a brute-force load."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from runup.plans.load import RESULT_COLUMNS, load_catalogue, open_model
from runup.sources.tables import read_lines
from tests import brute
from tests.sql_compare import same_rows


def _start(folder: str) -> dict[str, list[tuple]]:
    out = {}
    for t in ("event", "tsunami", "damage"):
        out[t] = [tuple(r) for r in duckdb.sql(
            f"SELECT * FROM read_parquet('{folder}/hazard_{t}.parquet')").fetchall()]
    return out


@pytest.fixture(scope="module")
def expected_sf001(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, brute.load(os.path.join(folder, "catalogue_lines.parquet"), _start(folder))


def _check(store, result, expected):
    tables, log = expected
    assert same_rows([tuple(r) for r in result.collect()], log)
    model = store.model()
    for t in ("event", "tsunami", "damage"):
        assert same_rows([tuple(r) for r in model.table(t).collect()], tables[t]), t


def test_load_matches_brute_force(spark, scratch, expected_sf001):
    folder, expected = expected_sf001
    store = open_model(spark, folder, os.path.join(scratch, "load-once"))
    result = load_catalogue(store, read_lines(spark, folder), batch_rows=300)
    assert result.columns == RESULT_COLUMNS
    _check(store, result, expected)
    statuses = {r.status for r in result.collect()}
    assert statuses == {"loaded", "rejected"}
    rejected = {r[0] for r in expected[1] if r[1] == "rejected"}
    assert {r.file_name for r in store.rejects().select("file_name").distinct().collect()} == rejected


def test_load_on_odd_tables(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    expected = brute.load(os.path.join(folder, "catalogue_lines.parquet"), _start(folder))
    store = open_model(spark, folder, os.path.join(scratch, "load-odd"))
    result = load_catalogue(store, read_lines(spark, folder), batch_rows=4000)
    _check(store, result, expected)


def test_rerun_loads_nothing_new(spark, scratch, expected_sf001):
    folder, expected = expected_sf001
    store = open_model(spark, folder, os.path.join(scratch, "load-twice"))
    load_catalogue(store, read_lines(spark, folder))
    result = load_catalogue(store, read_lines(spark, folder))
    _check(store, result, expected)


def test_restart_after_stop_equals_one_load(spark, scratch, expected_sf001):
    folder, expected = expected_sf001
    store = open_model(spark, folder, os.path.join(scratch, "load-stopped"))

    class Stop(Exception):
        pass

    def stop_after_first(batch_no):
        raise Stop()

    with pytest.raises(Stop):
        load_catalogue(store, read_lines(spark, folder), batch_rows=300, on_commit=stop_after_first)
    assert 0 < store.loads().count() < len(expected[1])
    # What a stop leaves of a half-written batch never counts.
    before = store.table("event").count()
    store.append("event", store.table("event").limit(3), "stopped")
    assert store.table("event").count() == before
    result = load_catalogue(store, read_lines(spark, folder), batch_rows=300)
    _check(store, result, expected)


def test_load_keeps_no_records_in_memory(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = open_model(spark, folder, os.path.join(scratch, "load-unkept"))
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before, during = len(kept()), []
    load_catalogue(store, read_lines(spark, folder), on_commit=lambda _: during.append(len(kept())))
    assert during == [before]
