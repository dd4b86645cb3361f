"""Loads of new records and of corrected files, against brute force."""

from __future__ import annotations

import os

import duckdb
import pytest

from runup.plans.load import load_catalogue, open_model
from runup.plans.reload import load_new_records, retry_rejected_files
from runup.sources.tables import read_lines, read_table
from tests import brute
from tests.sql_compare import same_rows
from tests.test_load import _start


def _contents(tables):
    """Each damage row's record, without ids and links, by event id."""
    events, tsunamis = ({r[0]: r for r in tables[t]} for t in ("event", "tsunami"))
    for d in sorted(tables["damage"]):
        t = tsunamis.get(d[9])
        if t and t[7] in events:
            yield t[7], (*events[t[7]][1:], *t[1:7], *d[1:9])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_new_records_only(spark, scratch, data_root, name):
    folder = os.path.join(data_root, name)
    start = _start(folder)
    tables, log = brute.load(os.path.join(folder, "catalogue_lines.parquet"), start)
    known, top = {c for _, c in _contents(start)}, max(r[0] for r in start["event"])
    loaded = {i: c for i, c in _contents(tables) if i > top}
    expected, stored = [], []
    for file_name, status, records, first, last in log:
        new = []
        for i in range(first, last + 1) if first else ():
            if loaded[i] not in known:
                known.add(loaded[i])
                stored.append(loaded[i])
                new.append(top + len(stored))
        expected.append((file_name, status, records, len(new), min(new, default=None), max(new, default=None)))
    store = open_model(spark, folder, os.path.join(scratch, f"new-records-{name}"))
    assert same_rows([tuple(r) for r in load_new_records(store, read_lines(spark, folder)).collect()], expected)
    got = {t: [tuple(r) for r in store.table(t).collect()] for t in start}
    assert same_rows([c for i, c in _contents(got) if i > top], stored)
    rejected = {r[0] for r in log if r[1] == "rejected"}
    assert {r.file_name for r in store.rejects().collect()} == rejected
    again = load_new_records(store, read_lines(spark, folder))
    assert again.where("new_records > 0").isEmpty()
    assert {t: store.table(t).count() for t in start} == {t: len(rows) for t, rows in got.items()}


def test_retry_of_rejected_files(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables, log = brute.load(os.path.join(folder, "catalogue_lines.parquet"), _start(folder))
    rejected = [r[0] for r in log if r[1] == "rejected"]
    source, tried = os.path.join(folder, "catalogue_corrections.parquet"), os.path.join(scratch, "tried.parquet")
    duckdb.execute("create or replace temp table names as select unnest($1) file_name", [rejected])
    duckdb.execute(f"copy (select * from '{source}' semi join names using (file_name)) to '{tried}'")
    tables, expected = brute.load(tried, tables)
    store = open_model(spark, folder, os.path.join(scratch, "retried"))
    load_catalogue(store, read_lines(spark, folder))
    corrections = read_table(spark, folder, "catalogue_corrections")
    got = [tuple(r) for r in retry_rejected_files(store, corrections).collect()]
    assert same_rows([r for r in got if r[1] != "skipped"], expected)
    names = {r.file_name for r in corrections.select("file_name").distinct().collect()}
    assert {r[0] for r in got if r[1] == "skipped"} == names - set(rejected)
    for t, rows in tables.items():
        assert same_rows([tuple(r) for r in store.table(t).collect()], rows), t
    before = store.table("event").count()
    retry_rejected_files(store, corrections)
    assert store.table("event").count() == before
