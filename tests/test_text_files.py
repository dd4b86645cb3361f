"""Text files in a folder, read as numbered lines."""

from __future__ import annotations

import csv
import io
import os

import pytest

from runup.plans.intake import csv_scan
from runup.plans.load import load_catalogue
from runup.schema import RAW_WIDTH
from runup.plans.reload import rebuild_model
from runup.sources.store import ModelStore
from runup.sources.text_files import read_text_files
from runup.streaming.catalogue import run_catalogue_stream


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_files_read_as_python_reads_them(spark, scratch, small_splits):
    folder = os.path.join(scratch, "text files")
    long = "".join(f'{i},"wave, {i}\nsecond line",é{i}\n' for i in range(400))
    texts = {"long.csv": long, "a b+c%.csv": "x,y\r\n\r\n1,2", "below/one.csv": "\n\n1\n", "empty.csv": ""}
    for name, text in texts.items():
        _write(folder, name, text)
    lines = read_text_files(spark, folder)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got == {
        (name, i): line for name, text in texts.items()
        for i, line in enumerate(text.replace("\r", "").removesuffix("\n").split("\n"), 1) if text
    }
    records = {(r.file_name, r.record_no): r.fields for r in csv_scan(lines).collect()}
    assert records == {
        (name, i): record for name, text in texts.items()
        for i, record in enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))), 1)
    }


def _delivery(*years: str) -> str:
    """A made-up file: two preamble records, then one record per year."""
    rows = [["preamble"], ["names"]] + [[y, "1", "1"] + [""] * (RAW_WIDTH - 3) for y in years]
    return "".join(",".join(r) + "\n" for r in rows)


def test_corrected_file_loads_on_request_and_a_rebuilt_model_starts_anew(spark, scratch):
    folder = os.path.join(scratch, "deliveries-corrected")
    store = ModelStore(spark, os.path.join(scratch, "model-corrected"))
    _write(folder, "good.csv", _delivery("1990"))
    _write(folder, "bad.csv", _delivery("1991", "1992") + "too,short\n")

    def load(**options):
        return {r.file_name: r.status for r in load_catalogue(store, read_text_files(spark, folder), **options).collect()}

    assert load() == {"good.csv": "loaded", "bad.csv": "rejected"}
    assert store.rejects().count() == 1
    _write(folder, "bad.csv", _delivery("1991", "1992"))
    assert load()["bad.csv"] == "rejected"
    for _ in range(2):  # once loaded, a file isn't loaded again
        assert load(retry=True)["bad.csv"] == "loaded"
        assert {r.id: r.year for r in store.table("event").collect()} == {1: 1990, 2: 1991, 3: 1992}
    assert store.rejects().count() == 0
    assert not os.listdir(store.path("_staging"))

    rebuilt = rebuild_model(spark, read_text_files(spark, folder))
    # In order of names: bad.csv comes first.
    assert {r.id: r.year for r in rebuilt.table("event").collect()} == {1: 1991, 2: 1992, 3: 1990}
    assert sorted(r.id for r in rebuilt.table("damage").collect()) == [1, 2, 3]
    assert rebuilt.table("location").isEmpty()


def test_every_line_end(spark, scratch):
    folder = os.path.join(scratch, "deliveries-line-ends")
    _write(folder, "ends.csv", "a\rb\r\n\rc\nd\r\r\n")
    lines = {r.line_no: r.line for r in read_text_files(spark, folder).collect()}
    assert lines == {1: "a", 2: "b", 3: "", 4: "c", 5: "d", 6: ""}


def test_stream_of_text_files(spark, scratch):
    folder = os.path.join(scratch, "deliveries-streamed")
    store = ModelStore(spark, os.path.join(scratch, "model-streamed"))
    for name, years in {"first.csv": ("1990", "1991"), "second.csv": ("1992",)}.items():
        _write(folder, name, _delivery(*years))
        run_catalogue_stream(spark, folder, store, text_files=True)
    assert {r.file_name: r.records for r in store.loads().collect()} == {"first.csv": 2, "second.csv": 1}
    assert {r.id: r.year for r in store.table("event").collect()} == {1: 1990, 2: 1991, 3: 1992}
