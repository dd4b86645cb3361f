"""Parsing and intake jobs over delivered files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from runup.plans import intake
from runup.sources.delimited import scan_records
from runup.sources.tables import read_lines
from tests import brute
from tests.sql_compare import assert_matches, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_matches_python_csv(spark, folder):
    expected = brute.records(os.path.join(folder, "catalogue_lines.parquet"))
    got = {
        (r.file_name, r.record_no): list(r.fields)
        for r in intake.csv_scan(read_lines(spark, folder)).collect()
    }
    assert got == expected


def test_scan_is_independent_of_block_size(spark, folder):
    lines = read_lines(spark, folder)
    big = scan_records(lines).select("file_name", "record_no", "fields")
    small = scan_records(lines, block_lines=3).select("file_name", "record_no", "fields")
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0


def test_skip_preamble_and_width(spark, folder):
    expected = brute.records(os.path.join(folder, "catalogue_lines.parquet"))
    lines = read_lines(spark, folder)
    kept = {(r.file_name, r.record_no): r.n_fields for r in
            intake.skip_preamble(scan_records(lines)).collect()}
    assert kept == {k: len(v) for k, v in expected.items() if k[1] > 2}
    wrong = {(r.file_name, r.record_no) for r in intake.width_errors(scan_records(lines)).collect()}
    assert wrong == {k for k, v in expected.items() if k[1] > 2 and len(v) != 26}


def test_quoted_line_breaks_and_blank_lines(spark):
    # Made-up delivered file: quoted line break, doubled quotes, blank lines.
    rows = [
        ("a.csv", 1, "title, with comma"),
        ("a.csv", 2, "h1,h2"),
        ("a.csv", 3, ""),
        ("a.csv", 4, 'x,"multi'),
        ("a.csv", 5, ""),
        ("a.csv", 6, 'line ""quoted"", end",z'),
        ("a.csv", 7, '"",,'),
        ("a.csv", 8, ""),
        ("b.csv", 1, "only"),
    ]
    lines = spark.createDataFrame(
        [Row(file_name=f, line_no=n, line=s) for f, n, s in rows]
    )
    for block in (1, 2, 1 << 20):
        got = sorted(
            (r.file_name, r.record_no, list(r.fields))
            for r in scan_records(lines, block_lines=block).collect()
        )
        assert got == [
            ("a.csv", 1, ["title", " with comma"]),
            ("a.csv", 2, ["h1", "h2"]),
            ("a.csv", 3, ["x", 'multi\n\nline "quoted", end', "z"]),
            ("a.csv", 4, ["", "", ""]),
            ("b.csv", 1, ["only"]),
        ]


def test_file_inventory(spark, folder):
    lines_path = os.path.join(folder, "catalogue_lines.parquet")
    recs = brute.records(lines_path)
    got = {r.file_name: r for r in intake.file_inventory(read_lines(spark, folder)).collect()}
    for f, ls in brute.files(lines_path).items():
        n_rec = sum(1 for k in recs if k[0] == f)
        r = got[f]
        assert r.lines == len(ls)
        assert r.blank_lines == sum(1 for x in ls if x[1] == "")
        assert r.records == n_rec
        assert r.data_records == max(n_rec - 2, 0)
        assert r.landed_at == min(x[2] for x in ls)


def test_late_files(spark, folder):
    assert_matches(intake.late_files(read_lines(spark, folder)), duck(folder), intake.LATE_FILES_SQL)


def test_resent_files(spark, folder):
    assert_matches(
        intake.resent_files(read_lines(spark, folder)), duck(folder), intake.RESENT_FILES_SQL
    )


def test_late_and_resent_files_at_larger_scale(spark, data_root):
    # The larger tables hold late and resent files; the small ones hold none.
    folder = os.path.join(data_root, "sf0.1")
    con = duck(folder)
    lines = read_lines(spark, folder)
    late = intake.late_files(lines)
    resent = intake.resent_files(lines)
    assert late.count() > 0 and resent.count() > 0
    assert_matches(late, con, intake.LATE_FILES_SQL)
    assert_matches(resent, con, intake.RESENT_FILES_SQL)


def test_long_file_is_parsed_by_several_tasks(spark):
    # Made up for this test: one file of 20,000 records.
    lines = spark.range(1, 20_001).selectExpr("'long.csv' file_name", "id line_no", "'a,b' line")
    tasks = scan_records(lines).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 20_000
    assert len(tasks) > 1
