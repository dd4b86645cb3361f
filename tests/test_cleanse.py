"""Projections and load checks, against the brute-force rules of tests.brute."""

from __future__ import annotations

import os
import re

import pytest

from runup.plans import cleanse
from runup.sources.delimited import scan_records
from runup.sources.tables import read_lines
from tests import brute


# Made-up field values covering each lenient and strict parsing rule.
ODD_VALUES = ["", " 12.9 ", "-12.9", "1_0", "1__0", "1e1", ".5", "5.", "1d", "0x1p3", "n/a",
              "nan", "-Infinity", "INF", "3000000000", "  7\t", "null", "NULL", " 3", "1+1",
              "many", "20.9", "1e400", "٢"]


def _odd_records():
    """Each odd value in one field of each kind, and a record that is too short."""
    places = [brute.FIELDS.index(n) for n in ("year", "latitude", "country", *brute.TSUNAMI, *brute.DAMAGE)]
    rows = [[v if i == at else "" for i in range(26)] for v in ODD_VALUES for at in places]
    return {("made-up.tsv", n): row for n, row in enumerate([*rows, ["x"]], 3)}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "values"])
def case(request, spark, data_root):
    if request.param == "values":
        recs = _odd_records()
        rows = [(*key, fields, len(fields)) for key, fields in recs.items()]
        kind = "file_name string, record_no long, fields array<string>, n_fields int"
        yield recs, spark.createDataFrame(rows, kind)
        return
    folder = os.path.join(data_root, request.param)
    recs = brute.records(os.path.join(folder, "catalogue_lines.parquet"))
    records = scan_records(read_lines(spark, folder)).cache()
    yield recs, records
    records.unpersist()


def _wide(recs):
    for key, fields in recs.items():
        if key[1] > 2 and len(fields) == 26:
            yield key, dict(zip(brute.FIELDS, fields))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _same(row: dict, exp: dict) -> bool:
    return all(_close(row[k], exp[k]) for k in exp)


def test_project_event(case):
    recs, records = case
    expected = {}
    for key, rec in _wide(recs):
        cols, bad = brute.event(rec)
        if not bad:
            expected[key] = cols
    got = {(r.file_name, r.record_no): r.asDict() for r in
           cleanse.project_event(cleanse.wide_records(records)).collect()}
    assert set(got) == set(expected)
    assert all(_same(got[k], expected[k]) for k in expected)


@pytest.mark.parametrize("kind", ["tsunami", "damage"])
def test_project_measures(case, kind):
    recs, records = case
    spec = brute.TSUNAMI if kind == "tsunami" else brute.DAMAGE
    project = cleanse.project_tsunami if kind == "tsunami" else cleanse.project_damage
    expected = {}
    for key, rec in _wide(recs):
        cols, bad = brute.measures(rec, spec)
        if not bad:
            if kind == "damage":
                cols["total_missing_desc"] = rec["total_missing_desc"]
                cols["total_damage_desc"] = rec["total_damage_desc"]
            expected[key] = cols
    got = {(r.file_name, r.record_no): r.asDict() for r in
           project(cleanse.wide_records(records)).collect()}
    assert set(got) == set(expected)
    assert all(_same(got[k], expected[k]) for k in expected)


def test_project_location_and_tokens(case):
    recs, records = case
    wide = cleanse.wide_records(records)
    got = {(r.file_name, r.record_no): (r.country, r.location)
           for r in cleanse.project_location(wide).collect()}
    assert got == {k: (brute.cleaned(r["country"]), brute.cleaned(r["location"])) for k, r in _wide(recs)}
    tokens = {(r.file_name, r.record_no, r.column): r.token
              for r in cleanse.nullable_tokens(wide).collect()}
    expected = {}
    for key, rec in _wide(recs):
        for n in {**brute.TSUNAMI, **brute.DAMAGE}:
            expected[(*key, n)] = rec[n].strip().lower() or None
    assert tokens == expected


def test_validation_findings(case):
    recs, records = case
    expected = set()
    for key, fields in recs.items():
        if key[1] <= 2:
            continue
        if len(fields) != 26:
            expected.add((*key, None, "width"))
            continue
        rec = dict(zip(brute.FIELDS, fields))
        for col, why in brute.event(rec)[1] + brute.measures(rec, brute.TSUNAMI)[1] + \
                brute.measures(rec, brute.DAMAGE)[1]:
            expected.add((*key, col, why))
    got = [tuple(r) for r in cleanse.validation_findings(records).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    reasons = {r[3] for r in expected}
    assert {"width", "measure_text"} <= reasons


def test_rejected_files(case):
    recs, records = case
    failing = {}
    for key, fields in recs.items():
        if key[1] <= 2:
            continue
        if len(fields) != 26:
            failing.setdefault(key[0], []).append((key[1], "width"))
            continue
        rec = dict(zip(brute.FIELDS, fields))
        for _, why in brute.event(rec)[1] + brute.measures(rec, brute.TSUNAMI)[1] + \
                brute.measures(rec, brute.DAMAGE)[1]:
            failing.setdefault(key[0], []).append((key[1], why))
    expected = {
        f: (min(n for n, _ in v), len({n for n, _ in v}), sorted({w for _, w in v}))
        for f, v in failing.items()
    }
    got = {r.file_name: (r.first_record_no, r.records, list(r.reasons))
           for r in cleanse.rejected_files(cleanse.validation_findings(records)).collect()}
    assert got == expected and got


def test_cleaning_compiles_to_methods_that_the_jvm_optimises(spark, capsys):
    """The JVM only ever interprets methods of more than 8,000 bytes."""
    row = ("made-up.csv", 3, "1990,1,2" + "," * 23)
    lines = spark.createDataFrame([row], "file_name string, line_no long, line string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # An adaptive plan has no generated code to show before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleanse.clean_rows(scan_records(lines)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
