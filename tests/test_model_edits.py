"""Location dimension jobs and duplicate removal, against brute force."""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from pyspark.sql import Row

from runup.operators.patterns import like_join_rarest
from runup.plans import model_edits as M
from runup.plans.load import open_model
from runup.sources.tables import Model, read_model
from tests.sql_compare import same_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(folder, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/hazard_{table}.parquet')").fetchall()


def _pairs(events):
    first = {}
    for r in events:
        if r[10] is not None and r[11] is not None:
            k = (r[10], r[11])
            first[k] = min(first.get(k, r[0]), r[0])
    return first


def _like(pattern: str) -> re.Pattern:
    out = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.compile(out, re.S)


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_upsert_and_rerun(spark, scratch, data_root, folder):
    tables = os.path.join(data_root, folder)
    first = _pairs(_rows(tables, "event"))
    dim = _rows(tables, "location")
    known = {}
    for i, c, loc in dim:
        known[(c, loc)] = min(known.get((c, loc), i), i)
    top = max(r[0] for r in dim)
    expected = {k: (known[k], False) for k in first if k in known}
    for n, k in enumerate(sorted((k for k in first if k not in known), key=first.get), 1):
        expected[k] = (top + n, True)
    store = open_model(spark, tables, os.path.join(scratch, f"upsert-{folder}"))
    got = {(r.country, r.location): (r.location_id, r.is_new) for r in M.location_upsert(store).collect()}
    assert got == expected
    assert store.table("location").count() == len(dim) + sum(1 for v in expected.values() if v[1])
    again = {(r.country, r.location): (r.location_id, r.is_new) for r in M.location_upsert(store).collect()}
    assert again == {k: (v[0], False) for k, v in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_like_lookup(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    dim = _rows(tables, "location")
    expected = {}
    for c, loc in _pairs(_rows(tables, "event")):
        pc, pl = _like(c), _like(loc)
        ids = [i for i, dc, dl in dim if dc is not None and dl is not None
               and pc.fullmatch(dc) and pl.fullmatch(dl)]
        expected[(c, loc)] = min(ids) if ids else None
    got = {(r.country, r.location): r.location_id
           for r in M.location_like_lookup(read_model(spark, tables)).collect()}
    assert got == expected
    assert any(v is not None for v in got.values())


def test_like_lookup_wildcards(spark):
    # Made-up dimension and event pairs exercising every routing case.
    dim = spark.createDataFrame(
        [(1, "axb", "p"), (2, "a_b", "p"), (3, "zz", "q\\r"), (4, "", ""), (5, "k", "long name")],
        "id long, country string, location string",
    )
    ev = spark.createDataFrame(
        [
            Row(id=10, country="a_b", location="p"),
            Row(id=11, country="%", location="q\\r"),
            Row(id=12, country="_", location="%name"),
            Row(id=13, country="", location=""),
            Row(id=14, country="%%", location="_"),
            Row(id=15, country="z%", location="%"),
            Row(id=16, country="nope", location="p"),
            Row(id=17, country="k", location="lo%me"),
            Row(id=18, country="a%b", location="_"),
            Row(id=19, country="zz", location="q\\_"),
        ],
        "id long, country string, location string",
    )
    empty = spark.createDataFrame([], "id long")
    model = Model(event=ev, tsunami=empty, damage=empty, location=dim)
    got = {(r.country, r.location): r.location_id for r in M.location_like_lookup(model).collect()}
    assert got == {
        ("a_b", "p"): 1,
        ("%", "q\\r"): 3,
        ("_", "%name"): 5,
        ("", ""): 4,
        ("%%", "_"): 1,
        ("z%", "%"): 3,
        ("nope", "p"): None,
        ("k", "lo%me"): 5,
        ("a%b", "_"): 1,
        ("zz", "q\\_"): 3,
    }


def test_like_lookup_by_the_rarest_piece(spark):
    """A country pattern meets the places that hold its piece, not every place."""
    places = spark.range(3000).selectExpr(
        "id", "if(id % 1000 = 7, 'japan', concat('land', id % 50)) as country", "concat('bay ', id) as location"
    )
    asked = spark.createDataFrame([("jap%", "%"), ("%", "bay 29_9"), ("x%", "%bay%")], "p string, q string")
    got = like_join_rarest(asked, places, [("p", "country"), ("q", "location")])
    assert sorted((r.p, r.id) for r in got.collect()) == [
        *[("%", i) for i in range(2909, 3000, 10)], ("jap%", 7), ("jap%", 1007), ("jap%", 2007)
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_model(spark, scratch, data_root, folder):
    tables = os.path.join(data_root, folder)
    events = _rows(tables, "event")
    first = {}
    for r in events:
        first.setdefault(tuple(r[1:]), []).append(r[0])
    removed = {i for ids in first.values() for i in ids if i != min(ids)}
    assert removed
    tsunami = _rows(tables, "tsunami")
    gone_t = {r[0] for r in tsunami if r[7] in removed}
    damage = _rows(tables, "damage")
    store = open_model(spark, tables, os.path.join(scratch, f"dedupe-{folder}"))
    deduped = M.dedupe_model(store)
    model = deduped.model()
    assert same_rows([tuple(r) for r in model.event.collect()], [r for r in events if r[0] not in removed])
    assert same_rows([tuple(r) for r in model.tsunami.collect()], [r for r in tsunami if r[0] not in gone_t])
    assert same_rows([tuple(r) for r in model.damage.collect()], [r for r in damage if r[9] not in gone_t])
    assert model.location.count() == store.table("location").count()
    assert M.dedupe_model(deduped) is deduped
