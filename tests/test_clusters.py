"""Near-duplicate event clusters, against all-pairs union-find."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from runup.plans.clusters import cell_graph, datable_events, event_duplicate_clusters
from runup.sources.tables import Model, read_model


def brute_clusters(events):
    ok = [r for r in events if r[10] not in (None, "") and r[1] and r[2] and r[3]
          and r[8] is not None and r[9] is not None]
    parent = {r[0]: r[0] for r in ok}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    blocks = {}
    for r in ok:
        blocks.setdefault((r[10], r[1], r[2], r[3]), []).append(r)
    for rows in blocks.values():
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if abs(a[8] - b[8]) <= 0.5 and abs(a[9] - b[9]) <= 0.5:
                    ra, rb = find(a[0]), find(b[0])
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() if len(c) > 1 for x in c}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_clusters_match_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    events = duckdb.sql(f"SELECT * FROM read_parquet('{tables}/hazard_event.parquet')").fetchall()
    got = {r.id: (r.cluster_id, r.size) for r in event_duplicate_clusters(read_model(spark, tables)).collect()}
    assert got == brute_clusters(events)


def test_clusters_cross_cells_and_chains(spark):
    # Made-up events: a chain across cell borders, diagonal neighbours,
    # differences of exactly 0.5, a skyline-hidden link and unlinked rows.
    rows = [
        (1, 2000, 1, 1, 0.1, 0.1, "c"),
        (2, 2000, 1, 1, 0.6, 0.1, "c"),    # 0.5 up: linked
        (3, 2000, 1, 1, 1.05, 0.55, "c"),  # diagonal from 2
        (4, 2000, 1, 1, 1.5, 1.0, "c"),    # chain continues
        (5, 2000, 1, 1, 3.0, 3.0, "c"),    # alone
        (6, 2000, 1, 1, 0.45, 0.45, "c"),  # same cell as 1
        (7, 2000, 1, 1, 0.95, -0.04, "c"), # up-left diagonal of 6? 0.5 and 0.49
        (8, 2000, 1, 2, 0.1, 0.1, "c"),    # other day
        (9, 2000, 1, 1, 0.1, 0.1, ""),     # blank country
        (10, 0, 1, 1, 0.1, 0.1, "c"),      # unknown year
        (11, 2000, 1, 2, 0.2, 0.2, "c"),   # links with 8
        (12, 2000, 1, 1, -0.45, -0.45, "c"),  # 0.55 from 1: joins only through 13
        (13, 2000, 1, 1, -0.4, -0.35, "c"),   # diagonal down-left of 1: 0.5 and 0.45
    ]
    ev = spark.createDataFrame(
        [(i, y, m, d, None, 0, 0, "", lat, lon, c, "x") for i, y, m, d, lat, lon, c in rows],
        "id long, year int, month int, day int, hour int, minute int, second int, "
        "cause_code string, latitude double, longitude double, country string, location string",
    )
    empty = spark.createDataFrame([], "id long")
    got = {r.id: (r.cluster_id, r.size) for r in
           event_duplicate_clusters(Model(ev, empty, empty, empty)).collect()}
    expected = brute_clusters([tuple(r) for r in ev.collect()])
    assert got == expected
    assert got[4] == (1, 8) and 5 not in got and 9 not in got and 10 not in got


def made_up_model(spark, places):
    """Made-up events of one day and country at the given places."""
    rows = [(i, 2000, 1, 1, lat, lon, "c") for i, (lat, lon) in enumerate(places, 1)]
    ev = spark.createDataFrame(rows, "id long, year int, month int, day int, latitude double, longitude double, country string")
    empty = spark.createDataFrame([], "id long")
    return Model(ev, empty, empty, empty)


def all_pairs(places):
    return brute_clusters([(i, 2000, 1, 1, None, 0, 0, "", *p, "c") for i, p in enumerate(places, 1)])


@pytest.mark.parametrize("seed", range(4))
def test_sparse_places_match_all_pairs(spark, seed):
    """Places with few decimals, many exactly 0.5 apart, on both sides of zero."""
    pick = random.Random(seed)
    places = [(pick.randint(-60, 60) / 20, pick.randint(-60, 60) / 20) for _ in range(25 + 15 * seed)]
    got = {r.id: (r.cluster_id, r.size) for r in event_duplicate_clusters(made_up_model(spark, places)).collect()}
    assert got == all_pairs(places)


@pytest.mark.parametrize("gap,clusters", [(0.0, 1), (0.002, 2)])
def test_busy_diagonal_cells(spark, gap, clusters):
    """Thousands of events along the facing diagonals of two cells, which link only where they touch."""
    n = 3000
    lower = [(0.4 * i / n, 0.4 - 0.4 * i / n) for i in range(n + 1)]
    upper = [(lat + 0.5 + gap, lon + 0.5 + gap) for lat, lon in lower]
    model = made_up_model(spark, lower + upper + [(0.2, 0.2)] * n)
    found = event_duplicate_clusters(model).groupBy("cluster_id").count().collect()
    assert len(found) == clusters and sum(r["count"] for r in found) == 3 * n + 2
    points = datable_events(model.event)
    links, _ = cell_graph(points)
    assert links.count() == 2 - clusters
