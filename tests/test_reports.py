"""Reports over the stored model, checked against plain Python over the rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from runup.plans.quality import location_quality
from runup.sources.tables import read_model


def nulls_last(key):
    return key is None, key


def ranked(totals: dict) -> list[tuple]:
    """Items by value, largest first and unknown last; ties by key."""
    return sorted(totals.items(), key=lambda i: (i[1] is None, -(i[1] or 0), nulls_last(i[0])))


def total(values: list):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def mean(values: list):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def five(items: list) -> tuple:
    return tuple([*items, *[None] * 5][:5])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root):
    """The model, its events, and waves and damages with the events they lead to."""
    model = read_model(spark, f"{data_root}/{request.param}")
    events, waves = defaultdict(list), defaultdict(list)
    for e in model.event.collect():
        events[e.id].append(e)
    measured = [(t, e) for t in model.tsunami.collect() for e in events.get(t.event_id, [])]
    for t, e in measured:
        waves[t.id].append(e)
    harmed = [(d, e) for d in model.damage.collect() for e in waves.get(d.tsunami_id, [])]
    return model, [e for same in events.values() for e in same], measured, harmed


def by(rows: list, key: str, value: str) -> dict[object, list]:
    out = defaultdict(list)
    for row, event in rows:
        out[event[key]].append(row[value])
    return out


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_places_that_look_alike(spark):
    # Made-up places.
    stored = [(4, "chile", "lota"), (3, "chile", "lota"), (5, "peru", ""), (6, None, "x")]
    typed = [(1, " CHILE", "lo_ta%"), (2, "chile", "lota"), (3, "peru", "a"), (4, "", "x")]
    kind = "id long, country string, location string"
    found = location_quality(spark.createDataFrame(stored, kind), spark.createDataFrame(typed, kind))
    assert sorted(rows_of(found), key=str) == [
        (" CHILE", "lo_ta%", "chile", "lota", None, 1),
        ("chile", "lota", "chile", "lota", 3, 3),
    ]
