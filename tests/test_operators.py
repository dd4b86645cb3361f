"""Generic operators against plain Python: running aggregates and connected components."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from runup.operators import graph
from runup.operators.graph import connected_components
from runup.operators.lineage import materialize
from runup.operators.patterns import like_match
from runup.operators.prefix import running_before


@pytest.mark.parametrize("slices", [1, 3, 8])
@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_before_matches_python(spark, slices, how):
    rnd = random.Random(slices * 10 + len(how))
    # Made-up rows: a unique two-part key, ties on the first part, some null values.
    rows = [(rnd.randint(0, 20), f"k{i:03d}", rnd.choice([None, rnd.randint(-5, 50)])) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, v int")
    got = {r.b: r.out for r in running_before(df, ["a", "b"], "v", "out", how, slices).collect()}
    expected, acc = {}, None
    for a, b, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[b] = acc
        if v is not None:
            acc = v if acc is None else (acc + v if how == "sum" else max(acc, v))
    assert got == expected


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 301))
    # Made-up graph: long chains plus random extra edges and isolated nodes.
    edges = [(i, i + 1) for i in range(1, 120)] + [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(80)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(c) for c in comp.values() for n in c}
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.label for r in connected_components(e, v).collect()}
    assert got == expected


def test_a_chain_in_the_worst_order_takes_few_rounds(spark, monkeypatch):
    # The smallest id stands at one end, the others follow in falling order.
    chain = [1, *range(700, 1, -1)]
    rounds = []
    monkeypatch.setattr(graph, "materialize", lambda df, name: rounds.append(name) or materialize(df, name))
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {r.label for r in connected_components(edges).collect()} == {1}
    assert len(rounds) < 30


@pytest.mark.parametrize("value,fits", [("axc", True), ("axc\n", False), ("abbc", False)])
def test_a_pattern_covers_the_whole_value(spark, value, fits):
    row = spark.createDataFrame([(value, "a_c")], "v string, p string")
    assert row.select(like_match(F.col("v"), F.col("p"))).first()[0] is fits
