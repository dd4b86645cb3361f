"""Ranked search, importance resampling and fingerprints, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from runup.llm import document_fingerprints, ranked_search, regular_sampling, target_sampling

PICK = random.Random(8)
WORDS = ["the", "of"] * 60 + ["".join(PICK.choices("abcÉ9", k=PICK.randint(1, 5))) for _ in range(300)]
DOCS = "doc_id long, text string, rank int, score string"


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Texts of all lengths, repeated ones, and odd ones."""
    out = [" ".join(PICK.choices(WORDS, k=PICK.randint(1, 90))) for _ in range(150)]
    out += out[:20] + [None, "", " \n", "The,THE;the", "É é", "of " * 30_000, "\x00a\x7fb"]
    return list(enumerate(out)) + [(3, out[3]), (4, "other text under a used id"), (None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, 1, "x") for t in texts], DOCS).repartition(5)


def best(texts, items, top):
    docs = [(i, Counter(words(t))) for i, t in texts]
    docs = [d for d in docs if d[1]]
    n_docs, n_terms = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts in docs:
            size = 25 + 75 * counts.total() * n_docs // n_terms
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * size))
                for t in words(text)
            )
            scores.append((-score, i is None, i))
        ranked = sorted(s for s in scores if s[0])[:top]
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("block, bundle", [(8192, 1000), (10, 5)])
def test_search(spark, docs, texts, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    items = [(f"i{k}", " ".join(PICK.choices(WORDS, k=12))) for k in range(12)]
    items += [("none", None), ("unknown", "zzzzzzz"), ("twice", "the The of"), (None, WORDS[-1])]
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(best(texts, items, 7))


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([("a", "the")], "item_id string, text string")
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()


def features(text):
    found = words(text)
    return [crc32(" ".join(found[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def test_resampling(spark, docs, texts):
    target = [("the of the of",), (None,), (WORDS[-1] + " " + WORDS[-2],)]
    got = target_sampling.resample(docs, spark.createDataFrame(target, "text string"), per_cent=30)
    s, t = (Counter(f for text in column for f in features(text)) for column in ([x for _, x in texts], [x for x, in target]))
    gain = [
        floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
        for b in range(10_000)
    ]
    rows = []
    for i, text in texts:
        found = features(text)
        drawn = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in found)
        noise = floor(-1000 * log(-log((drawn + 0.5) / 2**32)))
        rows.append([i, len(words(text)), len(found), weight, weight + noise, None])
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(long_enough[: 30 * len(long_enough) // 100], 1):
        row[5] = rank
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows))


def test_resampling_of_empty_tables(spark, docs):
    target = spark.createDataFrame([("the of",)], "text string")
    assert target_sampling.resample(docs.limit(0), target).isEmpty()
    assert target_sampling.resample(docs, target.limit(0)).count() == docs.count()


@pytest.mark.parametrize("count", [0, 1, 700, 5000, 9000])
def test_ranks_with_many_ties(spark, count):
    # A third of all rows share one score.
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id * 7919 % 1000) score").repartition(6)
    expected = sorted((-r.score, r.id) for r in rows.collect())[:count]
    got = regular_sampling.with_ranks(rows, count)
    assert got.count() == 5000
    ranked = got.where("rank is not null").orderBy("rank").collect()
    assert [(-r.score, r.id) for r in ranked] == expected
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_fingerprints_add_up(spark):
    paragraphs = [" ".join(PICK.choices(WORDS, k=PICK.randint(1, 60))) for _ in range(30)]
    text, shuffled = "\n".join(paragraphs), "\n\n".join(reversed(paragraphs))
    edited = "\n".join([*paragraphs[3:], "one more É"])
    half = "\n".join([*paragraphs[:15], *(" ".join(PICK.choices(WORDS, k=40)) for _ in range(15))])
    rows = [(text, shuffled, edited, half, "\n".join(paragraphs[:3]), "one more É")]
    prints = document_fingerprints.fingerprint
    made = spark.createDataFrame(rows, "a string, b string, c string, d string, removed string, added string")
    made = made.select("*", *(prints(F.col(c)).alias(f"{c}_print") for c in "abcd"))
    changed = document_fingerprints.changed(F.col("a_print"), F.col("removed"), F.col("added"))
    likeness = document_fingerprints.likeness(F.col("a_print"), F.col("d_print"))
    row = made.select("*", changed.alias("changed"), likeness.alias("half_alike")).first()
    assert row.a_print == row.b_print != row.c_print == row.changed
    assert 0.3 < row.half_alike < 0.75


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "\n\n", "x", "xx", "x\nx", "x" * 200_000, "É", "x\ny", "y\nx"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = dict(map(tuple, rows.select("i", document_fingerprints.fingerprint(F.col("text"))).collect()))
    same = [{0, 1, 2}, {3}, {4}, {5}, {6}, {7}, {8, 9}]
    assert all((found[i] == found[j]) == any({i, j} <= s for s in same) for i in found for j in found)
    assert all(len(f) == document_fingerprints.WIDTH for f in found.values())
