"""Operators that compare rows of a corpus, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runup.llm import (
    decontamination,
    embedding_duplicates,
    near_duplicates,
    repeated_text,
    url_filter,
)
from runup.llm.key_filter import key_filter

PICK = random.Random(4)
WORDS = ["".join(PICK.choices("abcdeÉ", k=PICK.randint(2, 6))) for _ in range(400)]


def passage(n):
    return " ".join(PICK.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Fresh texts, copies with changed words, shared passages, and odd ones."""
    out = [passage(PICK.randint(1, 160)) for _ in range(120)]
    for base in PICK.sample(out, 25):
        for _ in range(PICK.randint(1, 5)):
            words = base.split()
            for at in PICK.sample(range(len(words)), len(words) // PICK.choice([10, 20, 60, 1000])):
                words[at] = PICK.choice(WORDS)
            out.append(" ".join(words))
    shared = passage(90)
    out += [f"{passage(20)} {shared[PICK.randint(0, 60):]} {passage(15)}" for _ in range(12)]
    return out + [None, "", "  ", "x", "X", "ab" * 1500, "ab" * 1500, "y" * 401, "A b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(5)


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if before == label:
            break
    got = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), label[i]) for i in sets
    }
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark):
    """Made-up texts that share three quarters of their words; each has one near copy."""
    pick = random.Random(6)
    template = [f"t{k}" for k in range(75)]
    rows = []
    for i in range(2000):
        own = [f"w{pick.randrange(10**6)}" for _ in range(25)]
        copy = [f"c{pick.randrange(10**6)}" if k % 5 == 2 else w for k, w in enumerate(own)]
        rows += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + copy))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = near_duplicates.near_duplicate_groups(frame, width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(len(rows))}


def test_only_sets_with_a_likely_partner_are_compared_exactly(spark):
    """Made-up texts of few words share many word pairs; only near copies go on to the exact comparison."""
    pick = random.Random(8)
    texts = []
    for _ in range(600):
        words = [f"w{pick.randrange(60)}" for _ in range(200)]
        texts.append(" ".join(words))
        if len(texts) % 20 == 1:
            texts.append(" ".join(words[:185] + [f"c{k}" for k in range(15)]))
    frame = spark.createDataFrame(list(enumerate(texts)), "label long, text string").repartition(5)
    signed = frame.select("label", near_duplicates._signatures(2)("text").alias("s")).select("label", "s.*")
    found = near_duplicates.undecided(signed).join(signed, "node")
    found = {r.label for r in found.collect()}
    alike = {i - k for i, text in enumerate(texts) if text.endswith(" c14") for k in (0, 1)}
    assert found >= alike and len(found - alike) < 10


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_key_filter_passes_every_key(spark, count):
    """Few other keys pass, whatever the size of the table."""
    keys = spark.range(count).select(F.xxhash64("id").alias("key"))
    may_be = key_filter(keys.union(spark.sql("select cast(null as long)")))
    every = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    passed = {r.id for r in every.where(may_be("key")).collect()}
    assert passed >= set(range(count))
    assert len(passed) - count <= 0.03 * 20000


def test_repeated_text(docs, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    for r in repeated_text.remove_repeated(docs).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 399):
            if seen[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        left = np.frombuffer(own, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), int(gone.sum()), runs)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(left).digest()


def test_contamination(spark, docs, texts):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)

    items = [(1, texts[3]), (2, " ".join(texts[-15].split()[5:40])), (3, "a B"), (4, None), (5, "X!"), (5, "X!")]
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    frame = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.contamination(docs, frame).collect():
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(found))
    assert decontamination.contamination(docs, frame.limit(0)).where("n_hit > 0").count() == 0


def test_similar_vectors(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(300, 32))
    near = base[pick.integers(0, 40, 300)] + pick.normal(size=(300, 32)) * pick.choice([0.05, 0.2, 0.3], (300, 1))
    rows = [[float(x) for x in v] for v in (*base, *near, near[0], near[0])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    frame = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    assert_links(frame, np.array(rows), odd=len(odd))


def assert_links(frame, rows, odd=0):
    """Compares link counts and components with all pairs of ``rows``; ``odd`` rows after them are alone."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label
        label = np.array([label[row].min() for row in linked])
    expected = {(i, n - 1, c, i == c) for i, (n, c) in enumerate(zip(linked.sum(1).tolist(), label.tolist()))}
    expected |= {(i, 0, i, True) for i in range(len(rows), len(rows) + odd)}
    assert set(map(tuple, embedding_duplicates.similar_vectors(frame).collect())) == expected


@pytest.mark.parametrize("block, visitors", [(4096, 32_768), (200, 300)])
def test_similar_vectors_of_a_dense_group(spark, monkeypatch, block, visitors):
    """Made-up vectors, half of them around one direction, about as far apart as the limit."""
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    monkeypatch.setattr(embedding_duplicates, "VISITORS", visitors)
    pick = np.random.default_rng(8)
    group = pick.normal(size=16) + pick.normal(size=(3000, 16)) * 0.22
    rows = np.concatenate([group, pick.normal(size=(3000, 16))])
    assert_links(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"), rows)


def test_similar_vectors_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_duplicates.similar_vectors(frame).isEmpty()


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "b.org", "/x"), ("listed", "bad.net", "")]
    urls = {
        "http://A.B.org/xyz?q": ("a.b.org", "/xyz", "b.org/x", "block"),
        "http://b.org/y#/x": ("b.org", "/y", "org/", "allow"),
        "http://cb.org/x": ("cb.org", "/x", "org/", "allow"),
        "http://org?/": ("org", "", None, "allow"),
        "s://www.bad.net/": ("www.bad.net", "/", None, "block"),
        "s://notbad.net/": ("notbad.net", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate([*urls, *[f"http://h{i}.net/{i}" for i in range(3000)]]))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    listed = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, listed).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert all(got[i][2:] == (None, "allow") for i in range(len(urls), len(rows)))


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) key")
    levels = url_filter.build_cascade(universe.where("key % 9 = 0"), universe)
    keys = universe.select("key", *url_filter._hashes(universe.key)).toPandas()
    hashes = (keys[c].to_numpy().view(np.uint64) for c in ("one", "two"))
    assert (url_filter.in_cascade(levels, *hashes) == (keys.key.astype(int) % 9 == 0)).all()
    assert len(levels) > 1


def test_pipeline(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clashing = ("Quality", "_quality", "spans", "_id", "one_id", "hit_key")
    docs = docs.withColumns({name: F.lit(name) for name in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, tables), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.where(" or ".join(f"{c} != '{c}'" for c in clashing)).isEmpty()
        docs = kept
    assert near_duplicates.near_duplicate_groups(docs).where("not kept").count() == 0


def test_shingles_are_counted_in_every_document(spark):
    docs = spark.range(12_000, numPartitions=4).selectExpr("id as doc_id", "concat('same words ', id) as text")
    counts = near_duplicates.shingle_counts(docs, 2)
    assert counts.max() >= 12_000
