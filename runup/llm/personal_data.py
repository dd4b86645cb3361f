"""Personal data in texts: exact patterns, and a skip-chain conditional random field.

Patterns find complete e-mail addresses, IP addresses, card numbers and phone numbers.
Writers repeat such data in shortened or changed form (``555-0199`` after
``+1 (202) 555-0199``), which no pattern recognises by itself.  The random field adds those:

* Nodes are a document's tokens that hold a digit or an ``@``.
* Each has a label: nothing, or one of the four kinds.  What the patterns found is given.
* Neighbouring nodes share potentials (the chain), and so does each node with the next one
  that is repeated or similar, however far away (the skip edges).
* Loopy belief propagation spreads the labels, so equal things get equal labels.

The weights come from the texts themselves: a pseudo-likelihood fit on the tokens of a
bounded sample of documents, labelled by the patterns.  A document is handled by itself, in
time linear in its length, and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents whose tokens are trained on.
SAMPLE_DOCUMENTS = 20_000
#: Probability from which on a label is taken over from other tokens.
CERTAIN = 0.9
#: Log-odds by which equal tokens are expected to have equal labels, before any example.
AGREEMENT = 4.0
ROUNDS = 12

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are matched possessively: what follows them decides, so no shorter run can match.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\s<>\"',;:!?|=\[\]{}]+")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: A node's own signals; see _signals.
SIGNALS = 9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: the letters before each ``@`` back to the last span, and the domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        # Letters before an @ that starts no address can't belong to a later one.
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all complete matches, in order; kinds count from 0 as in KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _signals(token: str, digits: int) -> list[float]:
    letters = sum(map(str.isalpha, token))
    return [
        1.0,
        "@" in token,
        token.count(".") >= 3,
        "." in token,
        "-" in token or "(" in token,
        letters > 0,
        digits >= 3,
        digits >= 7,
        digits >= 12,
    ]


class Tokens:
    """The nodes of one document with their signals, given labels and edges."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        self.at: list[tuple[int, int]] = []
        labels, signals, skips, last = [], [], [], {}
        ahead = 0
        for m in TOKEN.finditer(text):
            token = m[0].strip(".-")
            digits = NOT_DIGIT.sub("", token)
            if not digits and "@" not in token:
                continue
            start = m.start() + m[0].find(token)
            while ahead < len(spans) and spans[ahead][2] <= start:
                ahead += 1
            inside = ahead < len(spans) and spans[ahead][0] < start + len(token)
            # Alike: the same name before an @, or the same last seven digits.
            name = token.split("@")[0].lower()
            plain = len(digits) >= 5 and not any(map(str.isalpha, name))
            key = digits[-7:] if plain else name
            if len(key) >= 5:
                if key in last:
                    skips.append((last[key], len(labels)))
                last[key] = len(labels)
            self.at.append((start, start + len(token)))
            labels.append(spans[ahead][1] + 1 if inside else 0)
            signals.append(_signals(token, len(digits)))
        self.labels = np.array(labels, np.int64)
        self.signals = np.array(signals, np.float64).reshape(-1, SIGNALS)
        self.skips = np.array(skips, np.int64).reshape(-1, 2)

    def evidence(self) -> np.ndarray:
        """For training: signals, then how many chain and skip neighbours have each label."""
        one = np.eye(len(KINDS) + 1)[self.labels]
        chain, skip = np.zeros_like(one), np.zeros_like(one)
        chain[1:] += one[:-1]
        chain[:-1] += one[1:]
        np.add.at(skip, self.skips[:, 0], one[self.skips[:, 1]])
        np.add.at(skip, self.skips[:, 1], one[self.skips[:, 0]])
        return np.hstack([self.signals, chain, skip])

    def beliefs(self, weights: np.ndarray) -> np.ndarray:
        """Each node's label probabilities after loopy belief propagation."""
        k, n = len(KINDS) + 1, len(self.labels)
        own = self.signals @ weights[:SIGNALS]
        given = self.labels > 0
        own[given] = -50.0
        own[given, self.labels[given]] = 0.0
        chain = np.stack([np.arange(n - 1), np.arange(1, n)], 1)
        pairs = np.concatenate([chain, self.skips])
        # Potentials are the same in both directions.
        tables = [(w + w.T) / 2 for w in (weights[SIGNALS : SIGNALS + k], weights[SIGNALS + k :])]
        table = np.stack(tables)[np.repeat([0, 1, 0, 1], [n - 1, len(self.skips)] * 2)]
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(pairs))
        sent = np.zeros((len(source), k))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, sent)
            rest = (total[source] - sent[back])[:, :, None] + table
            new = np.logaddexp.reduce(rest, axis=1)
            sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, sent)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def all_spans(text: str, weights: np.ndarray) -> list[dict]:
    """Exact spans, and those that the random field adds outside them, in order."""
    exact = exact_spans(text)
    out = [(*span, True) for span in exact]
    tokens = Tokens(text, exact)
    if tokens.at:
        beliefs = tokens.beliefs(weights)
        best = beliefs.argmax(1)
        sure = (tokens.labels == 0) & (best > 0) & (beliefs.max(1) >= CERTAIN)
        for i in np.flatnonzero(sure):
            out.append((tokens.at[i][0], int(best[i]) - 1, tokens.at[i][1], False))
    return [{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in sorted(out)]


def fit_field(docs: DataFrame) -> np.ndarray:
    """Weights of the random field: rows for signals, chain neighbours and skip neighbours, a column a label.

    All zero if no text of the sample has a token with a digit or an ``@``; then nothing is added.
    """
    share = int(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())) * 1_000_000)
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, rows = [], []
            for text in batch.column(0).to_pylist():
                tokens = Tokens(text or "", exact_spans(text or ""))
                labels += tokens.labels.tolist()
                rows += tokens.evidence().tolist()
            yield pa.record_batch(
                [pa.array(labels, pa.int64()), pa.array(rows, pa.list_(pa.float64()))],
                ["label", "evidence"],
            )

    seen = sample.mapInArrow(nodes, "label long, evidence array<double>")
    # Evidence is a few flags and small counts, so however many tokens there are, few of them differ.
    rows = seen.groupBy("label", "evidence").count().orderBy("label", "evidence").collect()
    k = len(KINDS) + 1
    weights = np.zeros((SIGNALS + 2 * k, k))
    if rows:
        # Few texts repeat such data; without examples, equal tokens are taken to agree.
        weights[SIGNALS + k :] = AGREEMENT * np.eye(k)
        prior = weights.copy()
        x, y = np.array([r.evidence for r in rows]), np.eye(k)[[r.label for r in rows]]
        share = np.array([[r["count"]] for r in rows], np.float64)
        share /= share.sum()
        squares = np.full_like(weights, 1e-8)
        for _ in range(300):
            p = np.exp(x @ weights - (x @ weights).max(1, keepdims=True))
            slope = x.T @ (share * (y - p / p.sum(1, keepdims=True))) - 1e-3 * (weights - prior)
            squares += slope**2
            weights += 0.3 * slope / np.sqrt(squares)
    return weights


def span_finder(spark: SparkSession, weights: np.ndarray):
    """A function from a text column to its spans of personal data, in code points, end exclusive.

    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(weights)
    kind = pa.list_(
        pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]
        )
    )

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, exact: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_spans(t.as_py() or "", shared.value) for t in texts], kind)

    return find


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done"))

    def step(state: Column, span: Column) -> Column:
        ahead = span["start"] - state["done"]
        added = F.concat(
            F.substring(text, (state["done"] + 1).cast("int"), ahead.cast("int")),
            F.lit("["),
            F.upper(span["kind"]),
            F.lit("]"),
        )
        return F.struct(
            F.concat(state["out"], F.when(ahead >= 0, added).otherwise("")).alias("out"),
            F.greatest(state["done"], span["end"]).alias("done"),
        )

    def finish(state: Column) -> Column:
        rest = F.substring(text, (state["done"] + 1).cast("int"), F.length(text))
        return F.concat(state["out"], rest)

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def _listed(spans: Column) -> Column:
    """Spans as text: kind, start and end joined by colons, spans by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What personal data every document holds: counts by kind, a digest of the exact spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    find = span_finder(spark, fit_field(docs))
    found = docs.select("doc_id", find(F.col("text")).alias("found"))
    exact = F.filter("found", lambda s: s["exact"])

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_listed(exact), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
