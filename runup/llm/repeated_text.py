"""Removes every long string that occurs more than once, by prefix-free parsing.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts anywhere else.
Comparing the strings at all positions would need a sorted order of the whole corpus.
Parsing makes that small:

1. A rolling hash picks *triggers*: the position of the smallest hash within each stretch.
   They depend on the text around them alone, so equal strings have equal triggers, and
   each string of ``LENGTH`` bytes owns exactly one.  The stretch of strings that share a
   trigger is a *phrase*.
2. The dictionary of phrases settles nearly everything.  A phrase that occurs twice consists
   of repeated strings.  A phrase whose core at the trigger occurs once has none.
3. Only phrases in between, at the ends of repeated passages, are left.  Their strings are
   ordered by their distance from the trigger and halved: each part is settled by its own
   dictionary, or cut again, down to single strings.

Every step groups hashes of 64 bits; no group of equal phrases is collected.  Hashes that occur
once are left out before anything is shuffled by them.  Only texts that hold a phrase left over, or
a repeated string, are shuffled; the bytes of phrases left over are stored once for all steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm.key_filter import key_filter
from runup.operators.lineage import materialize

PHRASES = "array<struct<lo: int, hi: int, at: int, core: long, whole: long>>"
EXCERPTS = "array<struct<lo: int, hi: int, at: int, bytes: binary>>"
PIECES = "array<struct<lo: int, hi: int, core: long, whole: long>>"
REST = "struct<n_removed: long, n_spans: long, kept: binary>"

LENGTH = 400
#: Bytes from a trigger on that all strings of its phrase share.
CORE = 100
#: Positions among which a trigger is the smallest.
STRETCH = LENGTH - CORE
#: How many strings the parts of an unsettled phrase have, from step to step.
PARTS = (32, 4, 1)
_PLACE = np.uint64((1 << 31) - 1)


def _triggers(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text of at least LENGTH bytes: first and last start of their strings, and triggers."""
    word = np.frombuffer(data, np.uint8).astype(np.uint64)
    for k in (1, 2, 4):
        word = word[:-k] | (word[k:] << np.uint64(8 * k))
    word *= np.uint64(0x9E3779B97F4A7C15)
    word ^= word >> np.uint64(32)
    word *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    value = (word & ~_PLACE) | np.arange(len(word), dtype=np.uint64)
    starts = len(data) - LENGTH + 1
    value = value[: starts + STRETCH - 1]
    padded = np.full(-(-len(value) // STRETCH) * STRETCH, ~np.uint64(0))
    padded[: len(value)] = value
    rows = padded.reshape(-1, STRETCH)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:starts], ahead[STRETCH - 1 : STRETCH - 1 + starts])
    at = (smallest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return first, np.append(first[1:], starts) - 1, at[first]


def _hash(data: memoryview, start: int, end: int, salt: int = 0) -> int:
    return xxhash.xxh64_intdigest(data[start:end], salt) - (1 << 63)


def phrases(texts: pa.Array) -> pa.Array:
    """The phrases of each text, with hashes of their core and of all their bytes."""
    columns: list[list] = [[], [], [], [], []]
    ends = [0]
    for text in texts:
        data = (text.as_py() or "").encode("utf-8")
        if len(data) >= LENGTH:
            view = memoryview(data)
            lo, hi, at = (x.tolist() for x in _triggers(data))
            columns[0] += lo
            columns[1] += hi
            columns[2] += at
            columns[3] += [_hash(view, a, a + CORE) for a in at]
            columns[4] += [
                _hash(view, a, b + LENGTH, c - a) for a, b, c in zip(lo, hi, at, strict=True)
            ]
        ends.append(len(columns[0]))
    kinds = [pa.int32()] * 3 + [pa.int64()] * 2
    rows = pa.StructArray.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        ["lo", "hi", "at", "core", "whole"],
    )
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _excerpts(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes of the phrases at ``places``; ``at`` is counted from the phrase's start."""
    out = []
    for text, row in zip(texts, places, strict=True):
        data = text.as_py().encode("utf-8")
        out.append(
            [
                p | {"at": p["at"] - p["lo"], "bytes": data[p["lo"] : p["hi"] + LENGTH]}
                for p in row.as_py()
            ]
        )
    places = [(name, pa.int32()) for name in ("lo", "hi", "at")]
    kind = pa.struct([*places, ("bytes", pa.binary())])
    return pa.array(out, pa.list_(kind))


def _pieces(size: int):
    """Cuts ranges of a phrase's strings into parts of up to ``size``, with hashes of core and whole.

    The distances of a part's strings from the trigger have one quotient by ``size``.
    """

    @F.arrow_udf(PIECES)
    def cut(triggers: pa.Array, texts: pa.Array, ranges: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], []]
        ends = [0]
        for at, data, spans in zip(triggers.to_pylist(), texts.to_pylist(), ranges.to_pylist(), strict=True):
            view = memoryview(data)
            for span in spans:
                lo, hi = span["lo"], span["hi"]
                for quotient in range((at - hi) // size, (at - lo) // size + 1):
                    nearest, farthest = at - quotient * size, at - quotient * size - size + 1
                    first, last = max(farthest, lo), min(nearest, hi)
                    columns[0].append(first)
                    columns[1].append(last)
                    columns[2].append(_hash(view, nearest, farthest + LENGTH, quotient))
                    columns[3].append(_hash(view, first, last + LENGTH, at - first))
            ends.append(len(columns[0]))
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        rows = pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lo", "hi", "core", "whole"]
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return cut


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that occur whole more than once, and the rows that need cutting.

    These are rows whose core also occurs in a different whole; of equal ones, one goes on.
    """
    others = [c for c in rows.columns if c not in ("core", "whole")]
    again = key_filter(rows.groupBy("core").count().where("count > 1").select("core"))
    rows = rows.where(again("core"))
    wholes = rows.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*others)).alias("one")
    )
    wholes = materialize(wholes, "wholes")
    twice = wholes.where("n > 1").select("core", "whole")
    repeated = rows.join(twice, ["core", "whole"]).select(*others)
    contested = wholes.groupBy("core").count().where("count > 1").select("core")
    return repeated, wholes.select("core", "one").join(contested, "core").select("one.*")


def _phrase_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of the phrases at ``places``, numbered by ``phrase``.  ``at`` counts from their start."""
    places = places.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_list(F.struct("lo", "hi", "at")).alias("places")
    )
    places = materialize(places, "open-phrases")
    wanted = key_filter(places.select("key"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(wanted("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    excerpts = F.arrow_udf(_excerpts, EXCERPTS)(F.col("text"), F.col("places"))
    found = texts.join(places, same).dropDuplicates(["id", "key"])
    found = found.select("doc_id", "text_key", F.explode(excerpts).alias("e"))
    numbered = found.select(F.monotonically_increasing_id().alias("phrase"), "doc_id", "text_key", "e.*")
    return materialize(numbered, "phrase-texts")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges ``lo`` to ``end`` of ``docs`` (doc_id, text) that consist of repeated strings.

    They may overlap.  ``text_key`` tells apart different texts under one id.
    """
    key = F.xxhash64("text").alias("text_key")
    found = docs.select("doc_id", key, F.explode(F.arrow_udf(phrases, PHRASES)(F.col("text"))).alias("p"))
    repeated, open_ = _settle(materialize(found.select("doc_id", "text_key", "p.*"), "phrases"))
    spans = repeated.select("doc_id", "text_key", "lo", (F.col("hi") + LENGTH).alias("end"))

    texts = _phrase_texts(docs, open_)
    every = F.array(F.struct(F.lit(0).alias("lo"), (F.col("hi") - F.col("lo")).alias("hi")))
    todo = texts.select("phrase", "at", "bytes", every.alias("ranges"))
    parts = []
    for size in PARTS:
        cut = todo.select("phrase", F.explode(_pieces(size)("at", "bytes", "ranges")).alias("p"))
        repeated, open_ = _settle(materialize(cut.select("phrase", "p.*"), "phrase-parts"))
        parts.append(repeated)
        ranges = open_.groupBy("phrase").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))
        todo = texts.select("phrase", "at", "bytes").join(ranges, "phrase")
    for part in parts:
        part = part.select("phrase", F.col("lo").alias("first"), F.col("hi").alias("last"))
        placed = part.join(texts.select("phrase", "doc_id", "text_key", "lo"), "phrase")
        first, end = F.col("lo") + F.col("first"), F.col("lo") + F.col("last") + LENGTH
        spans = spans.unionByName(placed.select("doc_id", "text_key", first.alias("lo"), end.alias("end")))
    return spans


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, ranges in zip(texts, spans, strict=True):
        data = (text.as_py() or "").encode("utf-8")
        kept, done, runs = [], 0, 0
        for span in sorted((s["lo"], s["end"]) for s in ranges.as_py() or []):
            if span[0] > done or not runs:
                kept.append(data[done : span[0]])
                runs += 1
            done = max(done, span[1])
        kept.append(data[done:])
        left = b"".join(kept)
        rows.append({"n_removed": len(data) - len(left), "n_spans": runs, "kept": left})
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return pa.array(rows, kind)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept``, the bytes left.

    Matches never cross documents, may overlap, and are judged on the texts as given.
    Repeated rows count as several texts.  Null texts are empty.  ``kept`` is binary, as a
    removed run may start or end inside a character.
    """
    ranges = repeated_spans(docs).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    ).agg(F.collect_set(F.struct("lo", "end")).alias("spans"))
    ranges = materialize(ranges, "repeated-ranges")
    repeats = key_filter(ranges.select("key"))(F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    texts = docs.select("doc_id", "text")
    cut = texts.where(repeats).join(ranges, same, "left").select("doc_id", "text", "spans")
    whole = texts.where(~repeats).withColumn("spans", F.lit(None).cast(ranges.schema["spans"].dataType))
    return (
        cut.unionByName(whole)
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.arrow_udf(_without, REST)(F.col("text"), F.col("spans")).alias("rest"),
        )
        .select("doc_id", "n_bytes", "rest.*")
    )


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text of 400 bytes and more, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
