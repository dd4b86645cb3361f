"""Finds the best documents for each of many texts, ranked by the terms they share.

A search with many queries is a pipeline.  The terms of all queries are divided among ``STAGES`` owners, the
rarest first, so that each owner has about as many postings (a term in a document).  The queries travel
from owner to owner as a bundle with sparse accumulators: the score so far of each document that a
query has met.  At each stop a cogroup brings the bundle together with the owner's postings, and their
contributions, which are whole numbers, are added.  The last owner picks the best.  As the rare terms come
first, accumulators stay few until the last stop, from where they don't travel on.

Documents are cut into blocks of about ``BLOCK``, each with a pipeline of its own, so a common term is never
gathered in one task.  Queries are bundled by about ``BUNDLE``; only their terms are looked up in documents,
and the size of what is sent to all tasks is bounded by that of a bundle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runup.llm.words import PLAIN
from runup.operators.lineage import materialize

STAGES, BLOCK, BUNDLE = 3, 8192, 1000
#: Documents returned for each query.
TOP = 10
ACCUMULATORS = "block long, query long, place long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of everything outside ASCII; A-Z count as a-z."""
    return (text or "").encode("utf-8").translate(PLAIN).lower().split()


@dataclass(frozen=True)
class Bundle:
    """Queries that travel together, and what all owners know of the documents."""

    #: For each query the numbers of its terms, and how often it has each.
    queries: Sequence[tuple[np.ndarray, np.ndarray]]
    #: The weight of each term.
    weights: np.ndarray
    #: Documents with any term, and all their terms.
    documents: int
    terms: int

    def contributions(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that occurs some ``times`` adds to the score of a document of that ``length``."""
        size = 100 - 75 + 75 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size))


def _term_counts(numbers: dict[bytes, int]):
    """How many terms a text has, and how often each of the known ones."""
    posting = pa.struct([("term", pa.int32()), ("times", pa.int32())])

    @F.arrow_udf("struct<length: long, postings: array<struct<term: int, times: int>>>")
    def count(texts: pa.Array) -> pa.Array:
        lengths, ends, found = [], [0], [np.zeros((2, 0), np.int32)]
        for text in texts:
            terms = terms_of(text.as_py())
            known = np.array([n for n in map(numbers.get, terms) if n is not None], np.int32)
            found.append(np.stack(np.unique(known, return_counts=True)).astype(np.int32))
            lengths.append(len(terms))
            ends.append(ends[-1] + found[-1].shape[1])
        term, times = np.concatenate(found, axis=1)
        rows = pa.StructArray.from_arrays([pa.array(term), pa.array(times)], fields=list(posting))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), lists], ["length", "postings"])

    return count


def _owner(bundle: Bundle, last: bool, top: int):
    """One stop of the pipeline: adds an owner's postings to the accumulators of one block."""

    def add(carried: pa.Table, documents: pa.Table) -> pa.Table:
        # All stops see the same documents of a block, so a place means the same row at each.
        documents = documents.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        lists = documents["postings"].combine_chunks()
        at = np.repeat(np.arange(len(documents)), lists.value_lengths().to_numpy())
        term, times = (c.to_numpy().astype(np.int64) for c in lists.flatten().flatten())
        value = bundle.contributions(term, times, documents["length"].to_numpy()[at])
        order = np.argsort(term, kind="stable")
        at, value = at[order], value[order]
        start = np.searchsorted(term[order], np.arange(len(bundle.weights) + 1))
        query, place, score = (carried[c].to_numpy() for c in ("query", "place", "score"))
        order = np.argsort(query, kind="stable")
        query, place, score = query[order], place[order], score[order]
        first = np.searchsorted(query, np.arange(len(bundle.queries) + 1))
        out = []
        for number, (terms, repeats) in enumerate(bundle.queries):
            total = np.zeros(len(documents), np.int64)
            here = slice(first[number], first[number + 1])
            total[place[here]] = score[here]
            for t, times in zip(terms, repeats, strict=True):
                here = slice(start[t], start[t + 1])
                total[at[here]] += times * value[here]
            met = np.flatnonzero(total)
            if last:
                met = met[np.argsort(-total[met], kind="stable")[:top]]
            out.append((np.full(len(met), number), met, total[met]))
        query, place, score = (np.concatenate(c) for c in zip(*out, strict=True))
        if not last:
            block = np.full(len(query), documents["block"][0].as_py() if len(documents) else 0)
            return pa.table({"block": block, "query": query, "place": place, "score": score})
        found = documents.select(["row", "doc_id"]).take(pa.array(place))
        return found.append_column("query", pa.array(query)).append_column("score", pa.array(score))

    return add


def _search_bundle(docs: DataFrame, items: list, item_type: str, top: int) -> DataFrame:
    """The best documents for a few queries, each a row (item_id, text)."""
    spark = docs.sparkSession
    counted = [Counter(terms_of(text)) for _, text in items]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*counted)))}
    count = _term_counts(numbers)
    found = docs.select("doc_id", count(F.col("text")).alias("found")).where("found.length > 0")
    found = found.select("doc_id", "found.*").withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "postings")
    documents, terms = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(numbers), np.int64)
    for term, n in found.select(F.explode("postings.term").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()]
    queries = [
        (np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted
    ]
    bundle = Bundle(queries, np.array(weights, np.int64), documents, terms)
    # The owner of a term: the rarest terms have the first, and each has an equal share of postings.
    rarest = np.argsort(frequency, kind="stable")
    share = np.cumsum(frequency[rarest]) * STAGES // (frequency.sum() + 1)
    owners = np.zeros(len(numbers), np.int64)
    owners[rarest] = share
    owner_of = F.lit(owners.tolist() or [0])
    blocks = max(1, -(-documents // BLOCK))
    dealt = found.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    carried = spark.createDataFrame([], ACCUMULATORS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    for stage in range(STAGES):
        last = stage == STAGES - 1
        own = F.filter("postings", lambda p: F.element_at(owner_of, p["term"] + 1) == stage)
        postings = dealt.select("block", "row", "doc_id", "length", own.alias("postings"))
        result = f"row long, doc_id {id_type}, query long, score long" if last else ACCUMULATORS
        carried = (
            carried.groupBy("block")
            .cogroup(postings.groupBy("block"))
            .applyInArrow(_owner(bundle, last, top), result)
        )
    names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], f"query long, item_id {item_type}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = carried.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``docs`` with the highest scores above 0 for each row of ``items``.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  Returns ``item_id, rank, doc_id, score``.
    Equal scores are ordered by ``doc_id``, null last.  Rows without terms, such as null texts, are
    never found and find nothing.  Repeated rows count as often as they occur.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    items = materialize(items.select("item_id", "text"), "queries")
    bundles = max(1, -(-items.count() // BUNDLE))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles))
    found = [
        _search_bundle(docs, items.where(number == k).collect(), item_type, top) for k in range(bundles)
    ]
    return reduce(DataFrame.unionByName, found)


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
