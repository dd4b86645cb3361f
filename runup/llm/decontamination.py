"""Finds benchmark passages in documents, with a prefix-filtered join.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item.  A document can
hold it only if it holds all its shingles (runs of ``SHINGLE`` words), so it suffices to look
for one of them.  Shingles are ordered by how often they occur in all documents, and the
prefix that must be joined for whole containment is the rarest one.  Where it occurs, its
position in the window gives the only place where the window can lie; if that fits into
the document, the words there are compared.

Benchmarks are small beside a corpus.  Their shingles are broadcast in blocks of
``BLOCK_ROWS``, each block against all documents, so documents are split into words and
compared where they lie.  Only what was found is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runup.operators.lineage import materialize

WINDOW, SHINGLE = 10, 3
BLOCK_ROWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII that isn't a letter or digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _shingle(words: str, at: Column, width: int) -> Column:
    """A hash of ``width`` words from position ``at`` on, whatever their case."""
    return F.xxhash64(*[F.lower(F.get(F.col(words), at + k)) for k in range(width)])


def _plain(words: Column) -> Column:
    """Words joined by spaces, with A-Z in lower case."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``item_id, words, passage``.  Shorter items are one window."""
    words = items.select("item_id", split_words(F.col("text")).alias("all")).where("size(all) > 0")
    last = F.greatest(F.size("all") - window, F.lit(0))
    return words.select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        "item_id", F.slice("all", F.col("at") + 1, F.lit(window)).alias("words")
    ).select("item_id", "words", _plain(F.col("words")).alias("passage")).dropDuplicates(
        ["item_id", "passage"]
    )


def _positions(docs: DataFrame) -> DataFrame:
    """A row for each word of each document.  The outer form keeps the words from being split twice."""
    words = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), split_words(F.col("text")).alias("words")
    )
    return words.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "_"))


def find_passages(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur in documents: ``doc_id, text_key, start, size, item_id``.

    ``text_key`` tells apart different texts under one id.
    """
    width = F.least(F.size("words"), F.lit(SHINGLE))
    windows = materialize(
        windows.withColumn("width", width).withColumn("block", F.pmod(F.xxhash64("passage"), F.lit(1 << 20))),
        "benchmark-windows",
    )
    blocks = -(-windows.count() // BLOCK_ROWS)
    found = []
    for width in sorted(r.width for r in windows.select("width").distinct().collect()):
        for block in range(blocks):
            part = windows.where(
                (F.col("width") == width) & (F.col("block") % F.lit(blocks) == block)
            )
            places = F.sequence(F.lit(0), F.size("words") - width)
            shingles = part.select("item_id", "words", "passage", F.explode(places).alias("offset"))
            shingles = shingles.withColumn("shingle", _shingle("words", F.col("offset"), width))
            here = _positions(docs).withColumn("shingle", _shingle("words", F.col("at"), width))
            common = (
                here.select("shingle")
                .join(F.broadcast(shingles.select("shingle").distinct()), "shingle")
                .groupBy("shingle")
                .count()
            )
            rarest = Window.partitionBy("item_id", "passage").orderBy("count", "offset")
            prefix = materialize(
                shingles.join(common, "shingle")
                .withColumn("rank", F.row_number().over(rarest))
                .where("rank = 1")
                .select("item_id", "passage", F.size("words").alias("size"), "offset", "shingle"),
                "benchmark-prefixes",
            )
            start = F.col("at") - F.col("offset")
            found.append(
                here.join(F.broadcast(prefix), "shingle")
                .where((start >= 0) & (start + F.col("size") <= F.size("words")))
                .where(_plain(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size"))) == F.col("passage"))
                .select("doc_id", "text_key", start.alias("start"), "size", "item_id")
            )
    if not found:
        item = F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id")
        none = docs.where("false").select("doc_id", F.xxhash64("text").alias("text_key"))
        return none.select("*", F.lit(0).alias("start"), F.lit(0).alias("size"), item)
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id, text_key, n_words, n_hit, item_ids``.

    ``n_hit`` counts the words inside any window of an item, ``item_ids`` (strings, sorted)
    the items.  Texts without words have none.  Repeated rows give repeated results.
    """
    found = find_passages(docs, benchmark_windows(items))
    span = F.struct("start", "size")
    covered = F.flatten(
        F.transform(
            F.collect_set(span), lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)
        )
    )
    hits = found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    words = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return words.join(hits, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
