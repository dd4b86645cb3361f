"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its word shingles.  Equal sets are put together first.  Each
distinct set gets a signature of ``COLUMNS`` bytes; two sets agree in a column about as
often as they overlap.  The signatures are sorted in ``TREES`` orders, each starting at
another column.  Similar sets share long prefixes in some of the orders and lie next to each
other there, so candidates are neighbours with the longest common prefix: everything with
the same start where few sets share it, and ever longer prefixes where many do.

Candidates whose signatures agree often enough are confirmed on their full sets, and the
confirmed links are joined to groups.  In a large group each set keeps its most similar neighbour of each
order, not all pairs.

What the orders miss is found in two steps.  Each set also has ``BANDS`` keys, each from ``BAND`` random orders.
Two sets that overlap by 80 per cent have none in common about once in 10 ** 11 times, and unrelated sets hardly
ever share one.  So a set goes on only if it shares a key with a set of another group.  Of the sets left, those
that overlap enough share many of their rarest shingles; every two sets of different groups that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runup.llm.key_filter import key_filter
from runup.llm.words import WordHashes, mixed, shingle_set
from runup.operators.graph import connected_components
from runup.operators.lineage import materialize

SHINGLE = 5
#: Overlap from which on two sets are linked, in per cent of their union.
SIMILAR = 80
COLUMNS, TREES = 64, 8
#: Keys of a set, and the random orders whose first shingles make up one key.
BANDS, BAND = 64, 5
#: Columns that start a region, within which neighbours are compared.
START = 2
NEIGHBOURS, PARTNERS = 16, 1
#: Columns in which a candidate must agree: 4.4 standard deviations below what a similarity of 0.8 gives.
AGREE = 37
#: Bits of a shingle's place among the counts that tell rare shingles from common ones.
PLACES = 22
#: Rare shingles that two sets must share before they are compared: so many, and one more for each EVERY
#: shingles of the smaller set.
SHARED, EVERY = 3, 50

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * BAND).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND).astype(np.uint32)


def _shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """A text's set of shingles.  Words lie between ASCII white space; A-Z count as a-z."""
    words = (text or "").encode("utf-8").lower().split()
    return shingle_set(hashes.of(words), width) if words else np.zeros(0, np.uint64)


def first_shingles(shingles: np.ndarray) -> np.ndarray:
    """The hash of the set's first element in each of BANDS * BAND random orders."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        part = values[at : at + 512] * FACTORS[:, None] + SHIFTS[:, None]
        first = np.minimum(first, part.min(1))
    return first


def signature(first: np.ndarray) -> bytes:
    """One byte for each of the first COLUMNS orders."""
    return ((first[:COLUMNS] * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def band_keys(first: np.ndarray) -> np.ndarray:
    """One key for each BAND orders."""
    key = np.zeros(BANDS, np.uint64)
    for column in first.astype(np.uint64).reshape(BAND, BANDS):
        key = mixed(key, column)
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - PLACES)).astype(np.int32)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many of ``docs`` hold the shingles of each place.

    The counts only order the shingles; any order gives the same links.
    """
    hashes = WordHashes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << PLACES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[_places(_shingles(text.as_py(), width, hashes))] += 1
        found = np.flatnonzero(counts)
        yield pa.record_batch([found.astype(np.int32), counts[found]], ["place", "n"])

    seen = docs.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = seen.where("n > 1").toArrow()
    counts = np.zeros(1 << PLACES, np.uint32)
    counts[found["place"].to_numpy()] = np.minimum(found["n"].to_numpy(), 0xFFFFFFFF)
    return counts


def rarest(shingles: np.ndarray, counts: np.ndarray, similar: int) -> np.ndarray:
    """The first shingles in order of rarity: so many that a similar set has several of them.

    Half of each hash serves to find pairs; these are confirmed on whole hashes.
    """
    order = np.argsort(counts[_places(shingles)], kind="stable")
    needed = -(-similar * len(shingles) // 100)
    return (shingles[order[: len(shingles) - needed + SHARED + len(shingles) // EVERY]] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(width: int):
    hashes = WordHashes()
    kinds = {
        "n": pa.int64(),
        "node": pa.int64(),
        "signature": pa.binary(),
        "bands": pa.list_(pa.int32()),
    }
    schema = "n: long, node: long, signature: binary, bands: array<int>"

    @F.arrow_udf(f"struct<{schema}>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = _shingles(text.as_py(), width, hashes)
            node = xxhash.xxh64_intdigest(found.tobytes()) >> 1
            if len(found):
                first = first_shingles(found)
                rows.append((len(found), node, signature(first), band_keys(first)))
            else:
                rows.append((0, node, b"", []))
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds)
        )

    return sign


def _with_rarest(texts: DataFrame, width: int, similar: int) -> DataFrame:
    """``texts`` (node, text) as ``node, rare``: the rarest shingles of each, as counted in ``texts``."""
    hashes = WordHashes()
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts, width))

    @F.arrow_udf("array<int>")
    def rare(column: pa.Array) -> pa.Array:
        found = (_shingles(text.as_py(), width, hashes) for text in column)
        return pa.array([rarest(x, counts.value, similar) for x in found], pa.list_(pa.int32()))

    return texts.select("node", rare("text").alias("rare"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of similar signatures among rows (tree, key, node) sorted by tree and key."""
    tree, keys = np.zeros(0, np.int32), np.zeros((0, COLUMNS), np.uint8)
    nodes = np.zeros(0, np.int64)
    for batch in batches:
        carried = len(nodes)
        tree = np.concatenate([tree, batch.column(0).to_numpy()])
        new = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
        keys = np.concatenate([keys, new.reshape(-1, COLUMNS)])
        nodes = np.concatenate([nodes, batch.column(2).to_numpy()])
        alike = np.zeros((len(nodes), NEIGHBOURS), np.int16)
        for back in range(1, min(NEIGHBOURS, len(nodes) - 1) + 1):
            same = keys[back:] == keys[:-back]
            region = same[:, :START].all(1) & (tree[back:] == tree[:-back])
            at = np.flatnonzero(region)
            alike[at + back, back - 1] = np.count_nonzero(same[at], axis=1)
        alike[:carried] = 0
        best = np.argsort(-alike, axis=1, kind="stable")[:, :PARTNERS]
        row, column = np.nonzero(np.take_along_axis(alike, best, 1) >= AGREE)
        a, b = nodes[row], nodes[row - best[row, column] - 1]
        yield pa.record_batch([np.minimum(a, b), np.maximum(a, b)], ["a", "b"])
        tree, keys, nodes = tree[-NEIGHBOURS:], keys[-NEIGHBOURS:], nodes[-NEIGHBOURS:]


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes of ``sets`` (node, signature) that may be similar.

    Neighbours in different partitions aren't compared; nothing is lost, as other orders and the exact
    comparison of groups follow.
    """
    key = F.concat(
        F.expr(f"substring(signature, tree * {COLUMNS // TREES} + 1, {COLUMNS})"),
        F.expr(f"substring(signature, 1, tree * {COLUMNS // TREES})"),
    )
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    return (
        sets.select("node", "signature", trees)
        .select("tree", key.alias("key"), "node")
        .repartitionByRange("tree", "key", "node")
        .sortWithinPartitions("tree", "key", "node")
        .mapInArrow(_neighbours, "a long, b long")
        .distinct()
    )


def undecided(sets: DataFrame) -> DataFrame:
    """The nodes of ``sets`` (node, label, bands) that share a key with a node of another label."""
    keys = sets.select("node", "label", F.posexplode("bands").alias("band", "key"))
    group = Window.partitionBy("band", "key")
    keys = keys.withColumns({"low": F.min("label").over(group), "high": F.max("label").over(group)})
    return keys.where("low < high").select("node").distinct()


def separated_pairs(sets: DataFrame, similar: int) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes with different labels whose sets may overlap enough.

    ``sets`` has ``node, label, n, rare``.  No pair that overlaps enough is missing.
    """
    rest = (F.col("n") - F.size("rare")).alias("rest")
    rare = sets.select("node", "label", "n", rest, F.explode("rare").alias("shingle"))
    # The label of a node drawn by hash is that of a large group, if there is one.  Of two different labels
    # one isn't it, so the other rows meet every label they need, and the group isn't paired with itself.
    group = Window.partitionBy("shingle")
    rare = rare.withColumns(
        {
            "low": F.min("label").over(group),
            "high": F.max("label").over(group),
            "main": F.min_by("label", F.xxhash64("node")).over(group),
        }
    ).where("low < high")
    rare = rare.select("shingle", "node", "label", "n", "rest", "main")
    met = F.expr("x.shingle = y.shingle and x.label != y.label and (y.label = y.main or x.node < y.node)")
    fit = 100 * F.least("x.n", "y.n") >= similar * F.greatest("x.n", "y.n")
    # What two sets share is among the rarest of both, but for the rest of that set whose rarest end first.
    common = F.ceil(F.expr("x.n + y.n") * similar / (100 + similar))
    return (
        rare.where("label != main").alias("x")
        .join(rare.alias("y"), met & fit)
        .select(
            F.expr("least(x.node, y.node)").alias("a"),
            F.expr("greatest(x.node, y.node)").alias("b"),
            (common - F.greatest("x.rest", "y.rest")).alias("needed"),
        )
        .groupBy("a", "b", "needed")
        .count()
        .where("count >= needed")
        .select("a", "b")
    )


def _texts(docs: DataFrame, sets: DataFrame, asked: DataFrame) -> DataFrame:
    """A text for each node of ``asked`` (node, text)."""
    places = sets.select("node", "id", "text_key").join(asked, "node")
    places = materialize(places.withColumnRenamed("text_key", "key"), "asked-texts")
    wanted = key_filter(places.select("key"))
    text = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(wanted("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return places.join(text, same).select("node", "text").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similar: int) -> DataFrame:
    """The pairs whose full sets overlap enough.  ``texts`` has a text for each node (node, text)."""
    hashes = WordHashes()

    @F.arrow_udf("boolean")
    def overlap(first: pa.Array, second: pa.Array) -> pa.Array:
        out = []
        for texts in zip(first, second, strict=True):
            x, y = (_shingles(t.as_py(), width, hashes) for t in texts)
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= similar * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    # Texts compress better than sets of hashes, so these are made where the pairs are.
    one = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("one")), "a")
    both = one.join(texts.select(F.col("node").alias("b"), F.col("text").alias("two")), "b")
    return both.where(overlap(F.col("one"), F.col("two"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE, similar: int = SIMILAR
) -> DataFrame:
    """For every row of ``docs``: ``doc_id, text_key, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that links lead to, its own included, and ``kept``
    marks the rows with that id.  A text of fewer than ``width`` words is one shingle.  Null
    texts and those without words are linked with nothing.  Repeated rows get the same group.
    ``text_key`` tells apart different texts under one id.
    """
    sign = _signatures(width)
    signed = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), sign(F.col("text")).alias("s"))
        .select("doc_id", "text_key", "s.*"),
        "signatures",
    )
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    same = [F.first(c).alias(c) for c in ("n", "signature", "bands")]
    sets = signed.where("n > 0").groupBy("node").agg(first, *same)
    sets = sets.withColumns({"id": F.col("first.doc_id"), "text_key": F.col("first.text_key")}).drop("first")
    sets = materialize(sets, "shingle-sets")
    pairs = materialize(candidate_pairs(sets), "similar-signatures")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _confirmed(pairs, _texts(docs, sets, asked), width, similar)
    groups = connected_components(links)
    named = sets.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    # Sets that overlap less may have no key in common, so all of them are compared then.
    apart = undecided(named) if similar >= SIMILAR else named.select("node")
    texts = materialize(_texts(docs, sets, apart), "undecided-texts")
    rare = named.select("node", "label", "n").join(_with_rarest(texts, width, similar), "node")
    pairs = materialize(separated_pairs(rare, similar), "separated-pairs")
    named = materialize(named.select("node", "id", "label"), "first-groups")
    links = _confirmed(pairs, texts, width, similar)
    # The links lead between groups: each node stands for its group, whose label is a node too.
    for end in ("src", "dst"):
        links = links.join(named.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end)
    joined = connected_components(links.selectExpr("src_label src", "dst_label dst"))
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("joined"))
    named = named.join(joined, "label", "left")
    named = named.withColumn("label", F.coalesce("joined", "label"))
    ids = named.groupBy("label").agg(F.min("id").alias("component_id"))
    found = named.join(ids, "label").select("node", "component_id")
    return (
        signed.join(found, "node", "left")
        .withColumn("component_id", F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), "doc_id"))
        .select(
            "doc_id",
            "text_key",
            F.col("n").alias("n_shingles"),
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents whose word pairs overlap by 80 per cent, over any number of links."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, width=2).drop("text_key")
