"""Near-duplicate vectors by spherical k-means cells and blocked products.

Equal vectors are put together first.  Spherical k-means on a bounded sample places cell
centres, and each vector's home is the cell whose centre is nearest.  A vector also visits every
cell of a lower number whose border is so close that a similar vector may live behind it, so each
similar pair meets once, in the lower of its two homes.  The residents of a cell are cut into blocks of about
``BLOCK`` vectors and its visitors into larger ones.  Each block of residents is compared with every other
one and with the visitors, as matrix products in double precision, however many vectors lie in the
cell.  Visitors aren't compared with each other, so each is copied once for a block of residents only.

No similar pair is missed.  The price is that vectors without clusters lie close to many borders
and visit many cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.operators.graph import connected_components
from runup.operators.lineage import materialize

SIMILAR = 0.95
SAMPLE, BLOCK, VISITORS = 20_000, 4096, 32_768
#: Rows of a block that are multiplied at once.
ROWS = 256


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length one.  Vectors shorter than ``width`` are filled with zeros."""
    out = np.zeros((len(vectors), width))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_k_means(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``cells`` groups of the unit rows of ``sample``."""
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def apart(centres: np.ndarray, similar: float) -> np.ndarray:
    """The centres without those similar to an earlier one: a dense group gets one cell, not many."""
    kept: list[int] = []
    for k, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < similar:
            kept.append(k)
    return centres[kept]


def home_and_visits(unit: np.ndarray, centres: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and for each cell whether the vector is compared there."""
    near = unit @ centres.T
    home = near.argmax(1)
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    # The sine of the angle to the border between home and cell, against that of the widest similar angle.
    ahead = (near.max(1)[:, None] - near) / gap[home]
    close = ahead <= np.sqrt(1 - max(similar, 0.0) ** 2) + 1e-9
    cell = np.arange(len(centres))
    return home, (cell == home[:, None]) | (close & (cell < home[:, None]))


def _compare(width: int, similar: float):
    """Links between two blocks of a cell: their number for each vector, and edges that connect the same vectors."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        if not table.num_rows:
            return
        left, right = (table[c][0].as_py() for c in ("left", "right"))
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        unit = _unit(table["vector"].combine_chunks(), width)
        residents, others = np.flatnonzero(block == left), np.flatnonzero(block == right)
        count, label, edges = np.zeros(len(unit), np.int64), node.copy(), [np.zeros((2, 0), np.int64)]
        for start in range(0, len(residents), ROWS):
            part = residents[start : start + ROWS]
            i, j = np.nonzero(unit[part] @ unit[others].T >= similar)
            i, j = part[i], others[j]
            if left == right:
                i, j = i[i < j], j[i < j]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            before = label.copy()
            while (label[i] != label[j]).any():
                np.minimum.at(label, i, label[j])
                np.minimum.at(label, j, label[i])
            moved = label != before
            edges.append(np.unique(np.stack([before[moved], label[moved]]), axis=1))
        source, target = np.concatenate(edges, axis=1)
        met = np.flatnonzero(count)
        columns = [source, node[met]], [target, node[met]], [np.zeros_like(source), count[met]]
        yield pa.record_batch([np.concatenate(c) for c in columns], ["node", "label", "links"])

    return links


def _blocks(spread: DataFrame) -> DataFrame:
    """A row for each vector and pair of blocks (cell, left, right) that it is needed for.

    Blocks of residents are numbered from 0 up and those of visitors from -1 down.
    """
    resident = F.col("home") == F.col("cell")

    def blocks(rows: Column, size: int) -> Column:
        return F.ceil(F.count(F.when(rows, 1)) / size).cast("int")

    sizes = spread.groupBy("cell").agg(
        blocks(resident, BLOCK).alias("living"), blocks(~resident, VISITORS).alias("visiting")
    )
    place = F.xxhash64("node", F.lit("block"))
    block = F.when(resident, F.pmod(place, F.col("living"))).otherwise(-1 - F.pmod(place, F.col("visiting")))
    inhabited = F.broadcast(sizes.where("living > 0"))
    every = F.sequence(F.when(resident, -F.col("visiting")).otherwise(0), F.col("living") - 1)
    met = spread.join(inhabited, "cell").withColumn("block", block.cast("int")).withColumn("with", F.explode(every))
    # Residents come first; of two of their blocks, the lower one.
    first, second = F.least("block", "with"), F.greatest("block", "with")
    return met.select(
        *("cell", "node", "copies", "vector", "block"),
        F.when(first < 0, second).otherwise(first).alias("left"),
        F.when(first < 0, first).otherwise(second).alias("right"),
    )


def similar_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding): ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows with a cosine of at least ``similar``, repeated rows
    included; ``component_id`` is the smallest id that links lead to.  Vectors that aren't
    :func:`usable` are linked with nothing.  Shorter vectors are filled with zeros.
    """
    spark = vectors.sparkSession
    node = F.when(usable(F.col("embedding")), F.xxhash64("embedding"))
    keyed = materialize(vectors.select("vec_id", node.alias("node"), "embedding"), "vectors")
    distinct = materialize(
        keyed.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("vector"),
        ),
        "distinct-vectors",
    )
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = keyed.select("vec_id", "node")
    if not count:
        alone = F.lit(0).cast("long").alias("n_links")
        return rows.select("vec_id", alone, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = int(min(1.0, SAMPLE / count) * 1_000_000)
    drawn = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= share).select("vector")
    sample = _unit(drawn.toArrow()["vector"].combine_chunks(), width)
    cells = max(1, min(-(-count // BLOCK), len(sample) // 8))
    centres = spark.sparkContext.broadcast(apart(spherical_k_means(sample, cells), similar))

    @F.arrow_udf("struct<home: int, cells: array<int>>")
    def place(column: pa.Array) -> pa.Array:
        home, visits = home_and_visits(_unit(column, width), centres.value, similar)
        cells = pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.array(home, pa.int32()), cells], ["home", "cells"])

    placed = materialize(distinct.withColumn("place", place(F.col("vector"))), "vector-cells")
    spread = placed.select("node", "copies", "vector", "place.home", F.explode("place.cells").alias("cell"))
    found = materialize(
        _blocks(spread).groupBy("cell", "left", "right").applyInArrow(
            _compare(width, similar), "node long, label long, links long"
        ),
        "vector-links",
    )
    labels = connected_components(found.where("node != label").selectExpr("node src", "label dst"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.select("node", "first_id", "copies")
        .join(labels, "node", "left")
        .join(links, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    ids = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = named.join(ids, "label").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    return (
        rows.join(groups, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all stored vectors by a cosine of 0.95, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
