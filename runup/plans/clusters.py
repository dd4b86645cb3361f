"""Clusters of stored events that likely report the same historical event.

Two events are linked when they share a known country and a full date (year,
month and day all non-zero) and their latitudes and longitudes each differ by
at most 0.5 degrees.  Clusters are the connected groups of linked events.

Listing linked pairs would be quadratic in a busy (country, date) block, so
the job never does.  Events are placed on a grid of 0.5-degree cells per
(country, date):

* Two events in the same cell always link (their coordinates differ by less
  than 0.5), so a cell is one node of the graph and needs no pairs at all.
* Only neighbouring cells can link.  For cells side by side, a link exists
  exactly when the nearest coordinates of the two cells are within 0.5, which
  per-cell minima and maxima decide.
* For diagonal neighbours the events of both are merged by latitude.  The lower
  cell's events each look at the one event of the upper cell that is nearest in
  longitude among those near enough in latitude, which a running minimum gives.

Connected components over this small cell graph then give every event its
cluster: the smallest event id of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runup.operators.graph import connected_components
from runup.operators.lineage import materialize
from runup.sources.tables import Model, read_model

# Largest coordinate difference, in degrees, for two reports to be linked.
MAX_APART = 0.5

# Steps of a cell's height that latitudes are merged by.  Those within one step are compared exactly.
STEPS = 1_000_000_000

BLOCK = ["country", "year", "month", "day"]
CELL = [*BLOCK, "ci", "cj"]


def datable_events(event: DataFrame) -> DataFrame:
    """Events with a known country, a full date and finite coordinates, each with its grid cell."""
    ok = (
        F.col("country").isNotNull()
        & (F.col("country") != "")
        & (F.col("year") != 0)
        & (F.col("month") != 0)
        & (F.col("day") != 0)
        & (F.abs("latitude") < float("inf"))
        & (F.abs("longitude") < float("inf"))
    )
    return event.where(ok).select(
        "id", *BLOCK, "latitude", "longitude", _cell("latitude").alias("ci"), _cell("longitude").alias("cj")
    )


def _cell(c: str) -> F.Column:
    return F.floor(F.col(c) / F.lit(MAX_APART)).cast("long")


def _near(ahead: F.Column, behind: F.Column) -> F.Column:
    return ahead - behind <= F.lit(MAX_APART)


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs of neighbouring cells whose bounds are near enough: ``src, dst, side``.

    ``side`` is 0 for cells side by side, which link.  It is 1 or -1 if ``dst`` lies above ``src`` to
    the right or left; those may link.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((1, 0), (0, 1), (1, 1), (1, -1))])
    a = cells.withColumn("step", F.explode(steps)).withColumns(
        {"ci": F.col("ci") + F.col("step.i"), "cj": F.col("cj") + F.col("step.j")}
    )
    step_i, step_j = F.col("a.step.i"), F.col("a.step.j")
    near = (
        ((step_i == 0) | _near(F.col("b.lat_lo"), F.col("a.lat_hi")))
        & ((step_j != 1) | _near(F.col("b.lon_lo"), F.col("a.lon_hi")))
        & ((step_j != -1) | _near(F.col("a.lon_lo"), F.col("b.lon_hi")))
    )
    return (
        a.alias("a")
        .join(cells.alias("b"), CELL)
        .where(near)
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"), (step_i * step_j).alias("side"))
    )


def _diagonal_links(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (src, dst, side) in which two events are near enough.

    A cell takes part with one row for each latitude, so copies of an event cost nothing.
    """
    height = F.round((F.col("latitude") - F.col("ci") * MAX_APART) * STEPS).cast("long")
    rows = placed.groupBy("node", "latitude", height.alias("height")).agg(
        F.min("longitude").alias("lon_lo"), F.max("longitude").alias("lon_hi")
    )
    ends = F.explode(F.array(*[F.struct(F.col(end).alias("node"), F.lit(end == "dst").alias("upper")) for end in ("src", "dst")]))
    ends = pairs.select("src", "dst", "side", ends.alias("end")).select("src", "dst", "side", "end.*")
    # Longitudes grow from the lower cell to the upper one; to the left they are mirrored.  Only the
    # event of a latitude that is nearest to the other cell counts.
    to_right = F.col("side") == 1
    across = F.when(F.col("upper") == to_right, F.col("lon_lo")).otherwise(F.col("lon_hi")) * F.col("side")
    merged = rows.join(ends, "node").withColumn("across", across)
    order = Window.partitionBy("src", "dst").orderBy("height")
    upper = F.when(F.col("upper"), F.struct("latitude", "across"))
    merged = merged.withColumns(
        {
            "nearest": F.min(upper["across"]).over(order.rangeBetween(Window.unboundedPreceding, -2)),
            "level": F.collect_list(upper).over(order.rangeBetween(-1, 1)),
        }
    )
    level = F.exists(
        "level",
        lambda e: _near(e["latitude"], F.col("latitude")) & _near(e["across"], F.col("across")),
    )
    linked = F.coalesce(_near(F.col("nearest"), F.col("across")), F.lit(False)) | level
    return merged.where(~F.col("upper") & linked).select("src", "dst").distinct()


def cell_graph(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between occupied cells (src, dst), and each event's cell node (id, node).

    A node is an occupied cell, named by its smallest event id.
    """
    cells = points.groupBy(*CELL).agg(
        F.min("id").alias("node"),
        F.min("latitude").alias("lat_lo"),
        F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"),
        F.max("longitude").alias("lon_hi"),
    )
    placed = points.join(cells.select(*CELL, "node"), CELL)
    pairs = materialize(_neighbours(cells), "neighbour-cells")
    straight = pairs.where("side = 0").select("src", "dst")
    diagonal = _diagonal_links(placed, pairs.where("side <> 0"))
    return straight.unionByName(diagonal), placed.select("id", "node")


def event_duplicate_clusters(model: Model) -> DataFrame:
    """Events in clusters of two or more: ``id, cluster_id, size``."""
    points = datable_events(model.event)
    edges, membership = cell_graph(points)
    # Only cells with a link need labelling; every other cell is its own cluster.
    labels = connected_components(edges)
    events = membership.join(labels, "node", "left").select(
        "id", F.coalesce(F.col("label"), F.col("node")).alias("cluster_id")
    )
    sizes = events.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return events.join(sizes, "cluster_id").where(F.col("size") > 1).select("id", "cluster_id", "size")


def event_duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of near-identical stored events."""
    return event_duplicate_clusters(read_model(spark, tables_dir))
