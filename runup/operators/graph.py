"""Connected components of an edge list, by randomised contraction.

In each round every node moves to one node among itself and its neighbours: the one that
comes first in an order drawn anew for the round.  Edges then lead between the nodes moved
to.  Edges within one node and repeated ones fall away, so a round handles a fraction of the
last one's edges and dense groups vanish at once.  The expected number of rounds grows with the
logarithm of the number of nodes, whatever the shape of a component or the order of its ids.

Each round is written to scratch tables, so the plan (and the lineage to recompute after a
lost executor) stays one round deep.  Every step is an equi-join or aggregation keyed by node,
so no component is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runup.operators.lineage import materialize


def _place(node: str, turn: int) -> Column:
    """Where a node stands in the order of one round."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("id"))


def _contracted(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """The distinct edges between the nodes that the ends of ``edges`` moved to."""
    for end in ("src", "dst"):
        to = moves.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"))
        edges = edges.join(to, end)
    left = edges.where("src_to != dst_to")
    return left.select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``edges`` has ``src`` and ``dst`` columns of node ids (direction is
    ignored).  ``nodes`` (a ``node`` column of unique ids) adds isolated
    nodes; without it the nodes are those of the edges.  Returns
    ``node, label``.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.select("src", "dst").unionByName(back).where("src is not null and dst is not null")
    both = materialize(both.distinct(), "cc-edges")
    rounds: list[DataFrame] = []
    while not rounds or not both.isEmpty():
        turn = len(rounds)
        first = F.least(F.min(_place("dst", turn)), _place("src", turn)).alias("first")
        moves = both.groupBy("src").agg(first).selectExpr("src node", "first.id to")
        moves = materialize(moves, "cc-moves")
        rounds.append(moves)
        both = materialize(_contracted(both, moves), "cc-edges")
    # Where a node ended up: its own move, then those of the node it moved to.
    ends = rounds.pop()
    while rounds:
        later = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = rounds.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends = materialize(ends, "cc-ends")
    smallest = ends.groupBy("to").agg(F.min("node").alias("label"))
    labels = ends.join(smallest, "to").select("node", "label")
    if nodes is None:
        return labels
    alone = nodes.select("node").join(labels, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("label")))
