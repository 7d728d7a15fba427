"""Connected components of a large undirected graph.

Alternates two contraction steps until nothing changes: every node hands its
larger neighbours to its smallest neighbour, then its smaller neighbours.
Each pass roughly squares the reach of a label, so long chains need few
passes.  The per-node minimum is a partial aggregate; it is written before it
is joined back, so that adaptive execution can split the join of a node with
very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlog.llm.corpus import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def _hand_over(edges: DataFrame, node: str, other: str) -> tuple[DataFrame, DataFrame]:
    """The smallest ``other`` of each ``node``, and the edges with it beside them."""
    least = materialize(edges.groupBy(node).agg(F.min(other).alias("least")))
    return least, edges.join(least, node)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: each linked node with the smallest node it can reach.

    ``edges`` holds two columns of one orderable type.  Loops, repeated edges
    and edges with a null end add nothing; nodes without an edge to another
    node do not appear, so no edges give an empty result.
    """
    edges = materialize(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before, now = None, _state(edges)
    while before != now:
        both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        _, joined = _hand_over(both, "hi", "lo")
        large = materialize(joined.where("lo > hi").select(
            F.col("lo").alias("hi"), F.least("least", "hi").alias("lo"))
            .union(joined.where("lo < hi and lo = least").select("hi", "lo")).distinct())
        least, joined = _hand_over(large, "hi", "lo")
        edges = materialize(joined.where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                            .union(least.select("hi", F.col("least").alias("lo"))).distinct())
        before, now = now, _state(edges)
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
