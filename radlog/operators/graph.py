"""Connected components of an undirected graph held as an edge DataFrame.

The alternating Large-Star / Small-Star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contracts every component to
a star around its smallest node in O(log^2 n) rounds.  Each round is a few
aggregations and joins over the edge list; no node's neighbour list is ever
collected, so a node of very high degree costs a partial aggregate, not a
large group.  Lineage is cut after every round with a reliable checkpoint in
the session's checkpoint folder, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlog.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    out = (d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(m.select("u", F.col("m").alias("v"))))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of distinct edges, equal for equal edge lists."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node of ``edges`` (columns ``u``, ``v`` of one type) to its component's smallest node.

    Returns ``node``, ``component``.  Iterates until a round changes no edge.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("u", "v").filter(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint()
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    e = e.filter(F.col("u") != F.col("v"))
    state = _state(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        before, state = state, _state(e)
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node has exactly one edge, to its root.
    roots = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.join(roots.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def accession_study_components(links: DataFrame) -> DataFrame:
    """Clusters of accessions and studies linked by any source.

    ``links`` has columns ``accession`` and ``study_uid``.  Nodes of the two
    kinds are kept apart by a one-letter prefix.  One row per study with at
    least one link: the component's smallest study UID and its numbers of study
    and accession nodes.
    """
    e = (links.filter(F.col("accession").isNotNull() & F.col("study_uid").isNotNull())
         .select(F.concat(F.lit("a"), "accession").alias("u"), F.concat(F.lit("s"), "study_uid").alias("v"))
         .distinct())
    cc = connected_components(e)
    is_study = F.col("node").startswith("s")
    per = (cc.groupBy("component")
           .agg(F.min(F.when(is_study, F.expr("substr(node, 2)"))).alias("component_id"),
                F.count(F.when(is_study, 1)).alias("studies"),
                F.count(F.when(~is_study, 1)).alias("accessions")))
    return (cc.filter(is_study).select(F.expr("substr(node, 2)").alias("study_uid"), "component")
            .join(per, "component").select("study_uid", "component_id", "studies", "accessions"))
