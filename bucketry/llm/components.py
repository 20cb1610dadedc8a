"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.llm.tables import saved
from bucketry.operators.hot_keys import join_summaries


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (node, other) with ``least``, the smallest of the node and its neighbours.

    A sum and a join instead of a window, so that a node with very many links
    is reduced before the shuffle and its rows are spread after it.
    """
    least = links.groupBy("node").agg(F.count("*").alias("links"), F.min("other").alias("least"))
    return join_summaries(links, least, ["node"], "links", F.xxhash64("other")).withColumn("least", F.least("node", "least"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each round about halves the depth of the trees, and never adds links. Each
    round is written to the shared folder. A node without an edge to another
    node is left out.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = _with_least_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _with_least_neighbour(large)
        edges = saved(
            small.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = seen
