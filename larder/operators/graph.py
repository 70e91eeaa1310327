"""Connected components of a bipartite graph, by contraction.

Each round, every node takes the least node that it shares a key with as its
parent, and parents are followed until they reach roots, doubling the distance
with every join. The graph is then contracted to its roots and keys left with a
single node drop out. A tree's root is its least node, and every root that is
left has merged with another one, so at least half of the live nodes go in a
round, whatever the graph's shape.

Aggregates combine before they shuffle, and every join has a side with one row
per join key, so adaptive execution can split a hub node or a hot key. Each
step is written to the shared work folder, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def _to_roots(parents: DataFrame) -> DataFrame:
    """``(node, parent)`` with every parent replaced by the root it leads to."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
        top = parents.select(F.col("node").alias("up"), F.col("parent").alias("top"))
        hopped = materialize(
            parents.join(up, "parent").join(top, "up").select("node", "top", (F.col("top") != F.col("up")).alias("moving")),
            "component-roots")
        parents = hopped.select("node", F.col("top").alias("parent"))
        if hopped.filter("moving").isEmpty():
            return parents


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for every left node of ``edges``: the least left
    id connected to it through shared right nodes. Edges with a null end are ignored."""
    live = materialize(edges.select(F.col(left).alias("node"), F.col(right).alias("key")).dropna().distinct(),
                       "component-edges")
    labels = live.select("node", F.col("node").alias("label")).distinct()
    while True:
        shared = live.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
        live = materialize(live.join(shared, "key").select("node", "key", "least"), "component-edges")
        if live.isEmpty():
            return labels.select(F.col("node").alias(left), F.col("label").alias("component"))
        roots = _to_roots(live.groupBy("node").agg(F.min("least").alias("parent")))
        step = roots.select(F.col("node").alias("label"), "parent")
        labels = materialize(labels.join(step, "label", "left").select("node", F.coalesce("parent", "label").alias("label")),
                             "component-labels")
        live = live.join(roots, "node").select(F.col("parent").alias("node"), "key").distinct()


def components_of_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Components of an undirected graph given as node pairs: ``(node, component)``
    with the least node id of each component. Each pair becomes a right-side
    node linking its two ends."""
    edge = F.struct(F.least(a, b), F.greatest(a, b))
    incidence = pairs.select(F.explode(F.array(a, b)).alias("node"), edge.alias("edge"))
    return bipartite_components(incidence, "node", "edge")
