"""Connected components of a graph given as a table of links.

Each round, every node joins the neighbour (or itself) that comes first in a
fresh random order; joined nodes become one, and links inside one node vanish.
Random orders shrink any graph, chains and stars included, by a constant factor
a round, so the number of rounds grows with the logarithm of the nodes. Nodes,
links and labels stay in tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.sources.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Rows with a null end, links from a node to itself and repeated links change
    nothing. Nodes without a link to another node get no row.
    """
    both = links.where(F.col("a") != F.col("b")).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
    rest = stage(both.select("link.*").distinct(), "links")
    rounds: list[DataFrame] = []
    while not rest.isEmpty():
        order = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("order"), node.alias("head"))
        heads = rest.groupBy("a").agg(F.least(order(F.col("a")), F.min(order(F.col("b"))))["head"].alias("head"))
        # A head that has joined another node takes its followers along.
        further = heads.select(F.col("a").alias("head"), F.col("head").alias("next"))
        heads = stage(heads.join(further, "head").select("a", F.col("next").alias("head")), "heads")
        rounds.append(heads)
        first = rest.join(heads, "a").select(F.col("head").alias("from"), F.col("b").alias("a"))
        rest = first.join(heads, "a").where(F.col("from") != F.col("head")).select(F.col("from").alias("a"), F.col("head").alias("b")).distinct()
        rest = stage(rest, "links")
    if not rounds:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[0].withColumnRenamed("a", "node")
    for heads in rounds[1:]:
        further = heads.select(F.col("a").alias("head"), F.col("head").alias("next"))
        labels = labels.join(further, "head", "left").select("node", F.coalesce("next", "head").alias("head"))
    labels = stage(labels, "labels")
    smallest = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(smallest, "head").select("node", "component")


def renamed_by_component(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """``rows`` with each node in ``column`` replaced by its component; nodes without one stay."""
    names = components.withColumnsRenamed({"node": column, "component": "component of node"})
    return rows.join(names, column, "left").withColumn(column, F.coalesce("component of node", column)).drop("component of node")
