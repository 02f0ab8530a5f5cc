"""Co-membership counts between members of small dimensions (trends, labels).

A *transaction* (an author, an image) holds a set of item indexes. A
transaction holds few items, so listing its pairs and counting them with
map-side combine serves any number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_items(items: DataFrame, column: str) -> DataFrame:
    """Give each distinct value of ``column`` a dense 0-based index in code-point order.

    The distinct values form a small dimension; ranking them runs in one task.
    """
    distinct = items.select(column).where(F.col(column).isNotNull()).distinct()
    order = Window.orderBy(column)
    return distinct.withColumn("idx", (F.dense_rank().over(order) - 1).cast("int"))


def pair_counts(transactions: DataFrame) -> DataFrame:
    """(a, b, n) for a <= b: transactions holding both items; the diagonal holds item counts.

    ``transactions`` has an ``items`` column of distinct item indexes. Pairs are
    listed per transaction and counted with map-side combine.
    """
    items = F.array_sort("items")
    later = lambda a, i: F.transform(F.slice(items, i + 1, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = transactions.select(F.explode(F.flatten(F.transform(items, later))).alias("pair"))
    return pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))


def trend_pair_jaccard(cohorts: DataFrame) -> DataFrame:
    """Exact Jaccard overlap of the member sets of every two trends (pairs without overlap included)."""
    members = cohorts.select("trend_name", "AUTHORID").distinct()
    names = index_items(members, "trend_name")
    n_items = names.count()
    per_author = (
        members.join(names, on="trend_name")
        .groupBy("AUTHORID")
        .agg(F.collect_set("idx").alias("items"))
    )
    counts = pair_counts(per_author)
    sizes = counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("idx"), F.col("n").alias("size"))
    inter = counts.where(F.col("a") < F.col("b"))
    # Every unordered pair of trend indexes, generated from the index range.
    pairs = names.select(
        F.col("idx").alias("a"), F.explode(F.sequence(F.col("idx") + 1, F.lit(n_items - 1))).alias("b")
    ).where(F.col("b") > F.col("a"))
    named = (
        pairs.join(inter, on=["a", "b"], how="left")
        .join(names.select(F.col("idx").alias("a"), F.col("trend_name").alias("trend_a")), on="a")
        .join(names.select(F.col("idx").alias("b"), F.col("trend_name").alias("trend_b")), on="b")
        .join(sizes.select(F.col("idx").alias("a"), F.col("size").alias("size_a")), on="a")
        .join(sizes.select(F.col("idx").alias("b"), F.col("size").alias("size_b")), on="b")
    )
    inter_n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    union = (F.col("size_a") + F.col("size_b") - inter_n).cast("bigint")
    return named.select(
        "trend_a",
        "trend_b",
        inter_n.alias("intersection"),
        union.alias("union_size"),
        (inter_n / union).alias("jaccard"),
    )
