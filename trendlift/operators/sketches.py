"""Approximate counts with fixed-size sketches.

Each sketch is built with map-side partial aggregation, so a hot key (a
popular label, a very large account or cohort) folds into one fixed-size
sketch per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import item_name
from trendlift.session import checkpointed

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well
# inside 10% and small counts (below ~100) essentially exact.
DISTINCT_RSD = 0.01
# Rank accuracy of the approximate median: rank error at most n / 10,000.
MEDIAN_ACCURACY = 10_000
# Count-min sketch: width e / eps for an overcount of at most eps * N, depth
# ln(1 / delta) rows so that bound holds with probability 1 - delta per item.
CMS_EPS = 0.001
CMS_DELTA = 0.01
# Theta sketches keep 2**11 hash values: the standard error of a Jaccard estimate
# is about 0.5 / sqrt(2048) = 0.011 at most.
THETA_LOG_SIZE = 11


def approx_distinct_authors_per_label(labelled: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(TYPE, LABEL_NAME, approx_authors) for every label with a type and a name."""
    return (
        labelled.where(F.col("TYPE").isNotNull() & F.col("LABEL_NAME").isNotNull())
        .groupBy("TYPE", "LABEL_NAME")
        .agg(F.approx_count_distinct("AUTHORID", rsd).alias("approx_authors"))
    )


def approx_median_engagement(posts: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per author: non-null like and comment counts and their approximate medians."""
    return posts.groupBy("AUTHORID").agg(
        F.count("NB_LIKES").alias("n_likes"),
        F.percentile_approx("NB_LIKES", 0.5, accuracy).alias("approx_median_likes"),
        F.count("COMMENT_COUNT").alias("n_comments"),
        F.percentile_approx("COMMENT_COUNT", 0.5, accuracy).alias("approx_median_comments"),
    )


def _cms_shape(eps: float, delta: float) -> tuple[int, int]:
    import math

    return int(math.ceil(math.e / eps)), int(math.ceil(math.log(1.0 / delta)))


def count_min_sketch(items: DataFrame, column: str, eps: float = CMS_EPS, delta: float = CMS_DELTA) -> DataFrame:
    """The sketch as a table (row, bucket, count): at most depth x width cells."""
    width, depth = _cms_shape(eps, delta)
    cells = items.select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"), F.col(column).alias("v"))
    bucket = F.pmod(F.xxhash64(F.col("row"), F.col("v")), F.lit(width)).cast("int")
    return cells.groupBy("row", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def cms_estimates(keys: DataFrame, column: str, sketch: DataFrame, eps: float = CMS_EPS, delta: float = CMS_DELTA) -> DataFrame:
    """Estimate each distinct key's count as the minimum over the sketch rows.

    The sketch has a fixed size (depth x width cells), so it is broadcast.
    """
    width, depth = _cms_shape(eps, delta)
    probes = keys.select(F.col(column).alias("item")).distinct().select(
        "item", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    )
    probes = probes.withColumn("bucket", F.pmod(F.xxhash64(F.col("row"), F.col("item")), F.lit(width)).cast("int"))
    return (
        probes.join(F.broadcast(sketch), on=["row", "bucket"], how="left")
        .groupBy("item")
        .agg(F.min(F.coalesce("count", F.lit(0))).cast("bigint").alias("est"))
    )


def label_count_sketch(labelled: DataFrame, eps: float = CMS_EPS, delta: float = CMS_DELTA) -> DataFrame:
    """(item, est): count-min estimate of each label's row count; never an undercount."""
    rows = labelled.where(F.col("TYPE").isNotNull() & F.col("LABEL_NAME").isNotNull()).select(
        item_name().alias("item")
    )
    sketch = count_min_sketch(rows, "item", eps, delta)
    return cms_estimates(rows, "item", sketch, eps, delta)


def minhash_trend_similarity(cohorts: DataFrame, log_size: int = THETA_LOG_SIZE) -> DataFrame:
    """(trend_a, trend_b, approx_jaccard) for every unordered pair of trends.

    Each trend's members are reduced to a theta sketch, which keeps the smallest
    hash values: one pass, repeated members count once. The estimate is the
    intersection of two sketches over their union. Small unions are held whole,
    so theirs is exact. Otherwise it is a sample that cannot show that two sets
    are equal or disjoint, so it stays one sketch entry away from 0 and 1.
    """
    members = cohorts.select("trend_name", "AUTHORID").where(F.col("AUTHORID").isNotNull())
    sketches = members.groupBy("trend_name").agg(F.theta_sketch_agg("AUTHORID", log_size).alias("sketch")).transform(checkpointed)
    # Only names are numbered and paired; sketches join afterwards.
    names = sketches.select("trend_name", F.row_number().over(Window.orderBy("trend_name")).alias("idx"))
    n = sketches.count()
    left = names.where(F.col("idx") < n).select(F.col("trend_name").alias("trend_a"), F.explode(F.sequence(F.col("idx") + 1, F.lit(n).cast("int"))).alias("idx"))
    pairs = left.join(names.withColumnRenamed("trend_name", "trend_b"), on="idx").drop("idx")
    for end in ("a", "b"):
        pairs = pairs.join(sketches.withColumnsRenamed({"trend_name": f"trend_{end}", "sketch": f"sketch_{end}"}), on=f"trend_{end}")
    both = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    either = F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", log_size))
    size = 2**log_size
    counted = pairs.select("trend_a", "trend_b", both.alias("both"), either.alias("either"))
    share = F.col("both") / F.col("either")
    sampled = F.greatest(F.lit(1 / size), F.least(F.lit(1 - 1 / size), share))
    return counted.select("trend_a", "trend_b", F.when(F.col("either") <= size // 2, share).otherwise(sampled).alias("approx_jaccard"))
