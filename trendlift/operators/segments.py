"""Author segmentations: follower bands, collab accounts, sport level and engagement.

All but the last are column expressions over the author table, so segmenting
adds no shuffle; rows are never added or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.columns import collab_segment, follower_segment, sport_segment
from trendlift.operators.features import value_ranks
from trendlift.session import checkpointed


def segment_by_followers(authors: DataFrame) -> DataFrame:
    """Add ``BASELINE_SEGMENTATION`` (MAINSTREAM / TRENDY / EDGY; null followers stay null)."""
    return authors.withColumn("BASELINE_SEGMENTATION", follower_segment("NB_FOLLOWERS"))


def segment_by_collab(authors: DataFrame) -> DataFrame:
    """Add author-level ``IS_COLLAB``: 1 when ``PROP_COLLAB_POSTS`` is at least 0.95."""
    return authors.withColumn("IS_COLLAB", collab_segment("PROP_COLLAB_POSTS"))


def segment_by_sport(authors: DataFrame) -> DataFrame:
    """Add ``IS_SPORT`` (NONE / LOW / MEDIUM / HIGH) from ``PROP_SPORT_POSTS``."""
    return authors.withColumn("IS_SPORT", sport_segment("PROP_SPORT_POSTS"))


def combined_segment(authors: DataFrame, name: str = "COMBINED_SEGMENT") -> DataFrame:
    """Follower band, collab segment and sport segment joined as 'EDGY|1|HIGH'.

    Null when the follower band is null.
    """
    seg = segment_by_sport(segment_by_collab(authors))
    value = F.when(
        F.col("BASELINE_SEGMENTATION").isNotNull(),
        F.concat_ws("|", "BASELINE_SEGMENTATION", F.col("IS_COLLAB").cast("string"), "IS_SPORT"),
    )
    return seg.withColumn(name, value)


def segment_by_engagement(authors: DataFrame, flagged_posts: DataFrame, name: str = "ENGAGEMENT_SEGMENT") -> DataFrame:
    """Add each author row's third by likes per follower: LOW, MEDIUM or HIGH.

    The rate is the mean likes of the author's post-image rows over the
    followers, rounded to 12 decimals; it is null, and so is the segment, without
    likes or followers. With n rated rows, a row is LOW when fewer than n / 3 rows
    have a lower rate, MEDIUM when fewer than 2n / 3 have, so equal rates share
    a segment. The two limits are read off a histogram of the rates, which no
    single task has to hold.
    """
    likes = flagged_posts.groupBy("AUTHORID").agg(F.avg("NB_LIKES").alias("_likes"))
    rate = F.when(F.col("NB_FOLLOWERS") > 0, F.round(F.col("_likes") / F.col("NB_FOLLOWERS"), 12))
    rated = authors.join(likes, "AUTHORID", "left").withColumn("_rate", rate).transform(checkpointed)
    hist = rated.where(F.col("_rate").isNotNull()).groupBy(F.lit(0).alias("all"), F.col("_rate").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    ranks = value_ranks(hist, ["all"])
    limit = lambda thirds: F.max(F.when(3 * F.col("lower") < thirds * F.col("n"), F.col("value")))
    limits = ranks.agg(F.struct(limit(1).alias("low"), limit(2).alias("medium"))).scalar()
    segment = F.when(F.col("_rate") <= limits["low"], "LOW").when(F.col("_rate") <= limits["medium"], "MEDIUM").when(F.col("_rate").isNotNull(), "HIGH")
    return rated.withColumn(name, segment).drop("_likes", "_rate")
