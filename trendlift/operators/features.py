"""Post, image and author features.

Shuffle plan, for one pass over the facts:

* post images and labels are joined on ``IMAGE_ID`` (one shuffle per side);
  the image-level sport flag is a window over the label rows on the same
  key, computed before the join, so it shuffles no captions and the join
  reuses its partitioning;
* per-author image counts first reduce to one row per (author, image), which
  the ``IMAGE_ID`` partitioning already satisfies, then to one row per author
  with map-side partial aggregation, so a very large account never lands as
  raw rows in one task;
* the exact median is computed from a per-author value histogram
  (value -> count), pre-aggregated before the shuffle and ranked by a
  distributed prefix sum, so even one author's values are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import is_collab_caption, nan_to_null, parse_number, share
from trendlift.session import checkpointed

OBJECT_DETECTION = "object_detection"


# ---------------------------------------------------------------- posts


def flag_collab_posts(posts: DataFrame) -> DataFrame:
    """Add ``IS_COLLAB``: 1 when the caption signals a paid partnership."""
    return posts.withColumn("IS_COLLAB", is_collab_caption("POST_CAPTION"))


# ---------------------------------------------------------------- authors


def merge_authors(authors: DataFrame, segmentations: DataFrame) -> DataFrame:
    """Left-join authors to their segmentation records; settle one follower count.

    The author table's count wins unless it is null or NaN; then the
    segmentation record's text is read as a number. Repeated rows and second
    segmentation records multiply rows, as any equi-join does.
    """
    seg = segmentations.select("AUTHORID", F.col("NB_FOLLOWERS").alias("_seg_followers"))
    merged = authors.join(seg, on="AUTHORID", how="left")
    return merged.withColumn(
        "NB_FOLLOWERS",
        F.coalesce(nan_to_null(F.col("NB_FOLLOWERS").cast("double")), parse_number("_seg_followers")),
    ).drop("_seg_followers")


def value_ranks(hist: DataFrame, group: list[str]) -> DataFrame:
    """``hist`` (group columns, value, c) plus ``lower``, the count of lower values in the group, and the group's total ``n``.

    The histogram is range-partitioned by group and value, so a group with very
    many distinct values spans several tasks. Each task takes running sums over
    its slice; a slice's offset is the total of the earlier slices of the same
    group (a table of one row per task and group).
    """
    sliced = hist.repartitionByRange(*group, "value").withColumn("_slice", F.spark_partition_id()).transform(checkpointed)
    before = Window.partitionBy("_slice", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("c").over(before), F.lit(0)))
    totals = sliced.groupBy("_slice", *group).agg(F.sum("c").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns(
        {"_offset": F.coalesce(F.sum("_total").over(earlier), F.lit(0)), "n": F.sum("_total").over(Window.partitionBy(*group))}
    )
    ranked = local.join(offsets.select("_slice", *group, "_offset", "n"), on=["_slice", *group])
    return ranked.select(*group, "value", "c", (F.col("_local") + F.col("_offset")).alias("lower"), "n")


def exact_medians(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Exact (interpolated) median of each measure per key, from value histograms.

    Returns ``key`` plus ``median_<measure>`` columns. An even count's median is
    the mean of the two middle values; a key with no non-null value gets null.

    They are read off a histogram (key, measure, value -> count) by rank, see :func:`value_ranks`.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    hist = (
        df.select(key, pairs.alias("mv"))
        .select(key, "mv.measure", "mv.value")
        .where(F.col("value").isNotNull())
        .groupBy(key, "measure", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranked = value_ranks(hist, [key, "measure"])
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.floor(F.col("n") / 2)
    holds = lambda place: (F.col("lower") <= place) & (place < F.col("lower") + F.col("c"))
    per_measure = ranked.groupBy(key, "measure").agg(
        F.max(F.when(holds(lo), F.col("value"))).alias("lo_v"),
        F.max(F.when(holds(hi), F.col("value"))).alias("hi_v"),
    )
    return per_measure.groupBy(key).agg(
        *[
            F.max(F.when(F.col("measure") == m, (F.col("lo_v") + F.col("hi_v")) / 2.0)).alias(f"median_{m}")
            for m in measures
        ]
    )


def author_post_stats(flagged_posts: DataFrame) -> DataFrame:
    """Per author over post-image rows (repeats count): counts, like/comment stats, collabs."""
    simple = flagged_posts.groupBy("AUTHORID").agg(
        F.count("POST_ID").alias("total_posts"),
        F.avg("NB_LIKES").alias("mean_likes"),
        F.max("NB_LIKES").alias("max_likes"),
        F.avg("COMMENT_COUNT").alias("mean_comments"),
        F.max("COMMENT_COUNT").alias("max_comments"),
        F.sum("IS_COLLAB").cast("bigint").alias("total_collabs"),
    )
    medians = exact_medians(
        flagged_posts.select("AUTHORID", F.col("NB_LIKES").alias("likes"), F.col("COMMENT_COUNT").alias("comments")),
        "AUTHORID",
        ["likes", "comments"],
    )
    stats = simple.join(medians, on="AUTHORID", how="left")
    return stats.select(
        "AUTHORID",
        "total_posts",
        "mean_likes",
        F.col("median_likes").alias("median_likes"),
        "max_likes",
        "mean_comments",
        F.col("median_comments").alias("median_comments"),
        "max_comments",
        "total_collabs",
    )


STAT_COLUMNS = [
    "total_posts",
    "mean_likes",
    "median_likes",
    "max_likes",
    "mean_comments",
    "median_comments",
    "max_comments",
    "total_collabs",
]


def author_engagement_stats(merged_authors: DataFrame, flagged_posts: DataFrame) -> DataFrame:
    """Attach the eight post statistics to every author row (null when the author never posted)."""
    return merged_authors.join(author_post_stats(flagged_posts), on="AUTHORID", how="left")


# ---------------------------------------------------------------- labels


def sport_test(sport_labels: list[str], strict: bool = False) -> Column:
    """Row-level sport test.

    Default: a row passes unless it is an ``object_detection`` row whose label
    is not a sport object, so any pattern, shoe or brand label passes and a
    null ``TYPE`` passes. ``strict``: only ``object_detection`` rows with a
    sport label pass.
    """
    is_od = F.col("TYPE").eqNullSafe(OBJECT_DETECTION)
    in_sport = F.coalesce(F.col("LABEL_NAME").isin(sport_labels), F.lit(False))
    return (is_od & in_sport) if strict else (~is_od | in_sport)


def labelled_posts(flagged_posts: DataFrame, labels: DataFrame, sport_labels: list[str], strict: bool = False) -> DataFrame:
    """One row per label on a post image, with the post's columns and ``HAS_SPORT_ITEM``.

    Inner equi-join on ``IMAGE_ID``: null keys never match, unlabelled images
    and orphan labels drop out, repeated rows multiply. The flag is 1 on all
    rows of an image when any of its rows passes :func:`sport_test`.

    The test reads only label columns, and an image's joined rows carry all
    of its labels, so the flag is computed on the slim label rows before the
    join: the window's shuffle moves no captions, and the join then reuses
    the labels' ``IMAGE_ID`` partitioning.
    """
    lab = labels.where(F.col("IMAGE_ID").isNotNull())
    per_image = Window.partitionBy("IMAGE_ID")
    flagged_labels = lab.withColumn(
        "HAS_SPORT_ITEM", F.max(sport_test(sport_labels, strict).cast("int")).over(per_image)
    )
    return flagged_posts.join(flagged_labels, on="IMAGE_ID", how="inner")


def clothing_labelled_posts(labelled: DataFrame, clothing_labels: list[str]) -> DataFrame:
    """Drop ``object_detection`` rows whose label is not a clothing object; keep all else."""
    is_od = F.col("TYPE").eqNullSafe(OBJECT_DETECTION)
    in_clothing = F.coalesce(F.col("LABEL_NAME").isin(clothing_labels), F.lit(False))
    return labelled.where(~is_od | in_clothing)


def sport_image_labels(labelled: DataFrame) -> DataFrame:
    """Every label row of the images that carry the sport flag."""
    return labelled.where(F.col("HAS_SPORT_ITEM") == 1)


def author_image_counts(labelled: DataFrame, strict_sport_labels: list[str] | None = None) -> DataFrame:
    """Per author: distinct labelled images in all, with a collab caption, with the sport flag.

    With ``strict_sport_labels`` a fourth count, ``strict_sport_unique_images``,
    counts images with an ``object_detection`` row whose label is a sport object.
    """
    flags = [
        F.max("IS_COLLAB").alias("collab"),
        F.max("HAS_SPORT_ITEM").alias("sport"),
    ]
    if strict_sport_labels is not None:
        flags.append(F.max(sport_test(strict_sport_labels, strict=True).cast("int")).alias("strict_sport"))
    per_image = labelled.groupBy("AUTHORID", "IMAGE_ID").agg(*flags)
    counts = [
        F.count(F.lit(1)).alias("total_unique_images"),
        F.sum(F.coalesce("collab", F.lit(0))).cast("bigint").alias("collab_unique_images"),
        F.sum(F.coalesce("sport", F.lit(0))).cast("bigint").alias("sport_unique_images"),
    ]
    if strict_sport_labels is not None:
        counts.append(F.sum("strict_sport").cast("bigint").alias("strict_sport_unique_images"))
    return per_image.groupBy("AUTHORID").agg(*counts)


def author_image_shares(merged_authors: DataFrame, counts: DataFrame) -> DataFrame:
    """``PROP_COLLAB_POSTS`` and ``PROP_SPORT_POSTS`` per author row; 0 without labelled images."""
    extra = [c for c in counts.columns if c not in ("AUTHORID",)]
    joined = merged_authors.join(counts, on="AUTHORID", how="left")
    out = joined.withColumns(
        {
            "PROP_COLLAB_POSTS": share("collab_unique_images", "total_unique_images"),
            "PROP_SPORT_POSTS": share("sport_unique_images", "total_unique_images"),
        }
    )
    if "strict_sport_unique_images" in counts.columns:
        out = out.withColumn(
            "PROP_SPORT_POSTS_STRICT", share("strict_sport_unique_images", "total_unique_images")
        )
    return out.drop(*extra)


# ---------------------------------------------------------------- author table

AUTHOR_TABLE_COLUMNS = [
    "AUTHORID",
    "NB_FOLLOWERS",
    "BASELINE_SEGMENTATION",
    *STAT_COLUMNS,
    "PROP_COLLAB_POSTS",
    "PROP_SPORT_POSTS",
]


def author_feature_table(merged_authors: DataFrame, flagged_posts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The author feature table: follower band, post statistics and image shares.

    One row per ``merged_authors`` row; extra author columns pass through
    after the feature columns. Post statistics come from post-image rows,
    the shares from distinct labelled images.
    """
    from trendlift.operators.segments import segment_by_followers

    banded = segment_by_followers(merged_authors)
    with_stats = banded.join(author_post_stats(flagged_posts), on="AUTHORID", how="left")
    shares = author_image_shares(with_stats, author_image_counts(labelled))
    extra = [c for c in shares.columns if c not in AUTHOR_TABLE_COLUMNS]
    return shares.select(*AUTHOR_TABLE_COLUMNS, *extra)
