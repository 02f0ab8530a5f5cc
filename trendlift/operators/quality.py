"""Checks on the raw tables before preparation.

Each check is an aggregation over one table (one pass per table for the
simple counts), or an anti-join on ``IMAGE_ID`` for orphans and unlabelled
images, so the work grows linearly with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.columns import DECIMAL_TEXT
from trendlift.sources.vocabulary import CLOTHING_GROUP, SPORT_GROUP, vocabulary_groups


def _long(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row table of named counts into (table_name, check, value) rows."""
    cols = counts.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("value")) for c in cols]))
    return counts.select(pairs.alias("p")).select(F.lit(table).alias("table_name"), "p.check", "p.value")


def repeated_rows(df: DataFrame) -> DataFrame:
    """One-row table: rows minus distinct rows.

    Rows are compared by their first column and 16 bytes that stand for the others,
    so long texts are not shuffled. In the digested JSON array a null differs from an
    empty text.
    """
    first, *others = df.columns
    digest = F.unhex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in others]))))
    groups = df.groupBy(first, digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_rows"))


def unjoinable(labels: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Label rows without a post image. Null ids match nothing and stay out of the join, where they would share one task."""
    unknown = labels.where(F.col("IMAGE_ID").isNotNull()).join(post_ids, on="IMAGE_ID", how="left_anti")
    return unknown.unionByName(labels.where(F.col("IMAGE_ID").isNull()))


def _basic(df: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    first = df.columns[0]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).alias("null_key")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return df.agg(*aggs)


def raw_input_profile(
    authors: DataFrame, segmentations: DataFrame, posts: DataFrame, labels: DataFrame
) -> DataFrame:
    """(table_name, check, value) counts over the four raw tables."""
    followers = F.col("NB_FOLLOWERS")
    seg_text = segmentations.select("*")
    post_ids = posts.select("IMAGE_ID").where(F.col("IMAGE_ID").isNotNull()).distinct()
    label_ids = labels.select("IMAGE_ID").where(F.col("IMAGE_ID").isNotNull()).distinct()
    parts = [
        _long(
            "mart_authors",
            _basic(
                authors,
                {
                    "nan_followers": F.count_if(F.isnan(followers)),
                    "null_followers": F.count_if(followers.isNull()),
                },
            ),
        ),
        _long(
            "mart_authors_segmentations",
            _basic(
                seg_text,
                {
                    "null_followers": F.count_if(followers.isNull()),
                    "unparsable_followers": F.count_if(followers.isNotNull() & ~F.trim(followers).rlike(DECIMAL_TEXT)),
                },
            ),
        ),
        _long("mart_images_of_posts", _basic(posts)),
        _long("mart_images_labels", _basic(labels)),
        _long("mart_authors", repeated_rows(authors)),
        _long("mart_authors_segmentations", repeated_rows(segmentations)),
        _long("mart_images_of_posts", repeated_rows(posts)),
        _long("mart_images_labels", repeated_rows(labels)),
        _long(
            "mart_images_labels",
            unjoinable(labels, post_ids).agg(F.count(F.lit(1)).alias("orphan_labels")),
        ),
        _long(
            "mart_images_of_posts",
            post_ids.join(label_ids, on="IMAGE_ID", how="left_anti").agg(F.count(F.lit(1)).alias("unlabelled_images")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_unjoinable_labels(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Label rows that cannot join any post image, with reason 'null_image_id' or 'unknown_image'."""
    post_ids = posts.select("IMAGE_ID").where(F.col("IMAGE_ID").isNotNull()).distinct()
    orphans = unjoinable(labels, post_ids)
    reason = F.when(F.col("IMAGE_ID").isNull(), F.lit("null_image_id")).otherwise(F.lit("unknown_image"))
    return orphans.withColumn("reason", reason)


def unknown_vocabulary_labels(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Label rows whose (TYPE, LABEL_NAME) the vocabulary does not declare, by reason.

    The clothing and sport groups are subsets of object detection, not label
    types, so they are not matched against ``TYPE``. Reasons, first that
    applies: null_type, unknown_type, null_label, empty_label,
    not_in_vocabulary.
    """
    groups = vocabulary_groups(vocabulary).where(~F.col("group_name").isin(CLOTHING_GROUP, SPORT_GROUP))
    known = groups.select(F.col("group_name").alias("TYPE"), "LABEL_NAME").distinct()
    types = groups.select(F.col("group_name").alias("TYPE"), F.lit(True).alias("_known_type")).distinct()
    unknown = labels.join(known, on=["TYPE", "LABEL_NAME"], how="left_anti")
    unknown = unknown.join(types, on="TYPE", how="left")
    reason = (
        F.when(F.col("TYPE").isNull(), "null_type")
        .when(F.col("_known_type").isNull(), "unknown_type")
        .when(F.col("LABEL_NAME").isNull(), "null_label")
        .when(F.col("LABEL_NAME").rlike(r"^\s*$"), "empty_label")
        .otherwise("not_in_vocabulary")
    )
    return (
        unknown.withColumn("reason", reason)
        .groupBy("TYPE", "LABEL_NAME", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("IMAGE_ID").alias("n_images"))
    )
