"""Preparation job: raw panel tables -> author feature table and five derived tables.

The labelled posts are written once and the clothing and sport subsets and
the author shares are derived from that written copy, so the big
posts-by-labels join runs a single time. Every table is replaced whole, so a
rerun after a stop leaves a clean set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlift.operators import features
from trendlift.sources.storage import write_and_read, write_table
from trendlift.sources.tables import PanelTables
from trendlift.sources.vocabulary import CLOTHING_GROUP, SPORT_GROUP, group_map

# Names of the prepared tables below the output folder.
AUTHORS = "authors_features"
LABELS = "images_labels"
POSTS = "images_of_posts_flagged"
LABELLED = "labelled_posts"
CLOTHING = "labelled_posts_clothing"
SPORT = "labelled_posts_sport_images"


def prepared_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def prepare_dataset(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Build and write the prepared tables; return the written author feature table."""
    tables = PanelTables(spark, base)
    # Reading every table first checks its required columns and types.
    authors, segmentations = tables.authors, tables.segmentations
    posts, labels, vocabulary = tables.posts, tables.labels, tables.vocabulary
    groups = group_map(vocabulary)
    sport_labels, clothing_labels = groups.get(SPORT_GROUP, []), groups.get(CLOTHING_GROUP, [])

    write_table(labels, prepared_path(out, LABELS))
    flagged = write_and_read(spark, features.flag_collab_posts(posts), prepared_path(out, POSTS))
    labelled = write_and_read(
        spark, features.labelled_posts(flagged, labels, sport_labels), prepared_path(out, LABELLED)
    )
    write_table(features.clothing_labelled_posts(labelled, clothing_labels), prepared_path(out, CLOTHING))
    write_table(features.sport_image_labels(labelled), prepared_path(out, SPORT))
    merged = features.merge_authors(authors, segmentations)
    table = features.author_feature_table(merged, flagged, labelled)
    return write_and_read(spark, table, prepared_path(out, AUTHORS))
