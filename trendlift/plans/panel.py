"""The derived tables of one panel folder, built lazily.

``Panel`` wires the operators together the way the preparation job does, so
every query sees the same definitions: flagged post images, merged authors,
labelled posts (with the sport flag), the clothing and sport subsets and the
author feature table. Nothing runs until an action; each property returns a
lazy DataFrame and Catalyst prunes what a query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trendlift.operators import features
from trendlift.operators.segments import segment_by_collab, segment_by_followers, segment_by_sport
from trendlift.sources.tables import PanelTables
from trendlift.sources.vocabulary import CLOTHING_GROUP, SPORT_GROUP, group_map


# Columns of labelled posts that the analytics read; the caption is left out.
FACT_COLUMNS = [
    "IMAGE_ID",
    "POST_ID",
    "AUTHORID",
    "POST_PUBLICATION_DATE",
    "IS_COLLAB",
    "TYPE",
    "LABEL_NAME",
    "HAS_SPORT_ITEM",
]


class Panel:
    """Derived tables of one panel folder.

    With ``materialize=True`` the labelled posts that analytics read (without
    captions) are written once as Parquet below the shared folder and every
    later use reads that copy: a job that uses them in several branches then
    runs the posts-by-labels join once, and lineage is cut there.
    """

    def __init__(self, spark: SparkSession, base: str, materialize: bool = False):
        self.spark = spark
        self.base = base
        self.tables = PanelTables(spark, base)
        self.materialize = materialize

    @cached_property
    def vocabulary_groups(self) -> dict[str, list[str]]:
        return group_map(self.tables.vocabulary)

    @cached_property
    def sport_labels(self) -> list[str]:
        return self.vocabulary_groups.get(SPORT_GROUP, [])

    @cached_property
    def clothing_labels(self) -> list[str]:
        return self.vocabulary_groups.get(CLOTHING_GROUP, [])

    @cached_property
    def flagged_posts(self) -> DataFrame:
        return features.flag_collab_posts(self.tables.posts)

    @cached_property
    def merged_authors(self) -> DataFrame:
        return features.merge_authors(self.tables.authors, self.tables.segmentations)

    @cached_property
    def labelled(self) -> DataFrame:
        return features.labelled_posts(self.flagged_posts, self.tables.labels, self.sport_labels)

    @cached_property
    def facts(self) -> DataFrame:
        """Labelled posts without captions; written once when the panel materializes."""
        slim = self.labelled.select(*FACT_COLUMNS)
        if not self.materialize:
            return slim
        from trendlift.sources.storage import stage

        return stage(slim, "facts")

    @cached_property
    def clothing(self) -> DataFrame:
        return features.clothing_labelled_posts(self.labelled, self.clothing_labels)

    @cached_property
    def clothing_facts(self) -> DataFrame:
        return features.clothing_labelled_posts(self.facts, self.clothing_labels)

    @cached_property
    def sport(self) -> DataFrame:
        return features.sport_image_labels(self.labelled)

    @cached_property
    def author_table(self) -> DataFrame:
        return features.author_feature_table(self.merged_authors, self.flagged_posts, self.facts)

    @cached_property
    def banded_authors(self) -> DataFrame:
        """Author rows with their follower band only; reads no posts."""
        return segment_by_followers(self.merged_authors)

    @cached_property
    def segmented_authors(self) -> DataFrame:
        """Author rows with follower band, image shares, collab (``IS_COLLAB``) and sport (``IS_SPORT``) segments.

        Needs the labelled images but none of the post statistics.
        """
        shares = features.author_image_shares(self.banded_authors, features.author_image_counts(self.facts))
        return segment_by_sport(segment_by_collab(shares))
