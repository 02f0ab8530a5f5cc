"""Query functions: each takes a session and the folder of raw panel tables and
returns a DataFrame. Jobs whose purpose includes storing a result write it
below the shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.operators import features, lift, quality, trends
from trendlift.plans.panel import Panel
from trendlift.plans.prepare import prepare_dataset as run_preparation
from trendlift.session import checkpointed, work_path
from trendlift.sources.storage import read_trend_files, read_trend_set, write_and_read, write_trend_set
from trendlift.sources.vocabulary import vocabulary_groups

# Default parameters of the reports.
DEFAULT_LABEL_TYPE_FOR_COHORTS = "shoe_brand"
DEFAULT_SCORED_TREND = "23W_velvet"
DEFAULT_COHORT_LABELS = (("pattern", "velvet"), ("shoe", "espadrille"), ("shoe_brand", "kelmo"))
DEFAULT_BRANDS = (
    ("shoe_brand", "selvane"),
    ("shoe_brand", "dravik"),
    ("shoe_brand", "lumeo"),
    ("bag_brand", "selvane"),
    ("bag_brand", "ysolde"),
)


def output_root(spark: SparkSession, base: str) -> str:
    """Where jobs over the panel folder ``base`` store their results."""
    norm = os.path.normpath(base)
    tag = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return work_path(spark, "outputs", f"{os.path.basename(norm)}-{tag}")


# ---------------------------------------------------------------- features


def label_vocabulary_groups(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary_groups(Panel(spark, base).tables.vocabulary)


def flag_collab_posts(spark: SparkSession, base: str) -> DataFrame:
    return Panel(spark, base).flagged_posts


def merge_authors(spark: SparkSession, base: str) -> DataFrame:
    return Panel(spark, base).merged_authors


def segment_by_followers(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.segments import segment_by_followers as band

    return band(Panel(spark, base).merged_authors)


def author_engagement_stats(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return features.author_engagement_stats(p.merged_authors, p.flagged_posts)


def labelled_posts(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return write_and_read(spark, p.labelled, f"{output_root(spark, base)}/labelled_posts")


def clothing_labelled_posts(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return write_and_read(spark, p.clothing, f"{output_root(spark, base)}/labelled_posts_clothing")


def sport_image_labels(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return write_and_read(spark, p.sport, f"{output_root(spark, base)}/labelled_posts_sport_images")


def author_image_counts(spark: SparkSession, base: str) -> DataFrame:
    return features.author_image_counts(Panel(spark, base).facts)


def author_image_shares(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return features.author_image_shares(p.merged_authors, features.author_image_counts(p.facts))


def strict_sport_shares(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    merged = p.merged_authors.select("AUTHORID")
    counts = features.author_image_counts(p.facts, strict_sport_labels=p.sport_labels)
    return features.author_image_shares(merged, counts).select(
        "AUTHORID", "PROP_SPORT_POSTS_STRICT", "PROP_SPORT_POSTS"
    )


def segment_by_collab(spark: SparkSession, base: str) -> DataFrame:
    return Panel(spark, base).segmented_authors.select("AUTHORID", "PROP_COLLAB_POSTS", "IS_COLLAB")


def segment_by_sport(spark: SparkSession, base: str) -> DataFrame:
    return Panel(spark, base).segmented_authors.select("AUTHORID", "PROP_SPORT_POSTS", "IS_SPORT")


def prepare_dataset(spark: SparkSession, base: str) -> DataFrame:
    return run_preparation(spark, base, f"{output_root(spark, base)}/prepared")


def author_table(spark: SparkSession, base: str) -> DataFrame:
    """The author feature table, computed in-plan (not written)."""
    return Panel(spark, base).author_table


# ---------------------------------------------------------------- quality


def raw_input_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Panel(spark, base).tables
    return quality.raw_input_profile(t.authors, t.segmentations, t.posts, t.labels)


def quarantine_unjoinable_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Panel(spark, base).tables
    rows = quality.quarantine_unjoinable_labels(t.labels, t.posts)
    return write_and_read(spark, rows, f"{output_root(spark, base)}/quarantined_labels")


def unknown_vocabulary_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Panel(spark, base).tables
    return quality.unknown_vocabulary_labels(t.labels, t.vocabulary)


# ---------------------------------------------------------------- trends


def distinct_labels(spark: SparkSession, base: str, label_type: str = DEFAULT_LABEL_TYPE_FOR_COHORTS) -> DataFrame:
    return trends.distinct_labels(Panel(spark, base).clothing_facts, label_type)


def monthly_label_counts(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    return trends.monthly_label_counts(Panel(spark, base).facts, label_type).drop("TYPE")


def minmax_scaled_counts(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    grid = trends.monthly_label_counts(Panel(spark, base).facts, label_type)
    return trends.minmax_scaled_counts(grid).drop("TYPE")


def seasonal_label_differences(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    grid = trends.monthly_label_counts(Panel(spark, base).facts, label_type)
    return trends.seasonal_label_differences(trends.minmax_scaled_counts(grid)).drop("TYPE")


def _seasonal_set(spark: SparkSession, base: str, label_type: str) -> DataFrame:
    cohorts = trends.seasonal_trends(Panel(spark, base).facts, label_type).drop("TYPE")
    path = f"{output_root(spark, base)}/trends/{label_type}"
    write_trend_set(cohorts, path)
    return read_trend_set(spark, path, "AUTHORID bigint, LABEL_NAME string, trend_name string").select(
        "trend_name", "LABEL_NAME", "AUTHORID"
    )


def seasonal_pattern_trends(spark: SparkSession, base: str) -> DataFrame:
    return _seasonal_set(spark, base, "pattern")


def seasonal_shoe_trends(spark: SparkSession, base: str) -> DataFrame:
    return _seasonal_set(spark, base, "shoe")


def seasonal_trends_all_types(spark: SparkSession, base: str) -> DataFrame:
    cohorts = trends.seasonal_trends(Panel(spark, base).facts, None)
    return cohorts.select(
        "TYPE", F.concat("TYPE", F.lit("/"), "trend_name").alias("trend_name"), "LABEL_NAME", "AUTHORID"
    )


def seasonal_trends_every_year(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    return trends.seasonal_trends_every_year(Panel(spark, base).facts, label_type)


def label_type_trends(spark: SparkSession, base: str, label_type: str = DEFAULT_LABEL_TYPE_FOR_COHORTS) -> DataFrame:
    cohorts = trends.label_type_trends(Panel(spark, base).clothing_facts, label_type).drop("TYPE")
    path = f"{output_root(spark, base)}/trends/{label_type}"
    write_trend_set(cohorts, path)
    return read_trend_set(spark, path, "AUTHORID bigint, LABEL_NAME string, trend_name string").select(
        "trend_name", "LABEL_NAME", "AUTHORID"
    )


def label_type_trends_all_types(spark: SparkSession, base: str) -> DataFrame:
    return trends.label_type_trends(Panel(spark, base).clothing_facts, None)


def cohort_members_for_labels(spark: SparkSession, base: str) -> DataFrame:
    return trends.cohort_members_for_labels(spark, Panel(spark, base).facts, DEFAULT_COHORT_LABELS)


# ---------------------------------------------------------------- lift


def _cohorts(spark: SparkSession, base: str) -> DataFrame:
    return Panel(spark, base).tables.cohorts.select("AUTHORID", "trend_name")


def segment_distribution(spark: SparkSession, base: str, segment_column: str = lift.BASELINE) -> DataFrame:
    return lift.segment_distribution(Panel(spark, base).banded_authors, segment_column)


def segment_lift(spark: SparkSession, base: str, trend: str = DEFAULT_SCORED_TREND) -> DataFrame:
    p = Panel(spark, base)
    return lift.segment_lift(p.tables.cohorts, p.banded_authors, trend)


def trend_segment_lift(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return lift.trend_segment_lift(p.tables.cohorts, p.banded_authors)


def trend_scorecard(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return lift.trend_scorecard(p.tables.cohorts, p.banded_authors)


def pattern_trend_scorecard(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    cohorts = trends.seasonal_trends(p.facts, "pattern").select("AUTHORID", "trend_name")
    return lift.trend_scorecard(cohorts, p.banded_authors)


def cohort_folder_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    path = f"{output_root(spark, base)}/trends/analyst"
    write_trend_set(_cohorts(spark, base), path)
    return read_trend_set(spark, path).select("trend_name", "AUTHORID").distinct()


def evaluate_trend_folder(
    spark: SparkSession, folder: str, authors: DataFrame, segment_column: str = lift.BASELINE, flat: bool = False
) -> DataFrame:
    """Score every cohort stored in a folder against one segmentation.

    The folder is a trend set, or with ``flat=True`` one Parquet file per trend,
    named after the trend.
    """
    cohorts = read_trend_files(spark, folder) if flat else read_trend_set(spark, folder)
    return lift.trend_scorecard(cohorts, authors, segment_column)


def evaluate_trend_files(spark: SparkSession, folders: dict[str, str], authors: DataFrame) -> DataFrame:
    """Score every trend file of several folders (trend set -> folder); ranks start from 1 in each."""
    cards = [evaluate_trend_folder(spark, path, authors, flat=True).select(F.lit(name).alias("trend_set"), "*") for name, path in folders.items()]
    return reduce(DataFrame.unionByName, cards)


def _pattern_and_brand_trends(p: Panel) -> DataFrame:
    """The seasonal pattern trends and the shoe-brand trends as cohorts (trend_set, trend_name, AUTHORID)."""
    pattern = trends.seasonal_trends(p.facts, "pattern").select(
        "AUTHORID", "trend_name", F.lit("pattern").alias("trend_set")
    )
    brands = trends.label_type_trends(p.clothing_facts, "shoe_brand").select(
        "AUTHORID", "trend_name", F.lit("shoe_brand").alias("trend_set")
    )
    return pattern.unionByName(brands)


def compare_segmentations(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base, materialize=True)
    long = lift.score_cohorts(
        _pattern_and_brand_trends(p),
        p.segmented_authors,
        [lift.BASELINE, "IS_COLLAB", "IS_SPORT"],
        trend_keys=["trend_set", "trend_name"],
    )
    return long.select(
        "segment_column", "trend_set", "trend_name", "segment", "share", "lift", "Total", "max_lift"
    )


def combined_segmentation_lift(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.segments import combined_segment

    p = Panel(spark, base)
    authors = combined_segment(p.segmented_authors)
    return lift.score_cohorts(p.tables.cohorts, authors, ["COMBINED_SEGMENT"]).select(
        "trend_name", "segment", "share", "overall_share", "lift", "Total"
    )


def segment_adoption_rate(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return lift.segment_adoption_rate(p.tables.cohorts, p.banded_authors)


def trend_segment_jaccard(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return lift.trend_segment_jaccard(p.tables.cohorts, p.banded_authors)


def chi_squared_trend_test(spark: SparkSession, base: str) -> DataFrame:
    p = Panel(spark, base)
    return lift.chi_squared_trend_test(p.tables.cohorts, p.banded_authors)


def monthly_label_segment_lift(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    from trendlift.functions.columns import month_bucket

    p = Panel(spark, base, materialize=True)
    members = (
        p.facts.where(
            (F.col("TYPE") == label_type)
            & F.col("LABEL_NAME").isNotNull()
            & (F.col("LABEL_NAME") != "")
            & F.col("POST_PUBLICATION_DATE").isNotNull()
        )
        .select("LABEL_NAME", month_bucket("POST_PUBLICATION_DATE").alias("month_year"), "AUTHORID")
        .distinct()
    )
    long = lift.score_cohorts(members, p.banded_authors, [lift.BASELINE], trend_keys=["LABEL_NAME", "month_year"])
    return long.select("LABEL_NAME", "month_year", "segment", "share", "overall_share", "lift", "Total")


def brand_panel(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.panels import brand_panel as build

    return build(spark, Panel(spark, base).facts, DEFAULT_BRANDS)


def top_labels_by_segment(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    from trendlift.operators.panels import top_labels_by_segment as build

    p = Panel(spark, base, materialize=True)
    return build(p.facts, p.banded_authors, k)


# ---------------------------------------------------------------- pairs, itemsets, sketches


def trend_pair_jaccard(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.pairs import trend_pair_jaccard as build

    return build(_cohorts(spark, base))


def label_cooccurrence_pairs(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.itemsets import label_cooccurrence_pairs as build

    return build(Panel(spark, base).facts)


def frequent_label_itemsets(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.itemsets import frequent_label_itemsets as build

    return build(Panel(spark, base).facts)


def label_association_rules(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.itemsets import label_association_rules as build

    return build(Panel(spark, base).facts)


def closed_label_itemsets(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.itemsets import closed_label_itemsets as build

    return build(Panel(spark, base).facts)


def itemset_trend_scorecard(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.itemsets import itemset_cohorts

    p = Panel(spark, base)
    return lift.trend_scorecard(itemset_cohorts(p.facts), p.banded_authors)


def approx_distinct_authors_per_label(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.sketches import approx_distinct_authors_per_label as build

    return build(Panel(spark, base).facts)


def approx_median_engagement(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.sketches import approx_median_engagement as build

    return build(Panel(spark, base).tables.posts)


def label_count_sketch(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.sketches import label_count_sketch as build

    return build(Panel(spark, base).facts)


def minhash_trend_similarity(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.sketches import minhash_trend_similarity as build

    return build(_cohorts(spark, base))


# ---------------------------------------------------------------- models


def image_label_kmeans(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    from trendlift.operators.itemsets import image_item_sets
    from trendlift.operators.models import kmeans_fixed_point

    points = image_item_sets(Panel(spark, base).facts).where(F.size("items") > 0).select("IMAGE_ID", "items")
    return kmeans_fixed_point(points, "IMAGE_ID", k)


def author_trend_clusters(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    from trendlift.operators.models import kmeans_fixed_point

    p = Panel(spark, base, materialize=True)
    pattern = trends.seasonal_trends(p.facts, "pattern").select("trend_name", "AUTHORID")
    members = p.tables.cohorts.select("trend_name", "AUTHORID").unionByName(pattern).distinct()
    points = members.groupBy("AUTHORID").agg(F.collect_set("trend_name").alias("items"))
    return kmeans_fixed_point(points, "AUTHORID", k)


def segment_logistic_model(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.models import segment_logistic_model as fit

    return fit(Panel(spark, base).author_table.transform(checkpointed))


def segment_random_forest_importance(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.models import segment_random_forest_importance as fit

    from trendlift.operators.segments import segment_by_collab, segment_by_sport

    authors = Panel(spark, base).author_table.transform(checkpointed)
    return fit(segment_by_sport(segment_by_collab(authors)))


# ---------------------------------------------------------------- captions


def caption_embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.captions import caption_embedding_clusters as build

    tables = Panel(spark, base).tables
    return build(tables.posts, tables.table("word_vectors"))


def caption_similarity_panel(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.captions import caption_similarity_panel as build

    tables = Panel(spark, base).tables
    return build(tables.posts, tables.table("word_vectors"))


def trend_monthly_reach(spark: SparkSession, base: str) -> DataFrame:
    t = Panel(spark, base).tables
    return lift.trend_monthly_reach(t.cohorts, t.posts)


def author_graph_embeddings(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.graph import author_graph_embeddings as fit

    return fit(Panel(spark, base).facts)


def segment_trend_lead(spark: SparkSession, base: str) -> DataFrame:
    from trendlift.operators.adoption import segment_trend_lead as build

    p = Panel(spark, base)
    return build(p.facts, p.banded_authors)


def cohort_lookalike_authors(spark: SparkSession, base: str) -> DataFrame:
    """Per analyst trend, the authors outside it whose images resemble its members' most."""
    from trendlift.operators.lookalikes import cohort_lookalike_authors as build

    p = Panel(spark, base)
    return build(p.facts, p.tables.cohorts)


def tune_follower_bands(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of candidate follower cuts, ranked by how well its bands explain the analysts' trends."""
    from trendlift.operators.bands import tune_follower_bands as build

    p = Panel(spark, base)
    return build(p.tables.cohorts, p.merged_authors)


def engagement_segmentation_lift(spark: SparkSession, base: str) -> DataFrame:
    """Thirds of the authors by likes per follower, scored against the pattern and shoe-brand trends."""
    from trendlift.operators.segments import segment_by_engagement

    p = Panel(spark, base, materialize=True)
    authors = segment_by_engagement(p.merged_authors, p.flagged_posts)
    long = lift.score_cohorts(_pattern_and_brand_trends(p), authors, ["ENGAGEMENT_SEGMENT"], trend_keys=["trend_set", "trend_name"])
    return long.select("trend_set", "trend_name", "segment", "share", "overall_share", "lift", "Total", "max_lift")


def segment_label_significance(spark: SparkSession, base: str) -> DataFrame:
    """Labels that follower segments post more often than chance explains."""
    from trendlift.operators.significance import segment_label_significance as build

    p = Panel(spark, base)
    return build(p.facts, p.banded_authors)


def label_popularity_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every label's expected share of its type in the coming twelve months."""
    from trendlift.operators.forecast import label_popularity_forecast as build

    return build(trends.monthly_label_counts(Panel(spark, base).facts, None).transform(checkpointed))


def panel_adjusted_seasonal_trends(spark: SparkSession, base: str, label_type: str = "pattern") -> DataFrame:
    """Seasonal label differences beside those that remain once the panel's bias is corrected."""
    p = Panel(spark, base, materialize=True)
    return trends.panel_adjusted_seasonal_trends(p.facts, p.banded_authors, label_type)
