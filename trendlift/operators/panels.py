"""Author panels built from labels: brand panels and the labels that set a
segment apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import is_valid_item, share
from trendlift.operators.lift import BASELINE


def brand_panel(spark: SparkSession, labelled: DataFrame, brands: Sequence[tuple[str, str]]) -> DataFrame:
    """Authors with at least one image showing a chosen (TYPE, LABEL_NAME) brand.

    brand_images: their distinct images with such a label; total_images: their
    distinct labelled images; brand_share = brand_images / total_images. The
    brand list is a small parameter and is broadcast.
    """
    wanted = spark.createDataFrame(list(brands), "TYPE string, LABEL_NAME string").withColumn("_brand", F.lit(1))
    rows = labelled.select("AUTHORID", "IMAGE_ID", "TYPE", "LABEL_NAME").join(
        F.broadcast(wanted), on=["TYPE", "LABEL_NAME"], how="left"
    )
    per_image = rows.groupBy("AUTHORID", "IMAGE_ID").agg(F.max("_brand").alias("_brand"))
    per_author = per_image.groupBy("AUTHORID").agg(
        F.count(F.lit(1)).alias("total_images"),
        F.count("_brand").alias("brand_images"),
    )
    return per_author.where(F.col("brand_images") > 0).select(
        "AUTHORID", "brand_images", "total_images", share("brand_images", "total_images").alias("brand_share")
    )


def top_labels_by_segment(
    labelled: DataFrame, authors: DataFrame, k: int = 20, segment_column: str = BASELINE
) -> DataFrame:
    """Per segment, the k labels most over-represented among its authors.

    seg_rate = the segment's authors who posted the label / the segment's
    authors; all_rate likewise over every author with a segment; lift =
    seg_rate / all_rate. Ranked by lift (ties within 1e-12 relative), then
    n_seg descending, then TYPE and LABEL_NAME.
    """
    posters = labelled.where(is_valid_item()).select("TYPE", "LABEL_NAME", "AUTHORID").distinct()
    seg_authors = (
        authors.select("AUTHORID", F.col(segment_column).cast("string").alias("segment"))
        .where(F.col("segment").isNotNull())
        .distinct()
    )
    seg_sizes = seg_authors.groupBy("segment").agg(F.count(F.lit(1)).alias("seg_size"))
    all_size = seg_authors.select("AUTHORID").distinct().agg(F.count(F.lit(1))).scalar()

    # Each author counts once for every segment of theirs and once for all authors (null segment).
    groups = seg_authors.groupBy("AUTHORID").agg(F.collect_set("segment").alias("segments"))
    groups = groups.select("AUTHORID", F.explode(F.array_append("segments", F.lit(None).cast("string"))).alias("segment"))
    counts = posters.join(groups, on="AUTHORID").groupBy("TYPE", "LABEL_NAME", "segment").agg(F.count(F.lit(1)).alias("n_seg"))
    n_all = F.max(F.when(F.col("segment").isNull(), F.col("n_seg"))).over(Window.partitionBy("TYPE", "LABEL_NAME"))
    scored = (
        counts.withColumn("n_all", n_all)
        .join(seg_sizes, on="segment")
        .withColumn("seg_rate", F.col("n_seg") / F.col("seg_size"))
        .withColumn("all_rate", F.col("n_all") / all_size)
        .withColumn("lift", F.col("seg_rate") / F.col("all_rate"))
    )
    # Order on lift rounded to 12 significant digits so float noise does not break ties.
    magnitude = F.floor(F.log10(F.abs(F.col("lift"))))
    lift_key = F.round(F.col("lift") / F.pow(F.lit(10.0), magnitude), 11) * F.pow(F.lit(10.0), magnitude)
    order = Window.partitionBy("segment").orderBy(
        F.desc(lift_key), F.desc("n_seg"), F.asc("TYPE"), F.asc("LABEL_NAME")
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("segment", "rank", "TYPE", "LABEL_NAME", F.col("n_seg").cast("bigint"), "seg_rate", "all_rate", "lift")
    )
