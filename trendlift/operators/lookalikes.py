"""Authors outside a trend whose images resemble those of its members.

An author's profile says on which share of their labelled images each label
appears. Profiles are compared after subtracting the mean profile of all
authors, so labels that everyone posts say little. The subtraction never
happens to the profiles themselves, which stay as sparse as they are: the
products and lengths of centred profiles follow from sums over the labels an
author has posted and from totals over all labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import is_valid_item
from trendlift.sources.storage import stage

LOOKALIKES = 100
# A squared length below this is rounding noise: the profile equals the mean.
_NOTHING = 1e-14
# Parts in which a long ranking is cut to its best rows first.
_RANK_PARTS = 64


def author_profiles(labelled: DataFrame) -> DataFrame:
    """(AUTHORID, TYPE, LABEL_NAME, portion): the share of an author's distinct labelled images that carry a label.

    Only labels with a type and a non-empty name count; authors without such a
    label have no rows. Each image is reduced to its distinct labels first, so
    a very large account is spread over its images.
    """
    label = F.struct("TYPE", "LABEL_NAME")
    images = labelled.where(is_valid_item()).groupBy("AUTHORID", "IMAGE_ID").agg(F.collect_set(label).alias("labels"))
    # The null entry of each image counts the author's images in the same aggregation.
    counted = images.select("AUTHORID", F.explode(F.array_append("labels", F.lit(None))).alias("label")).groupBy("AUTHORID", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.max(F.when(F.col("label").isNull(), F.col("n"))).over(Window.partitionBy("AUTHORID"))
    shares = counted.withColumn("portion", F.col("n") / total)
    return shares.where(F.col("label").isNotNull()).select("AUTHORID", "label.TYPE", "label.LABEL_NAME", "portion")


def best_rows(rows: DataFrame, group: str, spread: str, order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` in the given order, numbered from 1.

    Each group is cut to its best ``k`` rows in ``_RANK_PARTS`` parts (chosen by
    a hash of ``spread``) before the final ranking, so no task sorts a whole group.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(_RANK_PARTS))
    place = lambda *keys: F.row_number().over(Window.partitionBy(group, *keys).orderBy(*order))
    few = rows.withColumn(rank, place(part)).where(F.col(rank) <= k)
    return few.withColumn(rank, place()).where(F.col(rank) <= k)


def cohort_lookalike_authors(labelled: DataFrame, cohorts: DataFrame, k: int = LOOKALIKES) -> DataFrame:
    """(trend_name, rank, AUTHORID, similarity): per trend, the ``k`` authors outside it that resemble its members most.

    similarity is the cosine between the author's centred profile and the mean
    of the members' ones; ranks order it, rounded to 9 decimals, from the
    highest, ties by smaller AUTHORID. Repeated members count once and members
    without a profile do not count. A trend without any, and authors whose
    profile equals the mean, give no row; ``k`` limits each trend's rows.
    """
    label = ["TYPE", "LABEL_NAME"]
    profiles = stage(author_profiles(labelled), "profiles")
    members = cohorts.select("trend_name", "AUTHORID").where(F.col("trend_name").isNotNull()).distinct()
    n_authors = profiles.select("AUTHORID").distinct().agg(F.count(F.lit(1))).scalar()
    means = profiles.groupBy(*label).agg((F.sum("portion") / n_authors).alias("mean"))

    # One row per label: its mean portion over all authors and over each trend's members.
    posted = profiles.join(members, "AUTHORID")
    sizes = posted.select("trend_name", "AUTHORID").distinct().groupBy("trend_name").agg(F.count(F.lit(1)).alias("size"))
    sums = posted.groupBy("trend_name", *label).agg(F.sum("portion").alias("total")).join(sizes, "trend_name")
    by_label = sums.groupBy(*label).agg(F.map_from_entries(F.collect_list(F.struct("trend_name", F.col("total") / F.col("size")))).alias("members"))
    labels = stage(means.join(by_label, label, "left"), "labels")

    # Every label meets every trend, for the deviation of a trend from the mean is rarely 0.
    trends = stage(sizes, "trends").agg(F.array_sort(F.collect_list("trend_name"))).scalar()
    deviation = F.coalesce(F.try_element_at("members", F.col("trend_name")), F.lit(0.0)) - F.col("mean")
    compared = labels.select("*", F.explode(trends).alias("trend_name")).select("trend_name", *label, "mean", deviation.alias("deviation"))
    totals = compared.groupBy("trend_name").agg(
        F.sum(F.col("mean") * F.col("deviation")).alias("offset"),
        F.sum(F.col("deviation") * F.col("deviation")).alias("trend_length"),
        F.sum(F.col("mean") * F.col("mean")).alias("mean_length"),
    )
    per_label = compared.groupBy(*label, "mean").agg(F.collect_list(F.struct("trend_name", "deviation")).alias("deviations"))

    entries = profiles.join(per_label, label).select("AUTHORID", "portion", "mean", F.explode("deviations").alias("d"))
    products = entries.groupBy("AUTHORID", F.col("d.trend_name").alias("trend_name")).agg(
        F.sum(F.col("portion") * F.col("d.deviation")).alias("product"),
        F.sum(F.col("portion") * (F.col("portion") - 2 * F.col("mean"))).alias("length"),
    )
    outside = products.join(members, ["AUTHORID", "trend_name"], "left_anti").join(totals, "trend_name")
    length = F.col("length") + F.col("mean_length")
    scored = outside.where((length > _NOTHING) & (F.col("trend_length") > _NOTHING)).select(
        "trend_name", "AUTHORID", ((F.col("product") - F.col("offset")) / F.sqrt(length * F.col("trend_length"))).alias("similarity")
    )
    best = best_rows(scored, "trend_name", "AUTHORID", [F.desc(F.round("similarity", 9)), F.asc("AUTHORID")], k)
    return best.select("trend_name", "rank", "AUTHORID", "similarity")
