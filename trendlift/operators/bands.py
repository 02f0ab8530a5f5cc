"""Which follower cut points explain the trends best.

Two cuts divide authors into three follower bands. A segment's size, in the
population or in a trend, is the difference of two cumulative counts, so one
aggregation with a counter per cut serves every pair of cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOWER_CUTS = (6_000, 9_000, 12_000, 15_000, 20_000)
UPPER_CUTS = (30_000, 40_000, 60_000, 100_000)


def _cumulative(cuts: Sequence[int]) -> Column:
    """Author rows with at most so many followers, for each cut, then all rows with a follower count."""
    up_to = [F.count(F.when(F.col("NB_FOLLOWERS") <= cut, 1)) for cut in cuts]
    return F.array(*up_to, F.count("NB_FOLLOWERS"))


def _shares(counts: Column, lower: Column, upper: Column) -> list[Column]:
    """Shares of the three bands between two cuts, given by their places in ``counts``."""
    total = F.element_at(counts, -1)
    low, high = F.get(counts, lower), F.get(counts, upper)
    return [F.try_divide(band, total) for band in (low, high - low, total - high)]


def tune_follower_bands(
    cohorts: DataFrame, authors: DataFrame, lower_cuts: Sequence[int] = LOWER_CUTS, upper_cuts: Sequence[int] = UPPER_CUTS
) -> DataFrame:
    """One row per pair of cuts, ranked by how strongly its three bands stand out in the trends.

    ``cohorts`` (trend_name, AUTHORID) and ``authors`` (AUTHORID, NB_FOLLOWERS)
    are used as given, repeated rows included. A trend's max_lift is the
    greatest lift of a band with members in it. Counted are the trends that
    have a member with a follower count (n_trends) and those whose max_lift
    exceeds 2 and 3; mean_max_lift is the mean over the trends, null without
    any. Ranks go by the two counts, then by the mean, from the highest; ties
    by smaller cuts. Every lower cut must lie below every upper cut.
    """
    if not lower_cuts or not upper_cuts or max(lower_cuts) >= min(upper_cuts):
        raise ValueError("lower cuts must lie below all upper cuts")
    cuts = sorted({*lower_cuts, *upper_cuts})
    population = authors.agg(_cumulative(cuts)).scalar()
    by_trend = cohorts.join(authors.select("AUTHORID", "NB_FOLLOWERS"), "AUTHORID", "left").groupBy("trend_name").agg(_cumulative(cuts).alias("members"))
    segmented = by_trend.where(F.element_at("members", -1) > 0).withColumn("population", population)

    pairs = [(low, high) for low in sorted(set(lower_cuts)) for high in sorted(set(upper_cuts))]
    pair = F.explode(F.array(*[F.struct(F.lit(low).alias("lower_cut"), F.lit(high).alias("upper_cut")) for low, high in pairs]))
    place = lambda cut: (F.array_position(F.array(*map(F.lit, cuts)), F.col(cut)) - 1).cast("int")
    tried = segmented.select("*", pair.alias("cuts")).select("members", "population", "cuts.*")
    tried = tried.withColumns({"low": place("lower_cut"), "high": place("upper_cut")})
    bands = [_shares(F.col(counts), F.col("low"), F.col("high")) for counts in ("members", "population")]
    lifts = [F.when(share > 0, share / overall) for share, overall in zip(*bands, strict=True)]
    scored = tried.select("lower_cut", "upper_cut", F.greatest(*lifts).alias("max_lift"))
    above = lambda limit: F.count(F.when(F.round("max_lift", 12) > limit, 1))
    found = scored.groupBy("lower_cut", "upper_cut").agg(
        F.count(F.lit(1)).alias("n_trends"), above(2).alias("trends_above_2"), above(3).alias("trends_above_3"), F.avg("max_lift").alias("mean_max_lift")
    )
    # The table of pairs is a parameter, a handful of rows; it also keeps pairs that no trend speaks for.
    every = cohorts.sparkSession.createDataFrame(pairs, "lower_cut int, upper_cut int").join(found, ["lower_cut", "upper_cut"], "left")
    every = every.na.fill(0, ["n_trends", "trends_above_2", "trends_above_3"])
    order = [F.desc("trends_above_2"), F.desc("trends_above_3"), F.desc_nulls_last(F.round("mean_max_lift", 9)), F.asc("lower_cut"), F.asc("upper_cut")]
    return every.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
