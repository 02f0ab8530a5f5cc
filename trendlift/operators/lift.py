"""Score segmentations against trends by lift.

lift(segment, trend) = share of the segment among the trend's segmented
members / share of the segment among all segmented author rows.

All trends are scored by one join and one aggregation: cohort rows are
left-joined to the author table on ``AUTHORID`` and counted per
(trend, segment) with map-side combine, so a very large cohort never forms a
single hot group. The population's segment shares are a handful of numbers;
they reach every trend row through a scalar subquery (one small map, computed
once), not through a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import share
from trendlift.session import checkpointed

BASELINE = "BASELINE_SEGMENTATION"
BASELINE_SEGMENTS = ("EDGY", "MAINSTREAM", "TRENDY")


def _segment_text(column: str):
    return F.col(column).cast("string")


def segment_distribution(authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """(segment, n, share) over author rows with a non-null segment; shares sum to 1."""
    counts = (
        authors.select(_segment_text(segment_column).alias("segment"))
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def long_segments(authors: DataFrame, segment_columns: Sequence[str]) -> DataFrame:
    """Unpivot author rows into (AUTHORID, segment_column, segment) with text segments."""
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("segment_column"), _segment_text(c).alias("segment")) for c in segment_columns]
        )
    )
    return authors.select("AUTHORID", pairs.alias("p")).select("AUTHORID", "p.segment_column", "p.segment")


def score_cohorts(
    cohorts: DataFrame,
    authors: DataFrame,
    segment_columns: Sequence[str] = (BASELINE,),
    trend_keys: Sequence[str] = ("trend_name",),
    keep_unscored: bool = False,
) -> DataFrame:
    """Share, lift and member total of every population segment in every trend.

    ``cohorts`` holds ``AUTHORID`` and the ``trend_keys``, used as given
    (repeated rows count). Each cohort row is left-joined to every author row
    of the same ``AUTHORID``, once per segmentation. Returns ``trend_keys``,
    segment_column, segment, share, overall_share, lift, Total, max_lift:

    * Total: the trend's joined rows, members without an author row or with a
      null segment included;
    * share: rows with the segment / rows with any non-null segment; share and
      lift are 0 for a segment absent from the trend;
    * max_lift: the greatest lift among segments present (share > 0), null
      when no member has a segment;
    * seg_count, seg_total: the counts behind ``share``.

    When no author has a segment there is nothing to score and no row;
    ``keep_unscored=True`` then keeps one row per trend with a null segment.
    """
    keys = list(trend_keys)
    # The segments are read twice (the join and the population shares); one
    # small row per author and segmentation is checkpointed so the author
    # features behind them are computed once.
    seg_long = long_segments(authors, segment_columns).transform(checkpointed)
    columns = F.array(*[F.lit(c) for c in segment_columns])
    rows = cohorts.select("AUTHORID", *keys, F.explode(columns).alias("segment_column"))
    joined = rows.join(seg_long, on=["AUTHORID", "segment_column"], how="left")
    counts = joined.groupBy(*keys, "segment_column", "segment").agg(F.count(F.lit(1)).alias("cnt"))

    population = (
        seg_long.where(F.col("segment").isNotNull())
        .groupBy("segment_column", "segment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pop_total = Window.partitionBy("segment_column")
    population = population.withColumn("overall_share", F.col("n") / F.sum("n").over(pop_total))
    per_column = population.groupBy("segment_column").agg(
        F.array_sort(F.collect_list(F.struct("segment", "overall_share"))).alias("segs")
    )
    pop_map = per_column.agg(F.map_from_entries(F.collect_list(F.struct("segment_column", "segs"))).alias("m"))

    present = F.col("segment").isNotNull()
    stats = counts.groupBy(*keys, "segment_column").agg(
        F.sum("cnt").cast("bigint").alias("Total"),
        F.sum(F.when(present, F.col("cnt")).otherwise(0)).alias("_seg_total"),
        F.map_from_entries(F.collect_list(F.when(present, F.struct("segment", "cnt")))).alias("_seg_counts"),
    )
    exploded = stats.select(
        *keys,
        "segment_column",
        "Total",
        "_seg_total",
        "_seg_counts",
        (F.explode_outer if keep_unscored else F.explode)(
            F.try_element_at(pop_map.scalar(), F.col("segment_column"))
        ).alias("p"),
    )
    seg_count = F.coalesce(F.try_element_at("_seg_counts", F.col("p.segment")), F.lit(0)).cast("bigint")
    scored = exploded.select(
        *keys,
        "segment_column",
        F.col("p.segment").alias("segment"),
        share(seg_count, "_seg_total").alias("share"),
        F.col("p.overall_share").alias("overall_share"),
        "Total",
        seg_count.alias("seg_count"),
        F.col("_seg_total").cast("bigint").alias("seg_total"),
    ).withColumn("lift", F.coalesce(F.try_divide(F.col("share"), F.col("overall_share")), F.lit(0.0)))
    per_trend = Window.partitionBy(*keys, "segment_column")
    return scored.withColumn(
        "max_lift", F.max(F.when(F.col("share") > 0, F.col("lift"))).over(per_trend)
    )


def trend_segment_lift(cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """(trend_name, segment, share, overall_share, lift, Total) for one segmentation."""
    return score_cohorts(cohorts, authors, [segment_column]).select(
        "trend_name", "segment", "share", "overall_share", "lift", "Total"
    )


def rank_by_max_lift(df: DataFrame, name: str = "rank") -> DataFrame:
    """Rank trends by max_lift descending, trend_name ascending, null last, from 1.

    A scorecard holds one row per trend, a report-sized table, so the global
    ordering runs in one task.
    """
    order = Window.orderBy(F.desc_nulls_last("max_lift"), F.asc("trend_name"))
    return df.withColumn(name, F.row_number().over(order))


def scorecard(
    long: DataFrame,
    segments: Sequence[str],
    segment_column: str = BASELINE,
    keys: Sequence[str] = ("trend_name",),
) -> DataFrame:
    """One row per trend: ``<column>_<segment>`` share and ``_lift`` per segment, Total, max_lift, rank."""
    aggs = []
    for s in segments:
        aggs.append(F.coalesce(F.max(F.when(F.col("segment") == s, F.col("share"))), F.lit(0.0)).alias(f"{segment_column}_{s}"))
        aggs.append(
            F.coalesce(F.max(F.when(F.col("segment") == s, F.col("lift"))), F.lit(0.0)).alias(f"{segment_column}_{s}_lift")
        )
    card = long.groupBy(*keys).agg(
        *aggs,
        F.max("Total").cast("bigint").alias("Total"),
        F.max("max_lift").alias("max_lift"),
    )
    return rank_by_max_lift(card)


def trend_scorecard(
    cohorts: DataFrame,
    authors: DataFrame,
    segment_column: str = BASELINE,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Scorecard of every trend in ``cohorts`` (trend_name, AUTHORID) against one segmentation.

    ``segments`` names the scorecard columns; by default the follower bands for
    the baseline segmentation, else the distinct values of the column.
    """
    if segments is None:
        segments = BASELINE_SEGMENTS if segment_column == BASELINE else distinct_segments(authors, segment_column)
    long = score_cohorts(cohorts, authors, [segment_column], keep_unscored=True)
    return scorecard(long, segments, segment_column)


def distinct_segments(authors: DataFrame, segment_column: str) -> list[str]:
    """Sorted non-null values of a segment column, which name the columns of its scorecard."""
    rows = (
        authors.select(_segment_text(segment_column).alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r.s for r in rows)


def segment_lift(cohorts: DataFrame, authors: DataFrame, trend: str, segment_column: str = BASELINE) -> DataFrame:
    """One trend: (Segment, trend_pct, overall_pct, Lift, position) in percent, ranked by lift.

    The trend's rows are used as given, without de-duplication. Every
    population segment gets a row, also when the trend has none.
    """
    rows = cohorts.where(F.col("trend_name") == trend)
    in_trend = score_cohorts(rows, authors, [segment_column]).select(
        "segment", F.col("share").alias("trend_share"), F.col("lift").alias("trend_lift")
    )
    population = segment_distribution(authors, segment_column)
    order = Window.orderBy(F.desc("Lift"), F.asc("Segment"))
    return (
        population.join(in_trend, on="segment", how="left")
        .select(
            F.col("segment").alias("Segment"),
            (F.coalesce("trend_share", F.lit(0.0)) * 100.0).alias("trend_pct"),
            (F.col("share") * 100.0).alias("overall_pct"),
            F.coalesce("trend_lift", F.lit(0.0)).alias("Lift"),
        )
        .withColumn("position", F.row_number().over(order))
    )


def segment_adoption_rate(cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """Per trend and segment: members among the segment's distinct authors / segment size."""
    members, seg_authors, sizes = _memberships(cohorts, authors, segment_column)
    adopters = members.join(seg_authors, on="AUTHORID").groupBy("trend_name", "segment").agg(
        F.count(F.lit(1)).alias("adopters")
    )
    grid = _trend_segment_grid(members, sizes)
    out = grid.join(adopters, on=["trend_name", "segment"], how="left").withColumn(
        "adopters", F.coalesce("adopters", F.lit(0)).cast("bigint")
    )
    return out.select(
        "trend_name", "segment", "adopters", "segment_size", share("adopters", "segment_size").alias("adoption_rate")
    )


def trend_segment_jaccard(cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """Per trend and segment: |T ∩ S|, |T ∪ S| and their ratio over distinct authors."""
    members, seg_authors, sizes = _memberships(cohorts, authors, segment_column)
    inter = members.join(seg_authors, on="AUTHORID").groupBy("trend_name", "segment").agg(
        F.count(F.lit(1)).alias("intersection")
    )
    trend_sizes = members.groupBy("trend_name").agg(F.count(F.lit(1)).alias("trend_size"))
    grid = _trend_segment_grid(members, sizes).join(trend_sizes, on="trend_name")
    out = grid.join(inter, on=["trend_name", "segment"], how="left").withColumn(
        "intersection", F.coalesce("intersection", F.lit(0)).cast("bigint")
    )
    union = (F.col("trend_size") + F.col("segment_size") - F.col("intersection")).cast("bigint")
    return out.select(
        "trend_name",
        "segment",
        "intersection",
        union.alias("union_size"),
        share("intersection", union).alias("jaccard"),
    )


def _memberships(cohorts: DataFrame, authors: DataFrame, segment_column: str):
    members = cohorts.select("trend_name", "AUTHORID").distinct()
    seg_authors = (
        authors.select("AUTHORID", _segment_text(segment_column).alias("segment"))
        .where(F.col("segment").isNotNull())
        .distinct()
    )
    sizes = seg_authors.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("segment_size"))
    return members, seg_authors, sizes


def _trend_segment_grid(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every trend with every population segment (a few segments per trend)."""
    seg_list = sizes.agg(F.collect_list(F.struct("segment", "segment_size")).alias("s")).scalar()
    return (
        members.select("trend_name")
        .distinct()
        .select("trend_name", F.explode(seg_list).alias("p"))
        .select("trend_name", "p.segment", "p.segment_size")
    )


def _chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-squared distribution, Q(dof/2, statistic/2)."""
    try:
        from scipy.special import gammaincc

        return pd.Series(gammaincc(dof.astype(float) / 2.0, statistic.astype(float) / 2.0))
    except ImportError:
        return pd.Series([_gamma_q(d / 2.0, x / 2.0) for x, d in zip(statistic, dof)])


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function (series / continued fraction)."""
    if x is None or a is None or math.isnan(x):
        return float("nan")
    if a <= 0:
        return 0.0
    if x <= 0:
        return 1.0
    lg = math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - lg))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return h * math.exp(-x + a * math.log(x) - lg)


def chi_squared_trend_test(cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """Goodness-of-fit of each trend's segment mix against the population's.

    statistic = sum (O - E)^2 / E with E = n x overall share; dof = segments - 1;
    p_value from the chi-squared upper tail. Trends without a segmented member
    give no row.
    """
    from pyspark.sql.functions import pandas_udf

    long = score_cohorts(cohorts, authors, [segment_column])
    terms = long.withColumn("_e", F.col("seg_total") * F.col("overall_share"))
    per_trend = terms.groupBy("trend_name", F.col("seg_total").alias("n")).agg(
        F.sum((F.col("seg_count") - F.col("_e")) * (F.col("seg_count") - F.col("_e")) / F.col("_e")).alias("statistic"),
        (F.count(F.lit(1)) - 1).cast("int").alias("dof"),
    )

    @pandas_udf("double")
    def chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
        return _chi2_sf(statistic, dof)

    return per_trend.where(F.col("n") > 0).select(
        "trend_name", F.col("n").cast("bigint").alias("n"), "statistic", "dof", chi2_sf("statistic", "dof").alias("p_value")
    )


def trend_monthly_reach(cohorts: DataFrame, posts: DataFrame) -> DataFrame:
    """Per trend and month: distinct members who published a post image that month, and their
    share of the trend's distinct members.

    Post images are first reduced to distinct (author, month) pairs with
    map-side combine, so a very large account adds one row per month before
    the join with the cohorts.
    """
    from trendlift.functions.columns import month_bucket

    active = (
        posts.where(F.col("POST_PUBLICATION_DATE").isNotNull())
        .select("AUTHORID", month_bucket("POST_PUBLICATION_DATE").alias("month_year"))
        .distinct()
    )
    members = cohorts.select("trend_name", "AUTHORID").distinct()
    sizes = members.groupBy("trend_name").agg(F.count(F.lit(1)).alias("members"))
    reach = members.join(active, on="AUTHORID").groupBy("trend_name", "month_year").agg(
        F.count(F.lit(1)).alias("active_members")
    )
    return reach.join(sizes, on="trend_name").select(
        "trend_name",
        "month_year",
        "active_members",
        F.col("members").cast("bigint").alias("members"),
        (F.col("active_members") / F.col("members")).alias("reach"),
    )
