"""Trend detection: turn labels into trends, each a set of authors.

The facts (labelled posts) are reduced once, by an aggregation with map-side
combine, to a table of (type, label, month, author) row counts, which is
checkpointed (written to the shared checkpoint folder, lineage cut) so the
facts are read once. Monthly counts and cohorts both derive from it.
Zero-filling, scaling and the seasonal test run on the aggregated grid,
never on the facts, so a label holding a large share of all rows costs no
more than any other. Chosen labels join the (label, author) pairs to collect
their authors; every shuffle key there includes the author or a hash of it, so neither a
popular label nor a very large account forms a single hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import month_bucket
from trendlift.session import checkpointed

# Default seasonal comparison: summer 2023 against winter 2023-24.
SUMMER_MONTHS = ("2023-06", "2023-07", "2023-08")
WINTER_MONTHS = ("2023-11", "2023-12", "2024-01")
SUMMER_TAG = "23S"
WINTER_TAG = "23W"
THRESHOLD = 0.3
# Differences are rounded before the threshold test so that a value of exactly
# 0.3 does not fall either way with summation order.
DIFF_DECIMALS = 12
# Tasks that the authors of one label are spread over when trends are named.
AUTHOR_SPLITS = 32


def _typed_rows(labelled: DataFrame, label_type: str | None) -> DataFrame:
    rows = labelled
    if label_type is not None:
        rows = rows.where(F.col("TYPE") == label_type)
    return rows.where(F.col("TYPE").isNotNull())


def label_month_authors(labelled: DataFrame, label_type: str | None = "pattern") -> DataFrame:
    """Rows per (TYPE, LABEL_NAME, month_year, AUTHORID); month_year is null for undated rows.

    This one aggregation (combined map-side) is all that trend detection
    needs from the facts: summing over authors gives the monthly counts,
    the distinct (label, author) pairs give the cohorts.
    """
    rows = _typed_rows(labelled, label_type).where(F.col("LABEL_NAME").isNotNull())
    return rows.groupBy(
        "TYPE", "LABEL_NAME", month_bucket("POST_PUBLICATION_DATE").alias("month_year"), "AUTHORID"
    ).agg(F.count(F.lit(1)).alias("n"))


def monthly_label_counts(labelled: DataFrame, label_type: str | None = "pattern") -> DataFrame:
    """Label rows per (TYPE, month_year, LABEL_NAME), zero-filled over observed months and labels.

    Rows need a non-null label and date; the empty string is a label. The grid
    of each type is its observed months times its observed labels; a month with
    no row of the type is absent. ``label_type=None`` runs every type at once.
    """
    rows = _typed_rows(labelled, label_type).where(
        F.col("LABEL_NAME").isNotNull() & F.col("POST_PUBLICATION_DATE").isNotNull()
    )
    counts = rows.groupBy(
        "TYPE", month_bucket("POST_PUBLICATION_DATE").alias("month_year"), "LABEL_NAME"
    ).agg(F.count(F.lit(1)).alias("n"))
    return _zero_filled(counts)


def _zero_filled(counts: DataFrame) -> DataFrame:
    months = counts.groupBy("TYPE").agg(F.collect_set("month_year").alias("months"))
    labels = counts.select("TYPE", "LABEL_NAME").distinct()
    grid = labels.join(months, on="TYPE").select(
        "TYPE", F.explode("months").alias("month_year"), "LABEL_NAME"
    )
    return grid.join(counts, on=["TYPE", "month_year", "LABEL_NAME"], how="left").select(
        "TYPE", "month_year", "LABEL_NAME", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def minmax_scaled_counts(grid: DataFrame) -> DataFrame:
    """Scale each label's monthly counts to [0, 1] over its whole history; constant -> 0."""
    per_label = Window.partitionBy("TYPE", "LABEL_NAME")
    lo = F.min("n").over(per_label)
    hi = F.max("n").over(per_label)
    scaled = F.coalesce(F.try_divide((F.col("n") - lo).cast("double"), (hi - lo).cast("double")), F.lit(0.0))
    return grid.withColumn("scaled", scaled)


def _tag(diff_col, threshold: float, up_tag, down_tag):
    rounded = F.round(diff_col, DIFF_DECIMALS)
    return F.when(rounded > threshold, up_tag).when(rounded < -threshold, down_tag)


def seasonal_label_differences(
    scaled: DataFrame,
    summer: Sequence[str] = SUMMER_MONTHS,
    winter: Sequence[str] = WINTER_MONTHS,
    threshold: float = THRESHOLD,
    summer_tag: str = SUMMER_TAG,
    winter_tag: str = WINTER_TAG,
) -> DataFrame:
    """Per (TYPE, LABEL_NAME): mean scaled count over present winter months minus summer months.

    ``diff`` is null when either period has no month in the grid. ``tag`` is
    the winter tag above ``threshold``, the summer tag below ``-threshold``,
    else null. ``position`` ranks diff ascending within the type, ties by
    label, null last.
    """
    in_p1 = F.col("month_year").isin(list(summer))
    in_p2 = F.col("month_year").isin(list(winter))
    per_label = scaled.groupBy("TYPE", "LABEL_NAME").agg(
        F.count(F.when(in_p1, 1)).cast("int").alias("p1_months"),
        F.count(F.when(in_p2, 1)).cast("int").alias("p2_months"),
        F.avg(F.when(in_p1, F.col("scaled"))).alias("_m1"),
        F.avg(F.when(in_p2, F.col("scaled"))).alias("_m2"),
    )
    diff = F.col("_m2") - F.col("_m1")
    order = Window.partitionBy("TYPE").orderBy(F.asc_nulls_last("diff"), "LABEL_NAME")
    return (
        per_label.withColumn("diff", diff)
        .withColumn("tag", _tag(F.col("diff"), threshold, F.lit(winter_tag), F.lit(summer_tag)))
        .withColumn("position", F.row_number().over(order))
        .select("TYPE", "LABEL_NAME", "p1_months", "p2_months", "diff", "tag", "position")
    )


def seasonal_trends(
    labelled: DataFrame,
    label_type: str | None = "pattern",
    summer: Sequence[str] = SUMMER_MONTHS,
    winter: Sequence[str] = WINTER_MONTHS,
    threshold: float = THRESHOLD,
    summer_tag: str = SUMMER_TAG,
    winter_tag: str = WINTER_TAG,
) -> DataFrame:
    """Seasonal trend cohorts: (TYPE, trend_name, LABEL_NAME, AUTHORID).

    The season picks the label; the members are every author who ever posted
    it with that type. ``trend_name`` is tag + '_' + label.
    """
    base = label_month_authors(labelled, label_type).transform(checkpointed)
    grid = _grid_from(base)
    diffs = seasonal_label_differences(
        minmax_scaled_counts(grid), summer, winter, threshold, summer_tag, winter_tag
    )
    chosen = diffs.where(F.col("tag").isNotNull()).select(
        "TYPE", "LABEL_NAME", F.concat("tag", F.lit("_"), "LABEL_NAME").alias("trend_name")
    )
    return _members_of(base, chosen).select(
        "TYPE", "trend_name", "LABEL_NAME", "AUTHORID"
    )


def _members_of(base: DataFrame, chosen: DataFrame) -> DataFrame:
    """The distinct authors of each chosen (TYPE, LABEL_NAME).

    The few chosen rows are repeated once per split, so that the authors of a
    popular label meet them in many tasks.
    """
    split = F.pmod(F.xxhash64("AUTHORID"), F.lit(AUTHOR_SPLITS)).cast("int")
    members = base.select("TYPE", "LABEL_NAME", "AUTHORID").distinct().withColumn("split", split)
    repeated = chosen.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(AUTHOR_SPLITS - 1))))
    return members.join(repeated, on=["TYPE", "LABEL_NAME", "split"]).drop("split")


def _grid_from(base: DataFrame) -> DataFrame:
    counts = (
        base.where(F.col("month_year").isNotNull())
        .groupBy("TYPE", "month_year", "LABEL_NAME")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    return _zero_filled(counts)


def panel_adjusted_seasonal_trends(
    labelled: DataFrame, authors: DataFrame, label_type: str = "pattern", target: dict[str, float] | None = None
) -> DataFrame:
    """(LABEL_NAME, diff, tag, adjusted_diff, adjusted_tag): seasonal differences with and without the panel's bias.

    The adjusted ones go by authors instead of rows, so very active accounts
    weigh no more than others: per month and follower segment, the share of
    active authors who posted the label, averaged over the segments by their
    ``target`` share (default: the population's). Segments without an active
    author in a month are left out of its average; a month without any has 0.
    """
    month = month_bucket("POST_PUBLICATION_DATE").alias("month_year")
    named = F.when(F.col("TYPE") == label_type, F.col("LABEL_NAME"))
    # The null entry of an author's labels stands for being active at all.
    active = labelled.where(F.col("POST_PUBLICATION_DATE").isNotNull()).groupBy("AUTHORID", month).agg(F.collect_set(named).alias("labels"))
    segments = authors.select("AUTHORID", F.col("BASELINE_SEGMENTATION").alias("segment")).where(F.col("segment").isNotNull())
    posted = active.join(segments.distinct(), "AUTHORID").select("month_year", "segment", F.explode(F.array_append("labels", F.lit(None).cast("string"))).alias("LABEL_NAME"))
    counts = posted.groupBy("month_year", "segment", "LABEL_NAME").agg(F.count(F.lit(1)).alias("authors")).transform(checkpointed)
    if target is None:
        weights = segments.groupBy("segment").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    else:
        weights = labelled.sparkSession.createDataFrame(list(target.items()), "segment string, weight double")

    everyone = counts.where(F.col("LABEL_NAME").isNull()).join(weights, "segment").select("month_year", "segment", "weight", F.col("authors").alias("everyone"))
    months = everyone.groupBy("month_year").agg(F.sum("weight").alias("all_weights"))
    rates = counts.where(F.col("LABEL_NAME").isNotNull()).join(everyone, ["month_year", "segment"]).groupBy("month_year", "LABEL_NAME").agg(
        F.sum(F.col("weight") * F.col("authors") / F.col("everyone")).alias("rate")
    )
    adjusted = rates.join(months, "month_year").select("month_year", "LABEL_NAME", F.round(F.try_divide("rate", "all_weights"), DIFF_DECIMALS).alias("adjusted"))
    grid = monthly_label_counts(labelled, label_type).transform(checkpointed)
    level = grid.drop("n").join(adjusted, ["month_year", "LABEL_NAME"], "left").withColumn("n", F.coalesce("adjusted", F.lit(0.0)))
    found = [seasonal_label_differences(minmax_scaled_counts(counts)).select("LABEL_NAME", "diff", "tag") for counts in (grid, level)]
    return found[0].join(found[1].withColumnsRenamed({"diff": "adjusted_diff", "tag": "adjusted_tag"}), "LABEL_NAME")


def seasonal_trends_every_year(
    labelled: DataFrame, label_type: str = "pattern", threshold: float = THRESHOLD
) -> DataFrame:
    """Seasonal trends for every year Y: June-August of Y against November Y to January Y+1.

    Scaling covers the whole history. A year needs at least one grid month in
    each period. ``trend_name`` is yy + 'W_' + label or yy + 'S_' + label.
    """
    base = label_month_authors(labelled, label_type).transform(checkpointed)
    scaled = minmax_scaled_counts(_grid_from(base))
    year = F.substring("month_year", 1, 4).cast("int")
    month = F.substring("month_year", 6, 2).cast("int")
    season = (
        scaled.withColumn(
            "season_year", F.when(month == 1, year - 1).when(month.isin(6, 7, 8, 11, 12), year)
        )
        .withColumn("period", F.when(month.isin(6, 7, 8), 1).when(month.isin(11, 12, 1), 2))
        .where(F.col("period").isNotNull())
    )
    per_year = season.groupBy("TYPE", "LABEL_NAME", "season_year").agg(
        F.count(F.when(F.col("period") == 1, 1)).alias("p1_months"),
        F.count(F.when(F.col("period") == 2, 1)).alias("p2_months"),
        F.avg(F.when(F.col("period") == 1, F.col("scaled"))).alias("_m1"),
        F.avg(F.when(F.col("period") == 2, F.col("scaled"))).alias("_m2"),
    )
    yy = F.lpad((F.col("season_year") % 100).cast("string"), 2, "0")
    tagged = (
        per_year.where((F.col("p1_months") > 0) & (F.col("p2_months") > 0))
        .withColumn("diff", F.col("_m2") - F.col("_m1"))
        .withColumn("tag", _tag(F.col("diff"), threshold, F.concat(yy, F.lit("W")), F.concat(yy, F.lit("S"))))
        .where(F.col("tag").isNotNull())
        .select(
            "TYPE",
            "LABEL_NAME",
            F.col("season_year").cast("int").alias("season_year"),
            F.concat("tag", F.lit("_"), "LABEL_NAME").alias("trend_name"),
            "diff",
        )
    )
    return _members_of(base, tagged).select(
        "season_year", "trend_name", "LABEL_NAME", "diff", "AUTHORID"
    )


def distinct_labels(clothing_labelled: DataFrame, label_type: str = "shoe_brand") -> DataFrame:
    """Distinct non-null, non-empty labels of one type (a label of spaces counts)."""
    return (
        clothing_labelled.where(
            (F.col("TYPE") == label_type) & F.col("LABEL_NAME").isNotNull() & (F.col("LABEL_NAME") != "")
        )
        .select("TYPE", "LABEL_NAME")
        .distinct()
    )


def label_type_trends(clothing_labelled: DataFrame, label_type: str | None = "shoe_brand") -> DataFrame:
    """One cohort per valid label: (TYPE, trend_name, LABEL_NAME, AUTHORID), all dates.

    With one type the trend is named by its label; with ``label_type=None``
    every type runs at once and the name is TYPE + '/' + label.
    """
    rows = _typed_rows(clothing_labelled, label_type).where(
        F.col("LABEL_NAME").isNotNull() & (F.col("LABEL_NAME") != "")
    )
    name = F.col("LABEL_NAME") if label_type is not None else F.concat("TYPE", F.lit("/"), "LABEL_NAME")
    return rows.select("TYPE", name.alias("trend_name"), "LABEL_NAME", "AUTHORID").distinct()


def cohort_members_for_labels(
    spark: SparkSession, labelled: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Distinct authors who ever posted each given (TYPE, LABEL_NAME); trend_name TYPE_label.

    The parameter list is small and its size is known, so it is broadcast.
    """
    wanted = spark.createDataFrame(list(pairs), "TYPE string, LABEL_NAME string")
    return (
        labelled.select("TYPE", "LABEL_NAME", "AUTHORID")
        .join(F.broadcast(wanted), on=["TYPE", "LABEL_NAME"])
        .distinct()
        .select(
            F.concat("TYPE", F.lit("_"), "LABEL_NAME").alias("trend_name"), "TYPE", "LABEL_NAME", "AUTHORID"
        )
    )
