"""Who takes up a label first: follower segments compared by when half of their authors had started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import is_valid_item
from trendlift.operators.lift import BASELINE
from trendlift.session import checkpointed

_GROUP = ["TYPE", "LABEL_NAME", "segment"]


def _half_dates(starts: DataFrame) -> DataFrame:
    """Per group: its authors, and the earliest ``start`` by which at least half of them had started.

    Starts are counted per day first. A running sum over the days finds the day
    that holds the half date, and only that day is then looked at closely, so no
    task sorts all the authors of a popular label.
    """
    counts = starts.groupBy(*_GROUP, "start").agg(F.count("*").alias("n")).withColumn("day", F.to_date("start")).transform(checkpointed)
    days = counts.groupBy(*_GROUP, "day").agg(F.sum("n").alias("on day"))
    whole = Window.partitionBy(*_GROUP)
    until = F.sum("on day").over(whole.orderBy("day"))
    days = days.select(*_GROUP, "day", (until - F.col("on day")).alias("before"), F.sum("on day").over(whole).alias("adopters"), until.alias("until"))
    days = days.where((F.col("until") * 2 >= F.col("adopters")) & (F.col("before") * 2 < F.col("adopters"))).drop("until")
    # The group of all segments has a null segment, which must match itself.
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}")) for c in [*_GROUP, "day"]]
    close = counts.alias("c").join(days.alias("d"), same).select("c.*", "before", "adopters")
    started = F.col("before") + F.sum("n").over(whole.orderBy("start"))
    return close.withColumn("started", started).where(F.col("started") * 2 >= F.col("adopters")).groupBy(*_GROUP, "adopters").agg(F.min("start").alias("half_adopted_at"))


def segment_trend_lead(labelled: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """Per label and segment: adopters, half_adopted_at and lead_days.

    An author starts with a label at their earliest dated row with it.
    ``lead_days`` is how long before the half date of all segmented authors the
    segment reached its own; negative when it came later. An author in two
    segments counts in both, and once overall.
    """
    starts = labelled.where(is_valid_item() & F.col("POST_PUBLICATION_DATE").isNotNull()).groupBy("TYPE", "LABEL_NAME", "AUTHORID").agg(F.min("POST_PUBLICATION_DATE").alias("start"))
    members = authors.select("AUTHORID", F.col(segment_column).alias("segment")).where(F.col("segment").isNotNull())
    everyone = members.withColumn("segment", F.lit(None).cast("string"))
    half = _half_dates(starts.join(members.unionByName(everyone).distinct(), "AUTHORID")).transform(checkpointed)
    overall = half.where(F.col("segment").isNull()).select("TYPE", "LABEL_NAME", F.col("half_adopted_at").alias("overall"))
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp_ltz"))
    lead = (micros("overall") - micros("half_adopted_at")) / F.lit(86_400_000_000.0)
    return half.where(F.col("segment").isNotNull()).join(overall, ["TYPE", "LABEL_NAME"]).select(*_GROUP, "adopters", "half_adopted_at", lead.alias("lead_days"))
