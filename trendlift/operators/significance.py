"""Which labels are over-represented in a follower segment beyond chance.

Lift is large by accident where few authors posted a label. Each label and
segment therefore gets the probability that as many authors, drawn at random,
would include as many of the segment, corrected for the number of tests.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.columns import is_valid_item
from trendlift.operators.lift import BASELINE
from trendlift.session import checkpointed

# Smaller probabilities are given as 0.
_LEAST = 1e-200


def upper_tail(hits: int, drawn: int, marked: int, total: int) -> float:
    """Probability of at least ``hits`` marked ones among ``drawn`` out of ``total``, ``marked`` of them marked, without replacement.

    Sums the terms on the side of ``hits`` where they shrink, each from the one before.
    """
    least, most = max(0, drawn - (total - marked)), min(drawn, marked)
    if hits <= least:
        return 1.0
    if hits > most:
        return 0.0
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    upward = hits > (drawn + 1) * (marked + 1) / (total + 2)
    at = hits if upward else hits - 1
    term = math.exp(choose(marked, at) + choose(total - marked, drawn - at) - choose(total, drawn))
    found = 0.0
    while term > found * 1e-17:
        found += term
        if upward:
            term *= (marked - at) * (drawn - at) / ((at + 1) * (total - marked - drawn + at + 1))
            at += 1
        else:
            term *= at * (total - marked - drawn + at) / ((marked - at + 1) * (drawn - at + 1))
            at -= 1
    found = min(found, 1.0) if upward else max(0.0, 1.0 - found)
    return found if found >= _LEAST else 0.0


def segment_label_significance(labelled: DataFrame, authors: DataFrame, segment_column: str = BASELINE) -> DataFrame:
    """(TYPE, LABEL_NAME, segment, posters, n_seg, lift, p_value, q_value) for every valid label and segment.

    posters: authors with a segment who posted the label; n_seg: those of the
    segment, possibly 0. p_value is the chance of n_seg or more, q_value its
    adjustment after Benjamini and Hochberg over all rows. Repeated rows change
    nothing. The result has one row per label and segment, and so has the table
    that the adjustment sorts in one task.
    """
    members = authors.select("AUTHORID", F.col(segment_column).cast("string").alias("segment")).where(F.col("segment").isNotNull()).distinct()
    members = members.transform(checkpointed)
    everyone = members.select("AUTHORID").distinct().agg(F.count(F.lit(1))).scalar()
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    segments = sizes.agg(F.collect_list(F.struct("segment", "size"))).scalar()

    posters = labelled.where(is_valid_item()).select("TYPE", "LABEL_NAME", "AUTHORID").distinct()
    # Each author counts once for every segment of theirs and once for all (null).
    groups = members.groupBy("AUTHORID").agg(F.array_append(F.collect_list("segment"), F.lit(None).cast("string")).alias("groups"))
    counted = posters.join(groups, "AUTHORID").select("TYPE", "LABEL_NAME", F.explode("groups").alias("segment"))
    counts = counted.groupBy("TYPE", "LABEL_NAME", "segment").agg(F.count(F.lit(1)).alias("n"))
    by_label = counts.groupBy("TYPE", "LABEL_NAME").agg(
        F.max(F.when(F.col("segment").isNull(), F.col("n"))).alias("posters"),
        F.map_from_entries(F.collect_list(F.when(F.col("segment").isNotNull(), F.struct("segment", "n")))).alias("by_segment"),
    )
    rows = by_label.select("*", F.explode(segments).alias("s")).select(
        "TYPE", "LABEL_NAME", "s.segment", "posters", F.coalesce(F.try_element_at("by_segment", F.col("s.segment")), F.lit(0)).cast("bigint").alias("n_seg"), "s.size"
    ).withColumn("everyone", everyone)

    @F.pandas_udf("double")
    def p_value(hits: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([upper_tail(*map(int, row)) for row in zip(hits, drawn, marked, total, strict=True)], dtype=float)

    tested = rows.withColumn("p_value", p_value("n_seg", "posters", "size", "everyone")).transform(checkpointed)
    order = Window.orderBy("p_value")
    below = tested.groupBy("p_value").agg(F.count(F.lit(1)).alias("c")).withColumn("below", F.sum("c").over(order)).withColumn("tests", F.sum("c").over(Window.partitionBy()))
    adjusted = F.min(F.col("p_value") * F.col("tests") / F.col("below")).over(order.rowsBetween(0, Window.unboundedFollowing))
    adjusted = below.select("p_value", adjusted.alias("q_value"))
    share, overall = F.col("n_seg") / F.col("posters"), F.col("size") / F.col("everyone")
    return tested.join(adjusted, "p_value").select("TYPE", "LABEL_NAME", "segment", "posters", "n_seg", (share / overall).alias("lift"), "p_value", "q_value")
