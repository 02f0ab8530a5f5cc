"""Lookalike authors against dense vectors, and follower cut points against the scorecard."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from trendlift.operators import lift, lookalikes
from trendlift.operators.bands import tune_follower_bands
from trendlift.plans.panel import Panel


def facts(spark, rows):
    return spark.createDataFrame(rows, "AUTHORID long, IMAGE_ID long, TYPE string, LABEL_NAME string")


def test_lookalikes_match_dense_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(a, 100 * a + i, "pattern", f"l{rng.integers(0, 4 + a % 5)}") for a in range(40) for i in range(1 + a % 7) for _ in range(3)]
    cohorts = [("t", a) for a in (1, 2, 3, 3, 99)] + [("u", a) for a in range(0, 40, 2)] + [("nobody", 99), (None, 4)]
    labels = sorted({r[3] for r in rows})
    profile = np.zeros((40, len(labels)))
    for a in range(40):
        images = {r[1] for r in rows if r[0] == a}
        for j, name in enumerate(labels):
            profile[a, j] = len({r[1] for r in rows if r[0] == a and r[3] == name}) / len(images)
    centred = profile - profile.mean(axis=0)
    expected = []
    for trend, members in (("t", [1, 2, 3]), ("u", list(range(0, 40, 2)))):
        mean = centred[members].mean(axis=0)
        score = lambda a: float(centred[a] @ mean / np.linalg.norm(centred[a]) / np.linalg.norm(mean))
        best = sorted((-round(score(a), 9), a) for a in range(40) if a not in members)[:10]
        expected += [(trend, rank, a, pytest.approx(-s, abs=1e-8)) for rank, (s, a) in enumerate(best, 1)]
    given = spark.createDataFrame(cohorts, "trend_name string, AUTHORID long")
    found = lookalikes.cohort_lookalike_authors(facts(spark, rows), given, k=10).orderBy("trend_name", "rank").collect()
    assert [tuple(r) for r in found] == expected


def test_lookalikes_without_anything_to_compare(spark):
    cohorts = spark.createDataFrame([("t", 1)], "trend_name string, AUTHORID long")
    # All authors alike: every centred profile is zero.
    same = facts(spark, [(a, a, "shoe", "boot") for a in range(3)])
    assert lookalikes.cohort_lookalike_authors(same, cohorts).count() == 0
    invalid = facts(spark, [(1, 1, None, "boot"), (2, 2, "shoe", ""), (3, 3, "shoe", None)])
    assert lookalikes.cohort_lookalike_authors(invalid, cohorts).count() == 0
    # An author without any label in common with the members is still a candidate.
    apart = facts(spark, [(1, 1, "shoe", "boot"), (2, 2, "shoe", "pump"), (3, 3, "shoe", "boot")])
    found = lookalikes.cohort_lookalike_authors(apart, cohorts).orderBy("rank").collect()
    assert [(r.AUTHORID, round(r.similarity, 9)) for r in found] == [(3, 1.0), (2, -1.0)]


def test_ranking_cuts_long_groups_in_parts(spark):
    rows = spark.range(5000).select(F.lit("g").alias("g"), "id", (F.col("id") % 7).alias("v"))
    found = lookalikes.best_rows(rows, "g", "id", [F.desc("v"), F.asc("id")], 9)
    assert [(r["rank"], r.id) for r in found.orderBy("rank").collect()] == [(i + 1, 6 + 7 * i) for i in range(9)]


def test_default_cuts_agree_with_the_scorecard(spark, odd_dir):
    p = Panel(spark, odd_dir)
    card = [r.max_lift for r in lift.trend_scorecard(p.tables.cohorts, p.banded_authors).collect() if r.max_lift is not None]
    found = tune_follower_bands(p.tables.cohorts, p.merged_authors, [12_000], [40_000]).first()
    assert (found.n_trends, found.trends_above_2) == (len(card), sum(x > 2 for x in card))
    assert found.mean_max_lift == pytest.approx(sum(card) / len(card), abs=1e-12)


def test_cuts_without_trends_and_out_of_order(spark):
    authors = spark.createDataFrame([(1, None), (2, 5.0)], "AUTHORID long, NB_FOLLOWERS double")
    cohorts = spark.createDataFrame([("t", 1), ("u", 9)], "trend_name string, AUTHORID long")
    found = tune_follower_bands(cohorts, authors, [1, 2], [10]).collect()
    assert [tuple(r) for r in found] == [(1, 10, 0, 0, 0, None, 1), (2, 10, 0, 0, 0, None, 2)]
    with pytest.raises(ValueError, match="below"):
        tune_follower_bands(cohorts, authors, [10], [10])
