"""A worked example small enough to check by hand.

All rows here are made up for the test: six authors, ten post images and
their labels, one orphan label, an author only in the segmentation table,
an image without labels, an object-detection row with a null label and a
shoe-brand row with an empty label.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trendlift.operators import features, lift, trends
from trendlift.plans import jobs
from trendlift.plans.panel import Panel

CLOTHING = ["coat", "scarf", "boots"]
SPORT = ["skis", "kayak"]

POSTS = [
    (10, 100, 1, "2023-06-15", "Sponsored look", 10, 1),
    (11, 100, 1, "2023-06-15", "Sponsored look", 10, 1),
    (12, 101, 1, "2023-07-10", None, 40, 4),
    (13, 102, 1, "2023-08-01", "beach", 100, 0),
    (20, 200, 2, "2023-08-20", "my COMMERCIAL PARTNER", 5, 2),
    (30, 300, 3, "2023-11-05", "unsponsored", 7, 3),
    (31, 301, 3, "2023-12-24", "snow", 8, None),
    (40, 400, 4, "2024-01-02", "coat", 50, 5),
    (41, 401, 4, "2024-01-20", "walk", 70, 6),
    (50, 500, 5, "2023-12-01", "hi", 1, 0),
]
LABELS = [
    (10, "pattern", "linen"), (10, "pattern", "plain"),
    (11, "object_detection", "dog"),
    (12, "pattern", "linen"), (12, "pattern", "plain"),
    (20, "pattern", "plain"), (20, "shoe_brand", "nike"),
    (30, "pattern", "fur"), (30, "pattern", "plain"),
    (31, "object_detection", "skis"), (31, "object_detection", "coat"),
    (40, "pattern", "fur"), (40, "pattern", "plain"), (40, "shoe_brand", "nike"),
    (41, "object_detection", None),
    (50, "pattern", "fur"), (50, "pattern", "plain"), (50, "shoe_brand", ""),
    (99, "pattern", "dots"),
]


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("example"))
    spark.createDataFrame(
        [(1, 12000.0), (2, 12001.0), (3, None), (4, 40001.0), (5, None), (6, 100.0)],
        "AUTHORID bigint, NB_FOLLOWERS double",
    ).write.parquet(f"{base}/mart_authors.parquet")
    spark.createDataFrame(
        [(3, "40000"), (4, "5"), (7, "900")], "AUTHORID bigint, NB_FOLLOWERS string"
    ).write.parquet(f"{base}/mart_authors_segmentations.parquet")
    rows = [(i, p, a, datetime.fromisoformat(d), c, lk, cm, datetime(2024, 7, 1)) for i, p, a, d, c, lk, cm in POSTS]
    spark.createDataFrame(
        rows,
        "IMAGE_ID bigint, POST_ID bigint, AUTHORID bigint, POST_PUBLICATION_DATE timestamp_ntz, "
        "POST_CAPTION string, NB_LIKES bigint, COMMENT_COUNT bigint, LOADED_AT timestamp_ntz",
    ).write.parquet(f"{base}/mart_images_of_posts.parquet")
    spark.createDataFrame(LABELS, "IMAGE_ID bigint, TYPE string, LABEL_NAME string").write.parquet(
        f"{base}/mart_images_labels.parquet"
    )
    spark.createDataFrame(
        [("object_detection_clothing", CLOTHING), ("object_detection_sport", SPORT),
         ("object_detection", CLOTHING + SPORT + ["dog"]), ("pattern", ["linen", "plain", "fur", "dots"]),
         ("shoe_brand", ["nike"])],
        "group_name string, labels array<string>",
    ).write.parquet(f"{base}/label_vocabulary.parquet")
    spark.createDataFrame(
        [(3, "23W_fur"), (4, "23W_fur"), (5, "23W_fur"), (1, "23S_linen"), (7, "ghost")],
        "AUTHORID bigint, trend_name string",
    ).write.parquet(f"{base}/analyst_cohorts.parquet")
    return base


def by_author(df):
    return {r["AUTHORID"]: r.asDict() for r in df.collect()}


def test_row_counts(spark, example_dir):
    p = Panel(spark, example_dir)
    assert p.labelled.count() == 18
    assert p.clothing.count() == 15
    assert p.sport.count() == 16
    strict = features.labelled_posts(p.flagged_posts, p.tables.labels, p.sport_labels, strict=True)
    assert strict.where("HAS_SPORT_ITEM = 1").count() == 2


def test_author_table(spark, example_dir):
    t = by_author(Panel(spark, example_dir).author_table)
    assert sorted(t) == [1, 2, 3, 4, 5, 6]
    assert [t[a]["BASELINE_SEGMENTATION"] for a in range(1, 7)] == [
        "MAINSTREAM", "TRENDY", "TRENDY", "EDGY", None, "MAINSTREAM"]
    a1 = t[1]
    assert (a1["total_posts"], a1["mean_likes"], a1["median_likes"], a1["max_likes"]) == (4, 40.0, 25.0, 100)
    assert (a1["mean_comments"], a1["median_comments"], a1["max_comments"], a1["total_collabs"]) == (1.5, 1.0, 4, 2)
    assert a1["PROP_COLLAB_POSTS"] == pytest.approx(2 / 3) and a1["PROP_SPORT_POSTS"] == pytest.approx(2 / 3)
    assert t[3]["mean_comments"] == 3.0 and t[3]["median_comments"] == 3.0
    assert t[3]["PROP_COLLAB_POSTS"] == 0.5 and t[3]["PROP_SPORT_POSTS"] == 1.0
    assert t[4]["PROP_SPORT_POSTS"] == 0.5
    a6 = t[6]
    assert a6["total_posts"] is None and a6["median_likes"] is None
    assert a6["PROP_COLLAB_POSTS"] == 0.0 and a6["PROP_SPORT_POSTS"] == 0.0


def test_segments(spark, example_dir):
    seg = by_author(Panel(spark, example_dir).segmented_authors)
    assert [seg[a]["IS_COLLAB"] for a in range(1, 7)] == [0, 1, 0, 0, 0, 0]
    assert [seg[a]["IS_SPORT"] for a in range(1, 7)] == ["HIGH", "HIGH", "HIGH", "MEDIUM", "HIGH", "NONE"]


def test_strict_sport_share(spark, example_dir):
    rows = by_author(jobs.strict_sport_shares(spark, example_dir))
    assert rows[3]["PROP_SPORT_POSTS_STRICT"] == 0.5
    assert all(r["PROP_SPORT_POSTS_STRICT"] <= r["PROP_SPORT_POSTS"] for r in rows.values())


def test_seasonal_differences_and_cohorts(spark, example_dir):
    diffs = {r.LABEL_NAME: r for r in jobs.seasonal_label_differences(spark, example_dir).collect()}
    assert diffs["fur"].diff == pytest.approx(1.0) and diffs["fur"].tag == "23W"
    assert diffs["linen"].diff == pytest.approx(-2 / 3) and diffs["linen"].tag == "23S"
    assert diffs["plain"].diff == 0.0 and diffs["plain"].tag is None
    assert "dots" not in diffs
    cohorts = {(r.trend_name, r.AUTHORID) for r in jobs.seasonal_pattern_trends(spark, example_dir).collect()}
    assert cohorts == {("23W_fur", 3), ("23W_fur", 4), ("23W_fur", 5), ("23S_linen", 1)}


def test_scorecard(spark, example_dir):
    card = {r.trend_name: r for r in jobs.pattern_trend_scorecard(spark, example_dir).collect()}
    fur, linen = card["23W_fur"], card["23S_linen"]
    assert (fur.BASELINE_SEGMENTATION_EDGY, fur.BASELINE_SEGMENTATION_EDGY_lift) == (0.5, pytest.approx(2.5))
    assert (fur.BASELINE_SEGMENTATION_TRENDY, fur.BASELINE_SEGMENTATION_TRENDY_lift) == (0.5, pytest.approx(1.25))
    assert fur.BASELINE_SEGMENTATION_MAINSTREAM == 0.0 and fur.Total == 3
    assert linen.BASELINE_SEGMENTATION_MAINSTREAM == 1.0 and linen.max_lift == pytest.approx(2.5)
    # Tied best lift: the name breaks the tie.
    assert (linen.rank, fur.rank) == (1, 2)


def test_population_shares(spark, example_dir):
    dist = {r.segment: (r.n, r.share) for r in jobs.segment_distribution(spark, example_dir).collect()}
    assert dist == {"MAINSTREAM": (2, 0.4), "TRENDY": (2, 0.4), "EDGY": (1, 0.2)}


def test_member_without_author_row_counts_in_total_only(spark, example_dir):
    long = {(r.trend_name, r.segment): r for r in jobs.trend_segment_lift(spark, example_dir).collect()}
    ghost = [long[("ghost", s)] for s in ("EDGY", "MAINSTREAM", "TRENDY")]
    assert all(r.Total == 1 and r.share == 0.0 and r.lift == 0.0 for r in ghost)
    card = {r.trend_name: r for r in jobs.trend_scorecard(spark, example_dir).collect()}
    assert card["ghost"].max_lift is None and card["ghost"].rank == 3


def test_shoe_brand_cohorts(spark, example_dir):
    rows = {(r.trend_name, r.AUTHORID) for r in jobs.label_type_trends(spark, example_dir).collect()}
    assert rows == {("nike", 2), ("nike", 4)}


def test_segment_lift_percentages(spark, example_dir):
    rows = {r.Segment: r for r in jobs.segment_lift(spark, example_dir, "23W_fur").collect()}
    assert rows["EDGY"].trend_pct == pytest.approx(50.0) and rows["EDGY"].overall_pct == pytest.approx(20.0)
    assert rows["EDGY"].position == 1 and rows["MAINSTREAM"].Lift == 0.0


def test_monthly_grid_is_observed_months(spark, example_dir):
    grid = trends.monthly_label_counts(Panel(spark, example_dir).labelled, "pattern")
    months = sorted({r.month_year for r in grid.collect()})
    assert months == ["2023-06", "2023-07", "2023-08", "2023-11", "2023-12", "2024-01"]
    assert grid.count() == 6 * 3
    scaled = trends.minmax_scaled_counts(grid).agg(F.min("scaled"), F.max("scaled")).first()
    assert (scaled[0], scaled[1]) == (0.0, 1.0)


def test_lift_invariants(spark, example_dir):
    p = Panel(spark, example_dir)
    long = lift.trend_segment_lift(p.tables.cohorts, p.author_table).collect()
    for trend in {r.trend_name for r in long}:
        rows = [r for r in long if r.trend_name == trend]
        total_share = sum(r.share for r in rows)
        assert total_share == pytest.approx(1.0) or total_share == 0.0
        if total_share:
            assert sum(r.overall_share * r.lift for r in rows) == pytest.approx(1.0)
