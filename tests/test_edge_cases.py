"""Boundary and null cases of the column rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from trendlift.functions.columns import (
    collab_segment,
    follower_segment,
    is_collab_caption,
    parse_number,
    sport_segment,
)
from trendlift.operators import features, trends


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_caption_flag(spark):
    captions = ["SPONSOR:", "Sponsored", "ſponsored", "unsponsored", "my COMMERCIAL PARTNER", "commercial  partner",
                "commercial-partner", "spons0red", "", "   ", None]
    got = values(spark, [(c,) for c in captions], "c string", is_collab_caption("c"))
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_follower_bands(spark):
    got = values(spark, [(12000.0,), (12000.5,), (40000.0,), (40000.01,), (None,)], "f double", follower_segment("f"))
    assert got == ["MAINSTREAM", "TRENDY", "TRENDY", "EDGY", None]


def test_nan_followers_fall_back_then_stay_missing(spark):
    authors = spark.createDataFrame([(1, float("nan")), (2, float("nan")), (3, 5.0)], "AUTHORID bigint, NB_FOLLOWERS double")
    segs = spark.createDataFrame([(1, "1682.0"), (3, "99999")], "AUTHORID bigint, NB_FOLLOWERS string")
    got = {r.AUTHORID: r.NB_FOLLOWERS for r in features.merge_authors(authors, segs).collect()}
    assert got == {1: 1682.0, 2: None, 3: 5.0}


def test_two_segmentation_records_multiply_rows(spark):
    authors = spark.createDataFrame([(1, None), (1, None)], "AUTHORID bigint, NB_FOLLOWERS double")
    segs = spark.createDataFrame([(1, "10"), (1, "50000")], "AUTHORID bigint, NB_FOLLOWERS string")
    assert features.merge_authors(authors, segs).count() == 4


def test_number_text(spark):
    got = values(spark, [("3260",), (" 8728.7 ",), ("",), ("abc",), ("1e5",), (None,)], "t string", parse_number("t"))
    assert got == [3260.0, 8728.7, None, None, None, None]


def test_sport_and_collab_bounds(spark):
    shares = [0.0, 1e-9, 1.0 / 3.0, 0.34, 2.0 / 3.0, 1.0, None]
    got = values(spark, [(s,) for s in shares], "s double", sport_segment("s"))
    assert got == ["NONE", "LOW", "LOW", "MEDIUM", "HIGH", "HIGH", "MEDIUM"]
    got = values(spark, [(19 / 20,), (0.9499,), (None,)], "s double", collab_segment("s"))
    assert got == [1, 0, 0]


def test_null_type_passes_default_sport_test_and_clothing_filter(spark):
    rows = spark.createDataFrame(
        [(1, None, "x"), (2, "object_detection", None), (3, "object_detection", "Coat"), (4, "object_detection", "coat")],
        "IMAGE_ID bigint, TYPE string, LABEL_NAME string",
    )
    flags = rows.select("IMAGE_ID", features.sport_test(["skis"]).alias("t")).collect()
    assert {r.IMAGE_ID: r.t for r in flags} == {1: True, 2: False, 3: False, 4: False}
    kept = features.clothing_labelled_posts(rows, ["coat"]).select("IMAGE_ID").collect()
    assert sorted(r.IMAGE_ID for r in kept) == [1, 4]


def test_null_image_ids_never_join(spark):
    posts = spark.createDataFrame([(None, 1, 1, "a"), (1, 1, 1, "b")], "IMAGE_ID bigint, POST_ID bigint, AUTHORID bigint, POST_CAPTION string")
    labels = spark.createDataFrame([(None, "pattern", "x"), (1, "pattern", "y")], "IMAGE_ID bigint, TYPE string, LABEL_NAME string")
    out = features.labelled_posts(features.flag_collab_posts(posts), labels, [])
    assert [r.LABEL_NAME for r in out.collect()] == ["y"]


def _grid(spark, counts):
    rows = [(m, "lab", n) for m, n in counts.items()]
    return spark.createDataFrame(rows, "month_year string, LABEL_NAME string, n bigint").withColumn("TYPE", F.lit("pattern"))


def test_threshold_is_strict_after_rounding(spark):
    # Scaled values 0.3 apart in the two periods: exactly on the threshold, no trend.
    counts = {"2023-06": 0, "2023-07": 0, "2023-08": 0, "2023-11": 3, "2023-12": 3, "2024-01": 3, "2023-02": 10}
    scaled = trends.minmax_scaled_counts(_grid(spark, counts))
    row = trends.seasonal_label_differences(scaled).first()
    assert row.diff == pytest.approx(0.3) and row.tag is None


def test_missing_period_months_average_what_is_present(spark):
    counts = {"2023-06": 4, "2023-11": 0, "2024-03": 2}
    row = trends.seasonal_label_differences(trends.minmax_scaled_counts(_grid(spark, counts))).first()
    assert (row.p1_months, row.p2_months, row.diff, row.tag) == (1, 1, -1.0, "23S")
    counts = {"2023-06": 4, "2024-03": 2}
    row = trends.seasonal_label_differences(trends.minmax_scaled_counts(_grid(spark, counts))).first()
    assert row.p2_months == 0 and row.diff is None and row.tag is None and row.position == 1


def test_cohorts_are_all_time(spark):
    from datetime import datetime

    # Made-up label rows: 'fur' is a winter label; author 9 posted it only in March.
    rows = []
    for month, n in [("2023-06", 1), ("2023-07", 1), ("2023-08", 1), ("2023-11", 4), ("2023-12", 4), ("2024-01", 4)]:
        y, m = map(int, month.split("-"))
        rows += [(1, "pattern", "fur", datetime(y, m, 10))] * n
        rows += [(2, "pattern", "plain", datetime(y, m, 10))]
    rows.append((9, "pattern", "fur", datetime(2024, 3, 5)))
    rows.append((7, "pattern", "fur", None))
    facts = spark.createDataFrame(rows, "AUTHORID bigint, TYPE string, LABEL_NAME string, POST_PUBLICATION_DATE timestamp_ntz")
    got = {(r.trend_name, r.AUTHORID) for r in trends.seasonal_trends(facts, "pattern").collect()}
    assert got == {("23W_fur", 1), ("23W_fur", 9), ("23W_fur", 7)}


def test_exact_median_with_one_hot_key(spark):
    import random
    import statistics

    # Made-up values: key 1 holds most rows and many distinct values.
    rnd = random.Random(4)
    rows = [(1, rnd.randint(0, 5000)) for _ in range(20_000)]
    rows += [(k, rnd.choice([None, 3, 3, 8, 10, 40])) for k in range(2, 60) for _ in range(k % 5 + 1)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "k bigint, x bigint").repartition(7)
    got = {r.k: r.median_x for r in features.exact_medians(df, "k", ["x"]).collect()}
    by_key = {}
    for k, x in rows:
        by_key.setdefault(k, []).append(x)
    for k, xs in by_key.items():
        vals = [x for x in xs if x is not None]
        if vals:
            assert got[k] == statistics.median(vals)
        else:
            assert k not in got or got[k] is None


def test_repeated_rows_tell_nulls_from_empty_texts(spark):
    from trendlift.operators.quality import repeated_rows

    rows = [(1, "a", None), (1, "a", None), (1, "a", ""), (1, None, "a"), (None, "a", ""), (None, "a", ""), (2, "a", None)]
    assert repeated_rows(spark.createDataFrame(rows, "id bigint, x string, y string")).first()[0] == 2
