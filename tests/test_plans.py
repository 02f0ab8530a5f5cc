"""Plan shape: filters reach the scan, no Python in the hot path, no cartesian products."""

import pytest

from trendlift.plans import jobs

CORE = [
    "labelled_posts",
    "prepare_dataset",
    "seasonal_pattern_trends",
    "trend_scorecard",
    "pattern_trend_scorecard",
    "compare_segmentations",
    "monthly_label_counts",
    "author_engagement_stats",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_label_counts", "seasonal_label_differences", "trend_scorecard",
                                  "author_engagement_stats", "segment_distribution", "compare_segmentations"])
def test_no_python_or_cartesian_in_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_type_filter_reaches_label_scan(spark, small_dir):
    from trendlift.operators import trends
    from trendlift.plans.panel import Panel

    df = trends.monthly_label_counts(Panel(spark, small_dir).labelled, "pattern")
    pushed = [line for line in plan_text(df).splitlines() if "PushedFilters" in line]
    assert any("EqualTo(TYPE,pattern)" in line.split("PushedFilters")[1] for line in pushed)


def test_caption_pruned_from_trend_plans(spark, small_dir):
    from trendlift.operators import trends
    from trendlift.plans.panel import Panel

    df = trends.monthly_label_counts(Panel(spark, small_dir).labelled, "pattern")
    scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert scans and all("POST_CAPTION" not in line for line in scans)


def test_scoring_jobs_do_not_grow_with_trends(spark, small_dir):
    from pyspark.sql import functions as F

    from trendlift.operators import lift
    from trendlift.plans.panel import Panel

    p = Panel(spark, small_dir)
    authors = p.author_table
    base = p.tables.cohorts.select("AUTHORID", "trend_name")
    # Made-up extra trends: the same members under twenty new names.
    many = base.unionByName(
        base.select("AUTHORID", "trend_name", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("copy")).select(
            "AUTHORID", F.concat("trend_name", F.lit("#"), F.col("copy").cast("string")).alias("trend_name")
        )
    )
    sc = spark.sparkContext
    counts = []
    for i, cohorts in enumerate([base, many]):
        group = f"scoring-jobs-{i}"
        sc.setJobGroup(group, group)
        lift.trend_scorecard(cohorts, authors).write.format("noop").mode("overwrite").save()
        counts.append(len(sc.statusTracker().getJobIdsForGroup(group)))
    sc.setJobGroup("", "")
    assert counts[1] <= counts[0] + 2
