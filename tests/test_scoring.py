"""Scoring reads what it needs, serves any number of segments, and keeps every trend."""

import os
from types import SimpleNamespace

from trendlift.__main__ import main
from trendlift.operators import lift
from trendlift.plans import jobs
from trendlift.sources import warehouse


def test_follower_scoring_never_reads_posts(spark, odd_dir, tmp_path):
    for name in ("mart_authors", "mart_authors_segmentations", "analyst_cohorts"):
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert jobs.segment_distribution(spark, str(tmp_path)).count() == 3
    assert jobs.trend_scorecard(spark, str(tmp_path)).count() == 10


def test_every_trend_gets_a_row_when_no_author_has_a_segment(spark):
    cohorts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "AUTHORID long, trend_name string")
    authors = spark.createDataFrame([(1, None), (2, None)], "AUTHORID long, BASELINE_SEGMENTATION string")
    card = {r.trend_name: r for r in lift.trend_scorecard(cohorts, authors).collect()}
    assert {name: (r.Total, r.max_lift, r.BASELINE_SEGMENTATION_EDGY) for name, r in card.items()} == {"a": (2, None, 0.0), "b": (1, None, 0.0)}
    assert lift.trend_segment_lift(cohorts, authors).count() == 0


def test_scorecard_of_more_than_a_thousand_segments(spark):
    n = 1_001
    authors = spark.range(n).selectExpr("id AS AUTHORID", "concat('s', id) AS part")
    cohorts = spark.createDataFrame([(5, "t"), (6, "t")], "AUTHORID long, trend_name string")
    long = lift.score_cohorts(cohorts, authors, ["part"])
    assert long.count() == n and long.where("share = 0.5").count() == 2
    assert len(lift.distinct_segments(authors, "part")) == n


def test_snapshot_reads_each_table_once_without_time_zone(spark, tmp_path, monkeypatch):
    """A stand-in for the JDBC reader records what is asked of it; no database is involved."""
    loads = []

    class Reader:
        def __init__(self):
            self.options = {}

        def format(self, name):
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            bounds = "query" in self.options or "MIN(" in str(self.options.get("dbtable", "")).upper()
            if bounds:
                return spark.createDataFrame([(1, 9)], "lo long, hi long")
            loads.append(self.options)
            return spark.createDataFrame([(1, "x"), (None, "y")], "AUTHORID long, v string")

    class Session(SimpleNamespace):
        @property
        def read(self):
            return Reader()

    monkeypatch.setattr(warehouse, "_reader", lambda s, url, properties, original=warehouse._reader: original(Session(), url, properties))
    found = warehouse.snapshot_tables(spark, "jdbc:none", str(tmp_path), tables=["MART_AUTHORS"]).first()
    assert found.row_count == 2 and len(loads) == 1 and loads[0]["preferTimestampNTZ"] == "true"


def test_commands_prepare_detect_and_evaluate_both_folder_layouts(spark, small_dir, tmp_path):
    out = str(tmp_path)
    main(["data_preparation", "--input", small_dir, "--out", f"{out}/prepared"])
    main(["detect_trends", "--prepared", f"{out}/prepared", "--out", f"{out}/trends", "--type", "pattern"])
    sets = [os.path.join(path, "") for path, folders, _ in os.walk(f"{out}/trends") if any(f.startswith("trend_name=") for f in folders)]
    main(["evaluate_trends", "--trends", sets[0], "--prepared", f"{out}/prepared", "--out", f"{out}/card"])
    stored = spark.read.parquet(sets[0])
    os.mkdir(f"{out}/flat")
    for (name,) in stored.select("trend_name").distinct().collect():
        stored.where(stored.trend_name == name).select("AUTHORID").toPandas().to_parquet(f"{out}/flat/{name}.parquet")
    main(["evaluate_trends", "--flat", "--trends", f"{out}/flat", "--prepared", f"{out}/prepared", "--out", f"{out}/card2"])
    one, other = (sorted(map(tuple, spark.read.parquet(f"{out}/{card}").collect())) for card in ("card", "card2"))
    assert one == other and one
