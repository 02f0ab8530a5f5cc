"""Round trips through the trend-set store and the table sink."""

from trendlift.sources.storage import read_trend_set, write_table, write_trend_set
from trendlift.sources.tables import SchemaError, conform

import pytest
from pyspark.sql import types as T

# Awkward trend names, made up for the test.
NAMES = ["007", "a b", "x+y", "été_capsule", "gorpcore ", "Quiet Luxury", "quiet luxury", "23S_", "%20", "a/b", "a:b", "", "_x", ".y", "..", "%2F", "%", "%25", "%00", "%252F", "_%5F", "a.b_c"]


def test_trend_names_survive_round_trip(spark, tmp_path):
    rows = [(i, n) for i, n in enumerate(NAMES)] + [(100, "007")]
    path = str(tmp_path / "set")
    write_trend_set(spark.createDataFrame(rows, "AUTHORID bigint, trend_name string"), path)
    back = sorted((r.trend_name, r.AUTHORID) for r in read_trend_set(spark, path).collect())
    assert back == sorted((n, i) for i, n in rows)


def test_rewrite_drops_stale_trends(spark, tmp_path):
    path = str(tmp_path / "set")
    write_trend_set(spark.createDataFrame([(1, "old"), (2, "kept")], "AUTHORID bigint, trend_name string"), path)
    write_trend_set(spark.createDataFrame([(3, "kept")], "AUTHORID bigint, trend_name string"), path)
    assert [(r.trend_name, r.AUTHORID) for r in read_trend_set(spark, path).collect()] == [("kept", 3)]


def test_missing_trend_folder_reads_empty(spark, tmp_path):
    assert read_trend_set(spark, str(tmp_path / "nothing")).count() == 0


def test_table_round_trip_keeps_values(spark, tmp_path):
    # Made-up rows with NaN, empty and blank strings, Unicode and a long text.
    rows = [(1, float("nan"), "", "é 漢字 🙂"), (2, None, "   ", "x" * 5000), (2, None, "   ", "x" * 5000)]
    df = spark.createDataFrame(rows, "k bigint, v double, s string, t string")
    path = str(tmp_path / "t")
    write_table(df, path)
    back = spark.read.parquet(path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_required_columns_are_checked(spark):
    df = spark.createDataFrame([(1, 2)], "AUTHORID int, other int")
    with pytest.raises(SchemaError):
        conform(df, {"AUTHORID": T.LongType(), "NB_FOLLOWERS": T.DoubleType()})
    out = conform(df, {"AUTHORID": T.LongType()})
    assert out.schema["AUTHORID"].dataType == T.LongType() and "other" in out.columns


def test_vocabulary_json(spark, tmp_path):
    import json

    from trendlift.sources.vocabulary import read_vocabulary_json, vocabulary_groups

    path = tmp_path / "vocab.json"
    path.write_text(json.dumps({"shoe": ["boots", "Velvet "], "bag_brand": ["selvane"], "shoe_brand": ["selvane"]}))
    groups = {(r.group_name, r.LABEL_NAME) for r in vocabulary_groups(read_vocabulary_json(spark, str(path))).collect()}
    assert groups == {("shoe", "boots"), ("shoe", "Velvet "), ("bag_brand", "selvane"), ("shoe_brand", "selvane")}


def test_flat_cohort_files_named_after_file(spark, tmp_path):
    from trendlift.sources.storage import read_trend_files

    for i, name in enumerate(["a b", "x+y", "007"]):
        spark.createDataFrame([(i, name)], "AUTHORID bigint, trend_name string").coalesce(1).write.parquet(
            str(tmp_path / "tmp" / str(i))
        )
        part = next((tmp_path / "tmp" / str(i)).glob("part-*.parquet"))
        part.rename(tmp_path / f"{name}.parquet")
    got = sorted((r.trend_name, r.AUTHORID) for r in read_trend_files(spark, str(tmp_path)).collect())
    assert got == [("007", 2), ("a b", 0), ("x+y", 1)]


def test_nanosecond_timestamps_read_as_timestamp_ntz(spark, tmp_path):
    from datetime import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    from trendlift.sources.tables import read_table

    when = datetime(2023, 12, 24, 18, 30, 15, 123456)
    table = pa.table({
        "IMAGE_ID": pa.array([1], pa.int64()), "POST_ID": pa.array([2], pa.int64()),
        "AUTHORID": pa.array([3], pa.int64()),
        "POST_PUBLICATION_DATE": pa.array([when], pa.timestamp("ns")),
        "POST_CAPTION": pa.array(["x"]), "NB_LIKES": pa.array([1], pa.int64()),
        "COMMENT_COUNT": pa.array([0], pa.int64()),
    })
    pq.write_table(table, str(tmp_path / "mart_images_of_posts.parquet"), version="2.6", coerce_timestamps=None)
    previous = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        df = read_table(spark, str(tmp_path), "mart_images_of_posts")
        assert df.schema["POST_PUBLICATION_DATE"].dataType == T.TimestampNTZType()
        assert df.first().POST_PUBLICATION_DATE == when
    finally:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", previous)


def test_trend_files_written_flat_and_replaced(spark, tmp_path):
    from trendlift.sources.storage import read_trend_files, write_trend_files

    folder = str(tmp_path / "set")
    for names in (["gone", "007"], ["007", "a b", "Café+x", "100%", "p=q "]):
        rows = [(name, i, "label") for i, name in enumerate(names)]
        write_trend_files(spark.createDataFrame(rows, "file string, AUTHORID long, trend_name string"), folder, "file")
        assert sorted(p.name for p in (tmp_path / "set").glob("*.parquet")) == sorted(f"{name}.parquet" for name in names)
        assert {(r.trend_name, r.AUTHORID) for r in read_trend_files(spark, folder).collect()} == {(name, i) for name, i, _ in rows}
    rows = [(name, i) for i, name in enumerate(NAMES)]
    write_trend_files(spark.createDataFrame(rows, "file string, AUTHORID long"), folder, "file")
    assert sorted((r.trend_name, r.AUTHORID) for r in read_trend_files(spark, folder).collect()) == sorted(rows)
    (tmp_path / "empty").mkdir()
    assert read_trend_files(spark, str(tmp_path / "empty")).count() == 0
