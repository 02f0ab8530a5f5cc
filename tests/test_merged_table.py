"""The table that micro-batches are merged into: right after every batch, also when a batch runs again."""

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from trendlift.session import work_path
from trendlift.streaming.merged import merge_writer, merged_table

SCHEMA = "name string, n bigint"


def total(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


@pytest.fixture
def out(spark):
    return work_path(spark, "merged", uuid.uuid4().hex)


def counts(spark, out):
    rows = merged_table(spark, out, SCHEMA).collect()
    assert len({r.name for r in rows}) == len(rows)
    return {r.name: r.n for r in rows}


def test_each_batch_adds_up_once(spark, out):
    write = merge_writer(out, SCHEMA, ["name"], total, buckets=4)
    assert counts(spark, out) == {}
    batches = [[("a", 1), ("b", 2), (None, 5)], [("a", 10)], [], [("c", 3), ("a", 100), (None, 1)]]
    expected = {}
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # the second run stands for a restart after the first was stopped at its very end
            write(spark.createDataFrame(rows, SCHEMA), batch_id)
        for name, n in rows:
            expected[name] = expected.get(name, 0) + n
        assert counts(spark, out) == expected


def test_a_batch_stopped_while_writing_starts_over(spark, out):
    write = merge_writer(out, SCHEMA, ["name"], total, buckets=4)
    names = [f"n{i}" for i in range(20)]
    for batch_id in (0, 1):
        write(spark.createDataFrame([(name, 1) for name in names], SCHEMA), batch_id)
    # The next batch gets only some of its buckets written before it stops.
    write(spark.createDataFrame([(name, 1) for name in names[:3]], SCHEMA), 2)
    write(spark.createDataFrame([(name, 1) for name in names], SCHEMA), 2)
    assert counts(spark, out) == dict.fromkeys(names, 3)


def test_buckets_without_new_rows_are_not_rewritten(spark, out):
    write = merge_writer(out, SCHEMA, ["name"], total, buckets=8)
    write(spark.createDataFrame([(f"n{i}", 1) for i in range(40)], SCHEMA), 0)
    before = set(glob.glob(f"{out}/table/*/*/*.parquet"))
    write(spark.createDataFrame([("n1", 1)], SCHEMA), 1)
    after = set(glob.glob(f"{out}/table/*/*/*.parquet"))
    assert len(before) == 8 and before < after and len(after) == 9
