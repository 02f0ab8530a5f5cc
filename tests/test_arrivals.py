"""Micro-batches are stored as they arrive and merged together, none of them lost or taken twice."""

import uuid

import pytest
from pyspark.sql import functions as F

from trendlift.session import work_path
from trendlift.streaming.arrivals import merge_arrivals

SCHEMA = "n bigint"


@pytest.fixture
def folder(spark):
    return work_path(spark, "arrivals", uuid.uuid4().hex)


def land(spark, folder, numbers):
    for n in numbers:
        spark.createDataFrame([(n,)], SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{n:03d}")


def run(spark, folder, merges, stop_at=None):
    """Merge the input, one file a micro-batch; ``merges`` gets the new numbers of each merge."""

    def merge(arrived, first):
        new = sorted(row.n for row in arrived.where(F.col("batch_id") >= first).collect())
        if stop_at in new:
            raise RuntimeError("stopped")
        merges.append(new)

    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")
    merge_arrivals(stream, f"{folder}/out", merge)


def test_merges_are_as_few_as_the_table_doubles(spark, folder):
    land(spark, folder, range(12))
    merges = []
    run(spark, folder, merges)
    assert sorted(n for new in merges for n in new) == list(range(12))
    assert [len(new) for new in merges] == [1, 1, 2, 4, 4]


def test_a_stopped_merge_is_made_up_for(spark, folder):
    land(spark, folder, range(3))
    merges = []
    with pytest.raises(Exception, match="stopped"):
        run(spark, folder, merges, stop_at=2)
    land(spark, folder, range(3, 5))
    run(spark, folder, merges)
    run(spark, folder, merges)
    assert sorted(n for new in merges for n in new) == list(range(5))
