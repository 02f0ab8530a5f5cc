"""A table that every micro-batch is merged into, safe against stops at any moment.

Rows are kept in hash buckets of a key, and each bucket in one of two slots. A
batch reads the buckets it has rows for, merges, and writes the result to the
other slot of each; buckets without new rows are not touched. The slot that a
batch wrote last is the current one. If a run stops while it writes, the slots
with the state before that batch are all still there: the batch runs again from
them and replaces whatever it had written. So merging may also add things up
without ever counting a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlift.sources.storage import write_table

BUCKETS = 16
# Rows of a bucket that one task merges, about.
_ROWS_PER_TASK = 250_000
_PLACE = "bucket int, slot int, batch_id bigint"


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet dataset at ``path``; no rows before it is first written."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _stored(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows of both slots."""
    return read_written(spark, f"{out}/table", f"{schema}, {_PLACE}")


def _current(stored: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The rows of each bucket's latest slot, and which slot that is (one number per bucket)."""
    latest = stored.groupBy("bucket").agg(F.max_by("slot", "batch_id").alias("slot")).collect()
    slots = {row.bucket: row.slot for row in latest}
    places = [F.col("slot").eqNullSafe(slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot]) for slot in (0, 1)]
    return stored.where(places[0] | places[1]), slots


def merged_table(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The table as of the last batch; while a batch is being written, some buckets may already hold it."""
    return _current(_stored(spark, out, schema))[0].drop("bucket", "slot", "batch_id")


def _write(rows: DataFrame, out: str, slots: dict[int, int], batch_id: int) -> None:
    """Write ``rows`` as what their buckets hold from now on, each to the slot that is not current."""
    second = [bucket for bucket, slot in slots.items() if slot == 0]
    placed = rows.withColumns({"slot": F.col("bucket").isin(second).cast("int"), "batch_id": F.lit(batch_id).cast("bigint")})
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket", "slot").parquet(f"{out}/table")


def replace_table(rows: DataFrame, out: str, schema: str, batch_id: int) -> None:
    """Write ``rows`` as the whole table, in a single bucket; the former state stays until the next call."""
    spark = rows.sparkSession
    slots = _current(_stored(spark, out, schema).where(F.col("batch_id") < batch_id))[1]
    names = spark.createDataFrame([], schema).columns
    # All rows go to one folder, so they need not be sorted by it.
    folder = f"{out}/table/bucket=0/slot={int(slots.get(0) == 0)}"
    write_table(rows.select(*names, F.lit(batch_id).cast("bigint").alias("batch_id")), folder)


def merge_writer(
    out: str, schema: str, key: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into the table below ``out``.

    ``merge`` gets the stored rows of the touched buckets together with the new
    ones, in the columns of ``schema``, and returns what the buckets hold from
    then on; rows that it combines must agree in ``key``. A further column
    ``is_new`` tells the new rows. The rows come sorted into tasks by the column
    ``bucket``: grouping by it and the key needs no other shuffle. While rows are
    merged, large buckets are divided further, so that no task holds a whole one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = spark.createDataFrame([], schema).columns
        bucket: Column = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        # Written once, for what the batch comes from must not be worked out again for each use.
        batch.select(*names, bucket.alias("bucket")).write.mode("overwrite").parquet(f"{out}/incoming")
        new = spark.read.parquet(f"{out}/incoming")
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        if not touched:
            return
        before = _stored(spark, out, schema).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        rows, slots = _current(before)
        both = rows.select(*names, "bucket", F.lit(False).alias("is_new")).unionByName(new.select(*names, "bucket", F.lit(True).alias("is_new")))
        parts = buckets * (1 + both.count() // (buckets * _ROWS_PER_TASK))
        both = both.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")).repartition(parts, "bucket")
        _write(merge(both).select(*names, bucket.alias("bucket")), out, slots, batch_id)

    return write
