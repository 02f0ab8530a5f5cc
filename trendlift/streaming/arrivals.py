"""Micro-batches on their way into a written table.

Merging rewrites a table, so merging every micro-batch by itself would write the
whole table again for each. Micro-batches are therefore stored as they arrive, and
merged together as soon as they hold as many rows as all those merged before, and
at the end of each run. However long a stream is, its merges read and write about
twice its rows.

``merged`` below the output folder records up to which micro-batch the table goes.
A merge that was stopped counts for nothing: the next one starts from the same
former state and takes in the same micro-batches, and any that came since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trendlift.streaming.merged import read_written

_MERGED = "batch_id bigint"


def merge_arrivals(stream: DataFrame, out: str, merge: Callable[[DataFrame, int], None]) -> None:
    """Work through all input there is, then stop.

    ``merge`` gets all rows that have arrived so far, with their ``batch_id``, and
    the number of the first micro-batch that the table does not hold yet.
    """
    spark = stream.sparkSession
    schema = StructType([*stream.schema.fields, StructField("batch_id", LongType())])
    arrived = lambda: read_written(spark, f"{out}/arrived", schema)
    last = read_written(spark, f"{out}/merged", _MERGED).agg(F.max("batch_id")).first()[0]
    first = 0 if last is None else last + 1
    sizes = {row.batch_id: row["count"] for row in arrived().groupBy("batch_id").count().collect()}  # one number per micro-batch

    def merge_waiting() -> None:
        nonlocal first
        if any(n for batch, n in sizes.items() if batch >= first):
            merge(arrived(), first)
            spark.createDataFrame([(max(sizes),)], _MERGED).coalesce(1).write.mode("append").parquet(f"{out}/merged")
            first = max(sizes) + 1

    def arrive(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/arrived/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        sizes[batch_id] = spark.read.schema(stream.schema).parquet(path).count()
        waiting = sum(n for b, n in sizes.items() if b >= first)
        if waiting >= sum(sizes.values()) - waiting:
            merge_waiting()

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
    writer.foreachBatch(arrive).trigger(availableNow=True).start().awaitTermination()
    merge_waiting()
