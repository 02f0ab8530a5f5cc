"""Exact copies of documents by a tree merge of sorted digest runs, in SQL expressions only.

Every input partition becomes a run: its documents' digests, sorted. Runs are
then merged as a tree. In each round the runs whose numbers differ only in
their last ``_FAN_BITS`` bits are exchanged and merged into one, which keeps a
single entry per text: the identifier that stays so far and the number of
copies behind it. After a logarithmic number of rounds one run is left.

A run is spread over slices of the digest range, so the last rounds still
occupy all tasks. A text with any number of copies is one entry per run from
the start, and its documents learn the result run by run, so no task ever
meets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import free_columns, quoted
from trendlift.sources.storage import stage

# Runs merged into one per round, as a power of two.
_FAN_BITS = 3
# Bits of a digest that choose its slice.
_SLICE_BITS = 16


def with_copies(rows: DataFrame, keep: str = "smallest") -> DataFrame:
    """``rows`` (doc_id bigint, digest binary, n_bytes, and others) plus keep_id and group_size.

    Rows are copies when digest and length agree, so a clash of digests between
    texts of different lengths joins nothing. keep_id is the ``keep`` ("smallest"
    or "largest") doc_id among the copies, group_size their number. Null ids
    count as copies but are never chosen unless all ids of a text are null.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = ["digest", "n_bytes"]
    kept = [F.col(quoted(c)) for c in free_columns(rows, ("run", "slice", "keep_id", "group_size"))]
    rows = stage(rows.select(*kept).sortWithinPartitions("digest").withColumn("run", F.spark_partition_id()), "digests")

    # Identifiers travel inside a struct: Spark then merges rows in digest order, one text at a time, instead of hashing a whole slice.
    entry = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))
    cut = F.conv(F.hex(F.substring("digest", 1, _SLICE_BITS // 8)), 16, 10).cast("int")
    first = rows.groupBy("run", cut.alias("slice"), *text).agg(best(entry).alias("entry"), F.count("*").alias("group_size"))
    first = stage(first, "runs")
    merged, last = first, first.agg(F.max("run")).first()[0] or 0
    while last:
        last >>= _FAN_BITS
        exchanged = merged.withColumn("run", F.shiftright("run", _FAN_BITS)).repartition("run", "slice")
        merged = exchanged.groupBy("run", "slice", *text).agg(best("entry").alias("entry"), F.sum("group_size").alias("group_size"))

    # Texts with copies go back to each run that holds them, and from there to the run's documents.
    copied = stage(merged.where(F.col("group_size") > 1).select(*text, F.col("entry.doc_id").alias("keep_id"), "group_size"), "copied")
    by_run = first.select("run", *text).join(copied, text)
    found = rows.join(by_run, ["run", *text], "left")
    alone = F.col("group_size").isNull()
    return found.select(*kept, F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def find_copies(docs: DataFrame, key: str, text: str, keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: doc_id (from ``key``), keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; null counts as empty, and empty
    texts are copies of each other. Of equal texts the document with the
    ``keep`` ("smallest" or "largest") key stays. Rows that repeat the key that
    stays are the same document and stay too. Where all copies of a text have a
    null key, none can be chosen: keep_id is null and all of them stay.
    """
    value = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(quoted(key)).cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(value.cast("binary"), 256)).alias("digest"),
        F.octet_length(value).alias("n_bytes"),
    )
    found = with_copies(rows, keep)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
