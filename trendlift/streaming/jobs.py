"""Tables kept current with Structured Streaming.

Post images and labels land as Parquet files in two folders. Each job reads
them as file streams (``files_per_batch`` bounds a micro-batch), stores every
micro-batch and merges what has arrived into its written table, see
``arrivals.py``. The checkpoint folder records which input files were consumed,
so a restart goes on where the last run stopped.

Late rows must never be dropped, so a label can meet any post image that came
before it, and the other way round. Both are looked up among the stored
micro-batches; Spark keeps no state between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.functions.columns import month_bucket
from trendlift.operators.features import flag_collab_posts, labelled_posts
from trendlift.streaming.arrivals import merge_arrivals
from trendlift.streaming.merged import merge_writer, merged_table, replace_table

POSTS_SCHEMA = (
    "IMAGE_ID bigint, POST_ID bigint, AUTHORID bigint, POST_PUBLICATION_DATE timestamp_ntz, "
    "POST_CAPTION string, NB_LIKES bigint, COMMENT_COUNT bigint, LOADED_AT timestamp_ntz"
)
LABELS_SCHEMA = "IMAGE_ID bigint, TYPE string, LABEL_NAME string"
AUTHOR_STATS_SCHEMA = (
    "AUTHORID bigint, total_posts bigint, sum_likes bigint, max_likes bigint, "
    "sum_comments bigint, max_comments bigint, total_collabs bigint"
)
MONTHLY_SCHEMA = "TYPE string, month_year string, LABEL_NAME string, n bigint"
LABELLED_SCHEMA = f"{POSTS_SCHEMA}, IS_COLLAB int, TYPE string, LABEL_NAME string, HAS_SPORT_ITEM int"
FILES_PER_BATCH = 8


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet file stream; ``path`` may be a glob. Files are taken oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def streaming_author_post_stats(spark: SparkSession, posts_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep per-author post counts, like and comment totals and maxima, and collab counts.

    New rows are summed up per author, and their sums and maxima are merged with
    those in the table.
    """
    posts = flag_collab_posts(read_stream(spark, posts_path, POSTS_SCHEMA, files_per_batch))
    posts = posts.select("AUTHORID", "POST_ID", "NB_LIKES", "COMMENT_COUNT", "IS_COLLAB")
    combine = {"total_posts": F.sum, "sum_likes": F.sum, "max_likes": F.max, "sum_comments": F.sum, "max_comments": F.max, "total_collabs": F.sum}
    add = merge_writer(
        out, AUTHOR_STATS_SCHEMA, ["AUTHORID"], lambda rows: rows.groupBy("bucket", "AUTHORID").agg(*[f(c).alias(c) for c, f in combine.items()])
    )

    def merge(arrived: DataFrame, first: int) -> None:
        stats = arrived.where(F.col("batch_id") >= first).groupBy("AUTHORID").agg(
            F.count("POST_ID").alias("total_posts"),
            F.sum("NB_LIKES").alias("sum_likes"),
            F.max("NB_LIKES").alias("max_likes"),
            F.sum("COMMENT_COUNT").alias("sum_comments"),
            F.max("COMMENT_COUNT").alias("max_comments"),
            F.sum("IS_COLLAB").cast("bigint").alias("total_collabs"),
        )
        add(stats, first)

    merge_arrivals(posts, out, merge)
    return merged_table(spark, out, AUTHOR_STATS_SCHEMA)


def _both_streams(spark: SparkSession, posts_path: str, labels_path: str, files_per_batch: int, post_cols: list[str]) -> DataFrame:
    """Post images and labels as one stream; each row has the columns of its own kind, the others are null."""
    posts = read_stream(spark, posts_path, POSTS_SCHEMA, files_per_batch).select(*post_cols, F.lit(False).alias("is_label"))
    labels = read_stream(spark, labels_path, LABELS_SCHEMA, files_per_batch).where(F.col("IMAGE_ID").isNotNull())
    return posts.unionByName(labels.withColumn("is_label", F.lit(True)), allowMissingColumns=True)


def streaming_monthly_label_counts(
    spark: SparkSession, posts_path: str, labels_path: str, out: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep label row counts per (TYPE, month_year, LABEL_NAME) over both streams.

    A label row of an image is counted once, when the later of the two has arrived.
    """
    rows = _both_streams(spark, posts_path, labels_path, files_per_batch, ["IMAGE_ID", "POST_PUBLICATION_DATE"])
    key = ["TYPE", "month_year", "LABEL_NAME"]
    # The table has a row per month and label, so few buckets do.
    add = merge_writer(out, MONTHLY_SCHEMA, key, lambda rows: rows.groupBy("bucket", *key).agg(F.sum("n").alias("n")), buckets=4)

    def merge(arrived: DataFrame, first: int) -> None:
        dated = arrived.where(~F.col("is_label") & F.col("POST_PUBLICATION_DATE").isNotNull())
        posts = dated.select("IMAGE_ID", month_bucket("POST_PUBLICATION_DATE").alias("month_year"), (F.col("batch_id") >= first).alias("new_post"))
        named = arrived.where(F.col("is_label") & F.col("TYPE").isNotNull() & F.col("LABEL_NAME").isNotNull())
        labels = named.select("IMAGE_ID", "TYPE", "LABEL_NAME", (F.col("batch_id") >= first).alias("new_label"))
        met = posts.join(labels, on="IMAGE_ID").where(F.col("new_post") | F.col("new_label"))
        add(met.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), first)

    merge_arrivals(rows, out, merge)
    return merged_table(spark, out, MONTHLY_SCHEMA)


def streaming_labelled_posts(
    spark: SparkSession,
    posts_path: str,
    labels_path: str,
    out: str,
    sport_labels: list[str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the labelled-posts table as images and labels arrive.

    A late label can change the sport flag on all rows of its image. Each merge
    therefore takes the flags over all labels so far and writes the table's next
    version from the stored posts and labels: these are several times smaller
    than the table, which repeats a post's caption for every label.
    """
    posts_cols = [c.split()[0] for c in POSTS_SCHEMA.split(", ")]
    rows = _both_streams(spark, posts_path, labels_path, files_per_batch, posts_cols)

    def merge(arrived: DataFrame, first: int) -> None:
        posts = flag_collab_posts(arrived.where(~F.col("is_label")).select(*posts_cols))
        labels = arrived.where("is_label").select("IMAGE_ID", "TYPE", "LABEL_NAME")
        replace_table(labelled_posts(posts, labels, sport_labels), out, LABELLED_SCHEMA, first)

    merge_arrivals(rows, out, merge)
    return merged_table(spark, out, LABELLED_SCHEMA)


def upsert_post_snapshot(spark: SparkSession, batches_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge batches of post-image rows into a snapshot with one row per ``IMAGE_ID``.

    An unseen image is inserted, a known one replaced by the batch's row; of
    several new rows, the one loaded last wins.
    """
    columns = [c.split()[0] for c in POSTS_SCHEMA.split(", ")]

    def latest(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*columns), F.struct("is_new", "LOADED_AT"))
        return rows.groupBy("bucket", "IMAGE_ID").agg(row.alias("row")).select("row.*")

    add = merge_writer(out, POSTS_SCHEMA, ["IMAGE_ID"], latest)
    posts = read_stream(spark, batches_path, POSTS_SCHEMA, files_per_batch)
    merge_arrivals(posts, out, lambda arrived, first: add(arrived.where(F.col("batch_id") >= first), first))
    return merged_table(spark, out, POSTS_SCHEMA)
