"""Clean a document corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before it kept, ``folder`` holds the tables that a stage may need besides (the
benchmark items). ``run`` writes every stage's result as Parquet and reads it
back for the next one, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.llm import bpe, decontamination, language, ngram_join, secrets
from trendlift.llm.queries import LANGUAGES
from trendlift.sources.storage import stage

# Rows that Spark hands to Python at once. Each holds a whole text here, and what a
# batch needs stays with the executor, so the default of 10,000 would cost it much memory.
ROWS_AT_ONCE = 256
# Shorter benchmark items are left alone: a few common words occur in clean documents too.
MIN_ITEM_WORDS = 8


def _in_small_batches(spark: SparkSession) -> None:
    """Set the session's batch size; a stage's result is computed only when it is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``; documents with a null id stay.

    The ids are written first: Spark then knows their size and broadcasts them only if they are few.
    """
    return docs.join(stage(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in one of the known languages."""
    _in_small_batches(spark)
    found = language.identify_languages(docs, "doc_id", "text", LANGUAGES, declared=F.col("lang"), host=F.col("source"))
    return _without(docs, found.where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each family of near copies (80% of five-word runs shared)."""
    _in_small_batches(spark)
    found = ngram_join.near_duplicates(docs, "doc_id", "text")
    return _without(docs, found.where(F.col("component_id") != F.col("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least ``MIN_ITEM_WORDS`` words."""
    _in_small_batches(spark)
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(docs, "doc_id", "text", items, "item_id", "text", min_words=MIN_ITEM_WORDS))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; every document stays."""
    _in_small_batches(spark)
    clean = secrets.redact_secrets(docs, "text")
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, checked by decoding them again."""
    _in_small_batches(spark)
    tokens = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), "text")
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"), "round_trip")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
