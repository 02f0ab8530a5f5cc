"""Queries over a folder of text tables: each is a function of (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.llm import bpe, decontamination, exact_copies, extraction, filter_audit, language, ngram_join, quality, resampling, secrets, warc

LANGUAGES = ["en", "de", "fr", "es"]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source's other documents."""
    docs = _table(spark, base, "documents").withColumnRenamed("lang", "declared")
    return language.identify_languages(docs, "doc_id", "text", LANGUAGES, declared=F.col("declared"), host=F.col("source"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every web page from its text, its markup's lang attribute, its address suffix and its host."""
    host = F.regexp_extract("url", r"//([^/:?#]+)", 1)
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z]+)", 1)
    pages = _table(spark, base, "pages").select("page_id", "url", "html", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"))
    suffix = F.substring_index("host", ".", -1)
    return language.identify_languages(pages, "page_id", "html", LANGUAGES, declared=F.col("declared"), host=F.col("host"), suffix=suffix, markup=True)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Families of documents that share 90% of their distinct three-word runs."""
    return ngram_join.near_duplicates(_table(spark, base, "documents"), "doc_id", "text", width=3, percent=90)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document, encoded by byte-level BPE and decoded again."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.with_ids_digest(bpe.encode(docs, "text", keep_text=False)))
    return tokens.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those found by form alone."""
    found = secrets.find_secrets(_table(spark, base, "documents").select("doc_id", "text"), "text", keep_text=False)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    by_form = F.filter("secrets", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(secrets.spelled(by_form), 256).alias("base_sha256"),
        secrets.spelled(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, its place and the similarity."""
    return decontamination.find_leaks(_table(spark, base, "documents"), "doc_id", "text", _table(spark, base, "benchmark"), "item_id", "text")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and whether it is kept by the rules' combined judgement."""
    judged = quality.judge_quality(_table(spark, base, "documents").select("doc_id", "text"), "text")
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "posterior")


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every web page written to a WARC archive and read back: payload size and digest, and which page it repeats."""
    archive = warc.write_archive(_table(spark, base, "pages"), "page_id", "url", "html")
    records = warc.read_archive(spark, archive)
    digest = F.substring_index("digest", ":", -1)
    return records.select(warc.page_key("record_id").alias("page_id"), F.col("length").alias("payload_bytes"), digest.alias("payload_digest"), F.col("kind").alias("record_type"), warc.page_key("refers_to").alias("refers_to"), "intact")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    host = F.regexp_extract("url", r"//([^/:?#]+)", 1)
    found = extraction.main_text(_table(spark, base, "pages").select("page_id", "url", "html"), "html", host)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents have the same text, and which of them stays: the one with the largest id."""
    return exact_copies.find_copies(_table(spark, base, "documents"), "doc_id", "text", keep="largest")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from every source, in every order of applying them."""
    return filter_audit.audit_filters(_table(spark, base, "documents"), "doc_id", "text", "source", _table(spark, base, "labels"))


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, base, "documents"), "doc_id", "text", _table(spark, base, "benchmark"), "text")
