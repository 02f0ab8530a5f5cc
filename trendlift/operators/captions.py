"""Caption embeddings: author vectors from the words of their captions.

Words with a ready-made meaning vector bring it; any other word gets a fixed
pseudo-random vector made from its hash, so every word counts, also one used
once. An author's vector is the mean over the words of their posts' captions.
Words are counted per author before vectors are attached, so a very busy author
costs one row per different word.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.session import checkpointed

# Split captions on anything that is not a letter, digit, '#', '@' or '_' (hashtags and handles stay whole).
TOKEN_PATTERN = r"[^\p{L}\p{N}#@_]+"
DIMENSIONS = 16
SEED = 5

DEFAULT_PANELS = {"luxury": "luxury", "football": "football"}
PANEL_THRESHOLD = 0.5


def post_captions(posts: DataFrame) -> DataFrame:
    """One (POST_ID, AUTHORID, POST_CAPTION) row per post with a non-blank caption."""
    return (
        posts.where(F.col("POST_CAPTION").isNotNull() & (F.trim("POST_CAPTION") != ""))
        .select("POST_ID", "AUTHORID", "POST_CAPTION")
        .dropDuplicates(["POST_ID"])
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), TOKEN_PATTERN), lambda w: w != "")


def _hashed_vector(word: Column) -> Column:
    """``DIMENSIONS`` numbers in [-1, 1) from the word's hash, scaled to a length of about 1."""
    number = lambda i: F.pmod(F.xxhash64(word, i), F.lit(2_000)) / 1_000.0 - 1.0
    return F.transform(F.sequence(F.lit(1), F.lit(DIMENSIONS)), lambda i: number(i) * (3.0 / DIMENSIONS) ** 0.5)


def _mean(vector: str, weight: Column) -> Column:
    return F.array(*[F.sum(F.col(vector)[i] * weight) / F.sum(weight) for i in range(DIMENSIONS)])


def author_caption_vectors(posts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """(AUTHORID, n_posts, vec) for every author with a word in a caption."""
    captions = post_captions(posts).select("AUTHORID", _words(F.col("POST_CAPTION")).alias("words")).where(F.size("words") > 0)
    n_posts = captions.groupBy("AUTHORID").agg(F.count(F.lit(1)).alias("n_posts"))
    counts = captions.select("AUTHORID", F.explode("words").alias("word")).groupBy("AUTHORID", "word").agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(word_vectors.select("word", "vector"), on="word", how="left")
    known = known.withColumn("vector", F.coalesce("vector", _hashed_vector(F.col("word"))))
    return known.groupBy("AUTHORID").agg(_mean("vector", F.col("n")).alias("vec")).join(n_posts, on="AUTHORID").select("AUTHORID", "n_posts", "vec")


def caption_embedding_clusters(posts: DataFrame, word_vectors: DataFrame, k: int = 8, seed: int = SEED) -> DataFrame:
    """(AUTHORID, n_posts, cluster): k-means groups of authors by caption embedding."""
    authors = author_caption_vectors(posts, word_vectors).withColumn("features", array_to_vector("vec")).transform(checkpointed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=100).fit(authors)
    return model.transform(authors).select("AUTHORID", "n_posts", F.col("cluster").cast("int"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def caption_similarity_panel(
    posts: DataFrame,
    word_vectors: DataFrame,
    panels: Mapping[str, str] = DEFAULT_PANELS,
    threshold: float = PANEL_THRESHOLD,
) -> DataFrame:
    """(panel, AUTHORID, similarity): authors whose caption vector is close to a query phrase.

    A phrase's vector is the mean of the ready-made vectors of its words; a
    phrase without such a word gives an empty panel. Author and phrase vectors
    are centred on the mean author vector before the cosine, so words that every
    caption shares do not make everyone similar.
    """
    authors = author_caption_vectors(posts, word_vectors).transform(checkpointed)
    phrases = F.explode(F.array(*[F.struct(F.lit(name).alias("panel"), _words(F.lit(text)).alias("words")) for name, text in panels.items()]))
    wanted = posts.sparkSession.range(1).select(phrases.alias("p")).select("p.panel", F.explode("p.words").alias("word"))
    phrase = wanted.join(word_vectors, on="word").groupBy("panel").agg(_mean("vector", F.lit(1)).alias("phrase"))
    mean = authors.agg(_mean("vec", F.lit(1)).alias("mean")).first()["mean"]
    centred = lambda name: F.zip_with(F.col(name), F.array(*[F.lit(m) for m in mean]), lambda x, m: x - m)
    # A handful of phrases travels inside one row, so every author row is read once.
    rows = phrase.select("panel", centred("phrase").alias("phrase")).agg(F.collect_list(F.struct("panel", "phrase"))).scalar()
    pairs = authors.select("AUTHORID", centred("vec").alias("vec"), F.explode(rows).alias("p"))
    length = F.sqrt(_dot(F.col("vec"), F.col("vec"))) * F.sqrt(_dot(F.col("p.phrase"), F.col("p.phrase")))
    similar = pairs.select("p.panel", "AUTHORID", F.try_divide(_dot(F.col("vec"), F.col("p.phrase")), length).alias("similarity"))
    return similar.where(F.col("similarity") >= threshold)
