"""Caption embeddings: every captioned author gets a vector and a cluster, every word counts,
and panel similarities are the cosine of centred vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlift.operators import captions
from trendlift.plans import jobs
from trendlift.plans.panel import Panel


def test_clusters_cover_captioned_authors(spark, odd_dir):
    posts = Panel(spark, odd_dir).tables.posts
    got = jobs.caption_embedding_clusters(spark, odd_dir).collect()
    worded = captions.post_captions(posts).where(F.lower("POST_CAPTION").rlike(r"[\p{L}\p{N}#@_]"))
    authors = {r.AUTHORID for r in worded.select("AUTHORID").distinct().collect()}
    assert authors and {r.AUTHORID for r in got} == authors
    assert {r.cluster for r in got} == set(range(8))


def test_a_word_used_once_moves_its_author(spark):
    ready = spark.createDataFrame([("dress", [1.0] + [0.0] * 15)], "word string, vector array<double>")
    rows = [(1, 1, "Dress!"), (2, 2, "dress zyxwv"), (3, 3, " ")]
    posts = spark.createDataFrame(rows, "POST_ID long, AUTHORID long, POST_CAPTION string")
    got = {r.AUTHORID: r.vec for r in captions.author_caption_vectors(posts, ready).collect()}
    assert set(got) == {1, 2} and got[1] == [1.0] + [0.0] * 15 and got[2] != got[1]


def test_panel_similarity_is_centred_cosine(spark, odd_dir):
    tables = Panel(spark, odd_dir).tables
    ready = tables.table("word_vectors")
    got = captions.caption_similarity_panel(tables.posts, ready, {"luxury": "luxury"}, threshold=-1.0).collect()
    vectors = {r.AUTHORID: np.array(r.vec) for r in captions.author_caption_vectors(tables.posts, ready).collect()}
    centre = np.mean(list(vectors.values()), axis=0)
    phrase = np.array(ready.where("word = 'luxury'").first().vector) - centre
    assert len(got) == len(vectors) > 0
    for r in got:
        x = vectors[r.AUTHORID] - centre
        assert r.similarity == pytest.approx(x @ phrase / (np.linalg.norm(x) * np.linalg.norm(phrase)), abs=1e-6)


def test_default_panels_find_authors(spark, odd_dir):
    got = jobs.caption_similarity_panel(spark, odd_dir).collect()
    assert {r.panel for r in got} == set(captions.DEFAULT_PANELS)
    assert all(r.similarity >= captions.PANEL_THRESHOLD for r in got)
