"""The pipeline's stages take effect and leave clean documents alone."""

import os

import corpus_pipeline


def test_stages_drop_and_redact_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    base = docs.where("n_chars > 3000").first()
    # Rows made up for the test: no text, a copy, a leak, and a credential.
    added = [(10**9, None, "en", "src0", 0), (10**9 + 1, base.text + " end", "en", "src0", 0), (10**9 + 2, f"Some words before. {item}", "en", "src0", 0), (10**9 + 3, "The key here is token = abcdef123456 and that is all of it.", "en", "src0", 0)]
    docs = docs.unionByName(spark.createDataFrame(added, docs.schema))
    kept = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        before = kept.columns
        kept = function(spark, kept, folder)
        assert kept.columns == before, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not {10**9, 10**9 + 1, 10**9 + 2} & set(texts)
    assert texts[10**9 + 3] == "The key here is [secret] and that is all of it."
    last = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert last.where("not round_trip").count() == 0 and last.count() == len(texts)
