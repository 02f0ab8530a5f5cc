"""Exact copies, the audit of filter orders and target resampling against plain versions, odd rows included."""

import hashlib
import math
import re
import zlib
from itertools import permutations

import numpy as np
import pytest

from trendlift.llm import exact_copies, filter_audit, queries, resampling

# Made-up texts: repeats, blanks, symbols, capitals, long and repetitive ones.
PLAIN = " ".join(f"word{i}" for i in range(220))
TEXTS = [None, "", " \n\t", "a", "a", "a ", "A", "é ü 𝄞", "", PLAIN, PLAIN, PLAIN + " $5", PLAIN.upper(), "same " * 300, "same " * 300, "SAME " * 10 + "#", PLAIN + "\x85x", "a"]


def documents(spark, texts, partitions=5):
    """Documents with shuffled ids, sources with a null among them, and columns named like results."""
    rows = [((i * 7) % len(texts) * 3000, text, [None, "s1", "s2"][i % 3], "mine", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id string, run int").repartition(partitions)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_match_grouping_by_text(spark, keep):
    docs = documents(spark, TEXTS, partitions=20)  # three rounds of merging
    by_text = {}
    for row in docs.collect():
        by_text.setdefault(row.text or "", []).append(row.doc_id)
    expected = set()
    for text, ids in by_text.items():
        stays = min(ids) if keep == "smallest" else max(ids)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {(i, stays, len(ids), i == stays, digest) for i in ids}
    found = exact_copies.find_copies(docs, "doc_id", "text", keep).collect()
    assert len(found) == len(TEXTS)
    assert {tuple(r) for r in found} == expected


def test_copies_with_null_and_repeated_keys(spark):
    rows = [(None, "x"), (4, "x"), (None, "y"), (None, "y"), (6, "z"), (6, "z")]
    found = exact_copies.find_copies(spark.createDataFrame(rows, "k int, t string"), "k", "t").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 4, 2, False), (4, 4, 2, True), (6, 6, 2, True), (6, 6, 2, True)
    ]


def fails(text, doc_id, smallest):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id > smallest[text],
    }


def test_filter_audit_matches_applying_every_order(spark):
    docs = documents(spark, TEXTS)
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    labels = {i: (k % 2, (k % 3 == 0) * 1) for k, (i, _, _) in enumerate(rows) if k % 4}
    smallest = {}
    for i, text, _ in rows:
        smallest[text] = min(i, smallest.get(text, i))
    expected = set()
    for part in {p for _, _, p in rows}:
        failing = {i: fails(text, i, smallest) for i, text, p in rows if p == part}
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(failing)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if failing[i][name]}
                left -= gone
                total[name] += len(gone)
                steps.append((
                    "".join(order), step, name, len(left), len(gone), sum(f[name] for f in failing.values()) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for f in failing.values()),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone),
                ))
        expected |= {(part, order, step, *counts, total[name]) for order, step, name, *counts in steps}
    given = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, "doc_id", "text", "source", given).collect()
    assert len(found) == 3 * 600
    assert {tuple(r) for r in found} == expected


def test_sorted_lists_merge_like_sets():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 40, rng.integers(0, 30))) for _ in range(2))
        assert filter_audit._union(a, b).tolist() == np.union1d(a, b).tolist()
        assert filter_audit._inside(a, b).tolist() == np.isin(a, b).tolist()


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def test_resampling_matches_plain_scores_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PIVOTS", 3)  # several rounds of the search
    texts = TEXTS + [" ".join(f"w{(i * j) % 37}-X{j % 5}" for j in range(i)) for i in range(60)]
    docs = documents(spark, texts)
    target = spark.createDataFrame([("w1 x1 w2 word7",), (None,), ("w1 x1",)], "t string")
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    corpus, wanted = np.zeros(10000, int), np.zeros(10000, int)
    for counts, source in ((corpus, texts), (wanted, ["w1 x1 w2 word7", "w1 x1"])):
        for text in source:
            for f in features(text)[0]:
                counts[bucket(f)] += 1
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.sum() + 10000) / ((corpus[b] + 1) * (wanted.sum() + 10000))))
    expected, pool = {}, []
    for row in docs.collect():
        found, n = features(row.text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[row.doc_id] = [len(found), weight, score, None]
        pool += [(-score, row.doc_id)] if n >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(pool)[: 25 * len(pool) // 100], 1):
        expected[doc_id][3] = rank
    found = resampling.resample(docs, "doc_id", "text", target, "t").collect()
    assert len(found) == len(texts)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert max(r["rank"] or 0 for r in found) == 25 * len(pool) // 100 > 10


def test_resampling_of_null_and_repeated_keys(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, None), (1, None), *[(2, text)] * 8]
    found = resampling.resample(spark.createDataFrame(rows, "k long, t string"), "k", "t", spark.createDataFrame([], "t string"), "t").collect()
    assert len(found) == 11
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 9))
    assert all(r.score is None for r in found if r.doc_id is None)


def test_selection_finds_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PIVOTS", 2)
    keys = [(i % 4, i) for i in range(9)] + [(2, 2)] * 3
    table = spark.createDataFrame(keys, "a long, b long")
    assert [tuple(resampling.nth_key(table, n)) for n in (1, 6, 7, 8, 12)] == [sorted(keys)[n - 1] for n in (1, 6, 7, 8, 12)]
    assert resampling.nth_key(table, 13) is None
    assert resampling.nth_key(table, 0) is None


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, quality int, toxic int")
    assert exact_copies.find_copies(docs, "doc_id", "text").count() == 0
    assert filter_audit.audit_filters(docs, "doc_id", "text", "source", docs).count() == 0
    assert resampling.resample(docs, "doc_id", "text", docs, "text").count() == 0


def test_queries_return_whole_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    n = docs.count()
    copies = queries.document_copies(spark, small_dir)
    assert copies.count() == n
    assert copies.where("kept").count() == docs.na.fill("", ["text"]).select("text").distinct().count()
    assert queries.filter_interactions(spark, small_dir).count() == 600 * docs.select("source").distinct().count()
    sample = queries.benchmark_like_sample(spark, small_dir)
    assert sample.count() == n
    assert sample.columns == ["doc_id", "n_features", "weight", "score", "rank"]
