"""Approximate results stay within their stated bounds; pair counts are exact."""

import itertools
from collections import Counter

import numpy as np
import pytest

from tests.compare import duck_rows
from trendlift.plans import jobs


def test_distinct_authors_within_bounds(spark, odd_dir):
    est = {(r.TYPE, r.LABEL_NAME): r.approx_authors for r in jobs.approx_distinct_authors_per_label(spark, odd_dir).collect()}
    _, exact = duck_rows(
        "SELECT l.TYPE, l.LABEL_NAME, count(DISTINCT p.AUTHORID) FROM mart_images_of_posts p "
        "JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL GROUP BY 1, 2",
        odd_dir,
    )
    assert len(est) == len(exact)
    for t, lab, n in exact:
        assert abs(est[(t, lab)] - n) <= (2 if n < 50 else 0.1 * n)


def test_count_min_never_undercounts(spark, odd_dir):
    est = {r.item: r.est for r in jobs.label_count_sketch(spark, odd_dir).collect()}
    _, exact = duck_rows(
        "SELECT l.TYPE || ':' || l.LABEL_NAME, count(*) FROM mart_images_of_posts p JOIN mart_images_labels l "
        "ON p.IMAGE_ID = l.IMAGE_ID WHERE l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL GROUP BY 1",
        odd_dir,
    )
    total = sum(n for _, n in exact)
    assert all(est[k] >= n for k, n in exact)
    assert sum(est[k] <= n + 0.001 * total for k, n in exact) >= 0.99 * len(exact)


def test_approx_median_rank_error(spark, odd_dir):
    rows = jobs.approx_median_engagement(spark, odd_dir).collect()
    _, exact = duck_rows(
        "SELECT AUTHORID, list(NB_LIKES) FILTER (WHERE NB_LIKES IS NOT NULL) FROM mart_images_of_posts GROUP BY 1", odd_dir
    )
    values = {a: v or [] for a, v in exact}
    for r in rows:
        xs = values[r.AUTHORID]
        assert r.n_likes == len(xs)
        if not xs:
            assert r.approx_median_likes is None
            continue
        v = r.approx_median_likes
        assert sum(x < v for x in xs) <= 0.51 * len(xs) and sum(x <= v for x in xs) >= 0.49 * len(xs)


def test_minhash_close_to_exact(spark, odd_dir):
    exact = {(r.trend_a, r.trend_b): r.jaccard for r in jobs.trend_pair_jaccard(spark, odd_dir).collect()}
    approx = {(r.trend_a, r.trend_b): r.approx_jaccard for r in jobs.minhash_trend_similarity(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1
        if approx[k] == 0.0:
            assert v == 0.0
        if approx[k] == 1.0:
            assert v == 1.0


def test_similarity_of_cohorts_larger_than_a_sketch(spark):
    from trendlift.operators.sketches import minhash_trend_similarity

    ranges = {"a": (0, 20_000), "b": (10_000, 30_000), "c": (0, 20_001), "d": (50_000, 70_000), "e": (0, 20_000)}
    rows = None
    for name, (start, end) in ranges.items():
        part = spark.range(start, end).selectExpr("id AS AUTHORID", f"'{name}' AS trend_name")
        rows = part if rows is None else rows.unionByName(part)
    found = {r.trend_a + r.trend_b: r.approx_jaccard for r in minhash_trend_similarity(rows.unionByName(rows)).collect()}
    assert len(found) == 10 and all(0 < x < 1 for x in found.values())
    assert abs(found["ab"] - 1 / 3) < 0.06 and found["ac"] > 0.99 and found["ae"] > 0.99 and found["ad"] < 0.01


def test_pair_jaccard_brute_force(spark, odd_dir):
    _, rows = duck_rows("SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts", odd_dir)
    members = {}
    for t, a in rows:
        members.setdefault(t, set()).add(a)
    got = {(r.trend_a, r.trend_b): (r.intersection, r.union_size) for r in jobs.trend_pair_jaccard(spark, odd_dir).collect()}
    want = {
        (a, b): (len(members[a] & members[b]), len(members[a] | members[b]))
        for a, b in itertools.combinations(sorted(members), 2)
    }
    assert got == want


def _transactions(odd_dir):
    _, rows = duck_rows(
        "SELECT p.IMAGE_ID, list(DISTINCT CASE WHEN l.TYPE IS NOT NULL AND l.LABEL_NAME IS NOT NULL AND l.LABEL_NAME <> '' "
        "THEN l.TYPE || ':' || l.LABEL_NAME END) FROM mart_images_of_posts p JOIN mart_images_labels l ON p.IMAGE_ID = l.IMAGE_ID GROUP BY 1",
        odd_dir,
    )
    return [frozenset(x for x in items if x is not None) for _, items in rows]


def _apriori(tx, min_support):
    n = len(tx)
    freq, level = {}, [frozenset([i]) for i in sorted({i for t in tx for i in t})]
    while level:
        counts = Counter(s for t in tx for s in level if s <= t)
        cur = {s: c for s, c in counts.items() if c / n >= min_support}
        freq.update(cur)
        level = list({a | b for a in cur for b in cur if len(a | b) == len(a) + 1})
    return freq


@pytest.fixture(scope="module")
def brute(odd_dir):
    tx = _transactions(odd_dir)
    return tx, _apriori(tx, 0.01)


def test_frequent_itemsets_brute_force(spark, odd_dir, brute):
    _, freq = brute
    got = {frozenset(r["items"]): r["freq"] for r in jobs.frequent_label_itemsets(spark, odd_dir).collect()}
    assert got == freq


def test_closed_itemsets_brute_force(spark, odd_dir, brute):
    _, freq = brute
    closed = {s for s, v in freq.items() if not any(s < t and freq[t] == v for t in freq)}
    assert {frozenset(r["items"]) for r in jobs.closed_label_itemsets(spark, odd_dir).collect()} == closed


def test_association_rules_brute_force(spark, odd_dir, brute):
    tx, freq = brute
    n = len(tx)
    want = {}
    for s, v in freq.items():
        for y in s if len(s) > 1 else ():
            conf = v / freq[s - {y}]
            if conf >= 0.3:
                want[(s - {y}, y)] = (v / n, conf, conf / (freq[frozenset([y])] / n))
    got = {(frozenset(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in jobs.label_association_rules(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_chi_squared_tail_closed_forms():
    import math

    from trendlift.operators.lift import _gamma_q

    for x in [0.01, 0.3, 1.0, 2.5, 7.0, 30.0]:
        assert _gamma_q(0.5, x) == pytest.approx(math.erfc(math.sqrt(x)), rel=1e-9, abs=1e-300)
        assert _gamma_q(1.0, x) == pytest.approx(math.exp(-x), rel=1e-9, abs=1e-300)
        assert _gamma_q(2.0, x) == pytest.approx(math.exp(-x) * (1 + x), rel=1e-9, abs=1e-300)


def test_itemset_cohorts_brute_force(spark, odd_dir):
    from trendlift.operators.itemsets import image_item_sets, itemset_cohorts
    from trendlift.plans.panel import Panel

    facts = Panel(spark, odd_dir).facts
    sets = [tuple(sorted(r["items"])) for r in jobs.frequent_label_itemsets(spark, odd_dir).collect() if len(r["items"]) > 1]
    images = [(r.AUTHORID, set(r["items"])) for r in image_item_sets(facts).collect()]
    expected = {(" & ".join(s), author) for s in sets for author, items in images if items.issuperset(s)}
    found = itemset_cohorts(facts).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_sets_within_a_prefix_tree():
    from itertools import combinations

    from trendlift.operators.itemsets import prefix_tree, sets_within

    sets = [s for k in (1, 2, 3) for s in combinations("abcdef", k) if len({*s, 'b', 'e'}) % 3]
    tree = prefix_tree(sets)
    for k in range(7):
        for items in combinations("abcdefg", k):
            assert sorted(sets_within(items, tree)) == sorted(" & ".join(s) for s in sets if set(s) <= set(items))


def test_itemsets_of_many_images_with_few_labels_in_common(spark):
    """Every image has a set of its own; counting follows the few frequent sets only and is exact at the threshold."""
    from itertools import combinations

    from trendlift.operators.itemsets import frequent_label_itemsets

    images = {i: {f"own{i}"} | {name for name, every in {"a": 2, "b": 3, "c": 6, "Z": 10}.items() if i % every == 0} for i in range(100)}
    images[100] = {f"l{i:02d}" for i in range(40)}  # holds 2**40 sets
    rows = [(i, i, "t", name) for i, names in images.items() for name in names] + [(i, i, None, None) for i in range(101, 120)]
    labelled = spark.createDataFrame(rows, "IMAGE_ID bigint, AUTHORID bigint, TYPE string, LABEL_NAME string")
    least = 4 / len(range(120))
    expected = {}
    for size in range(1, 5):
        for names in combinations("Zabc", size):
            n = sum(set(names) <= held for held in images.values())
            if n >= 4:
                expected[tuple(f"t:{name}" for name in names)] = (n, n / 120)
    found = frequent_label_itemsets(labelled, least).collect()
    assert {tuple(r["items"]): (r.freq, r.support) for r in found} == expected and len(found) == len(expected)


def test_bitmaps_say_which_images_hold_an_item():
    import pyarrow as pa

    from trendlift.operators.itemsets import _images_per_item, _longer

    lists = [[item for item, every in (("a", 2), ("b", 3), ("other", 5)) if i % every == 0] for i in range(130)]
    bits = _images_per_item(pa.array([["a"], *lists])[1:], ["a", "b", "never"])
    assert np.bitwise_count(bits).sum(axis=1).tolist() == [65, 44, 0]
    assert np.bitwise_count(bits[0] & bits[1]).sum() == 22
    assert _longer([(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (0, 4)]) == [(0, 1, 2), (1, 2, 3)]
