"""Significance of labels by exact fractions, forecasts by a fit per label."""

from fractions import Fraction
from math import comb

import numpy as np
import pytest

from trendlift.operators.forecast import label_popularity_forecast
from trendlift.operators.significance import segment_label_significance, upper_tail


def exact_tail(hits, drawn, marked, total):
    return Fraction(sum(comb(marked, k) * comb(total - marked, drawn - k) for k in range(hits, min(drawn, marked) + 1)), comb(total, drawn))


def test_upper_tail_matches_exact_fractions():
    for total in (1, 7, 30):
        for marked in range(0, total + 1, 3):
            for drawn in range(1, total + 1, 2):
                for hits in range(drawn + 2):
                    assert upper_tail(hits, drawn, marked, total) == pytest.approx(float(exact_tail(hits, drawn, marked, total)), rel=1e-9, abs=1e-13)
    assert upper_tail(420, 800, 1000, 3000) == pytest.approx(float(exact_tail(420, 800, 1000, 3000)), rel=1e-8)
    assert upper_tail(900, 900, 1000, 3000) == 0.0  # below 1e-200


def test_significance_of_small_tables(spark):
    authors = [(a, ["X", "Y", None][a % 3]) for a in range(30)] + [(0, "Y"), (0, "Y"), (3, "X")]
    posts = [(a, "shoe", label) for label, who in (("boot", range(0, 30, 3)), ("pump", range(5)), ("null only", [2, 5]), ("", range(9))) for a in who for _ in range(2)]
    found = segment_label_significance(spark.createDataFrame(posts, "AUTHORID long, TYPE string, LABEL_NAME string"), spark.createDataFrame(authors, "AUTHORID long, BASELINE_SEGMENTATION string")).collect()
    members = {s: {a for a, segment in authors if segment == s} for s in "XY"}
    everyone = members["X"] | members["Y"]
    expected = {}
    for label in ("boot", "pump"):
        who = {a for a, _, name in posts if name == label} & everyone
        for s in "XY":
            hits = len(who & members[s])
            expected[label, s] = (len(who), hits, hits / len(who) / (len(members[s]) / len(everyone)), float(exact_tail(hits, len(who), len(members[s]), len(everyone))))
    ps = [p for *_, p in expected.values()]
    assert len(found) == len(expected)
    for row in found:
        posters, hits, lift, p = expected[row.LABEL_NAME, row.segment]
        q = min(x * len(ps) / sum(y <= x for y in ps) for x in ps if x >= p)
        assert (row.posters, row.n_seg) == (posters, hits)
        assert (row.lift, row.p_value, row.q_value) == pytest.approx((lift, p, q), rel=1e-9)


def test_forecast_matches_a_fit_per_label(spark):
    rng = np.random.default_rng(2)
    past = {"shoe": [f"{2022 + (5 + i) // 12}-{(5 + i) % 12 + 1:02d}" for i in range(20) if i != 4], "bag": ["2023-11"]}
    rows = [(kind, month, label, int(rng.integers(0, 50)) + 1) for kind, months in past.items() for month in months for label in "abc"]
    rows += [("shoe", month, "rare", 0) for month in past["shoe"][:-1]] + [("shoe", past["shoe"][-1], "rare", 9)]
    found = {(r.TYPE, r.LABEL_NAME, r.month_year): (r.forecast, r.year_ago) for r in label_popularity_forecast(spark.createDataFrame(rows, "TYPE string, month_year string, LABEL_NAME string, n long")).collect()}
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    expected = {}
    for kind, months in past.items():
        total = {m: sum(n for k, month, _, n in rows if (k, month) == (kind, m)) for m in months}
        first = number(months[0])

        def terms(m):
            w = 2 * np.pi * (m % 12 + 1) / 12
            return [1, (m - first) / 12] + [f(k * w) for k in range(1, 5) for f in (np.cos, np.sin)]

        for label in {name for k, _, name, _ in rows if k == kind}:
            share = {m: n / total[m] for k, m, name, n in rows if (k, name) == (kind, label)}
            # The penalties as further rows of a plain least-squares problem.
            x = np.vstack([[terms(number(m)) for m in months], np.diag(np.sqrt([0, 10] + [0.1] * 8))])
            fit = np.linalg.lstsq(x, np.concatenate([[share[m] for m in months], np.zeros(10)]), rcond=None)[0]
            for ahead in range(1, 13):
                m = number(months[-1]) + ahead
                name = lambda m: f"{m // 12}-{m % 12 + 1:02d}"
                expected[kind, label, name(m)] = (min(1, max(0, float(np.dot(terms(m), fit)))), share.get(name(m - 12)))
    assert found.keys() == expected.keys()
    for key, (forecast, year_ago) in expected.items():
        assert found[key][0] == pytest.approx(forecast, abs=1e-9) and found[key][1] == pytest.approx(year_ago)
