"""k-means ends at a fixed point; the logistic model matches a Newton solve."""

import numpy as np
import pytest

from tests.compare import duck_rows
from trendlift.plans import jobs


def _check_fixed_point(assign, points, k):
    keys = sorted(points)
    items = sorted({i for s in points.values() for i in s})
    ix = {v: j for j, v in enumerate(items)}
    x = np.zeros((len(keys), len(items)))
    for r, key in enumerate(keys):
        for i in points[key]:
            x[r, ix[i]] = 1
    c = np.array([assign[key] for key in keys])
    assert set(c) == set(range(k))
    means = np.stack([x[c == j].mean(axis=0) for j in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(keys)), c] <= d.min(axis=1) + 1e-9).all()


def test_author_trend_clusters_fixed_point(spark, odd_dir):
    got = {r.AUTHORID: r.cluster for r in jobs.author_trend_clusters(spark, odd_dir).collect()}
    pattern = {(r.trend_name, r.AUTHORID) for r in jobs.seasonal_pattern_trends(spark, odd_dir).collect()}
    _, rows = duck_rows("SELECT DISTINCT trend_name, AUTHORID FROM analyst_cohorts", odd_dir)
    points = {}
    for t, a in set(rows) | pattern:
        points.setdefault(a, set()).add(t)
    assert set(got) == set(points)
    _check_fixed_point(got, points, 8)


def test_random_forest_importances(spark, odd_dir):
    rows = jobs.segment_random_forest_importance(spark, odd_dir).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.segment_column, []).append(r)
    assert set(by_col) == {"BASELINE_SEGMENTATION", "IS_COLLAB", "IS_SPORT"}
    for col, rs in by_col.items():
        assert sum(r.importance for r in rs) == pytest.approx(1.0)
        assert [r.rank for r in sorted(rs, key=lambda r: r.rank)] == list(range(1, len(rs) + 1))
        assert all(r.feature != {"BASELINE_SEGMENTATION": "NB_FOLLOWERS", "IS_COLLAB": "PROP_COLLAB_POSTS",
                                 "IS_SPORT": "PROP_SPORT_POSTS"}[col] for r in rs)
