import numpy as np
import pytest
from tabml.plans import baskets


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    out = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) - {own})
        out.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(out)


def _check_laws(x, rows):
    for r in rows:
        centres = np.array(r.centres)
        squares = ((x[:, None] - centres[None]) ** 2).sum(2)
        labels = squares.argmin(1)
        assert [list(c) for c in centres] == sorted(list(c) for c in centres)
        for c in range(r.k):
            np.testing.assert_allclose(x[labels == c].mean(0), centres[c], atol=1e-9)
        assert r.sizes == sorted(np.bincount(labels, minlength=r.k).tolist(), reverse=True) and min(r.sizes) > 0
        assert r.inertia == pytest.approx(squares.min(1).sum(), abs=1e-9)
    inertia = [r.inertia for r in rows]
    assert inertia == sorted(inertia, reverse=True)


def _table(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>").repartition(5)


def test_shoppers_follow_the_laws(spark, sf001):
    x = np.array([r.scores for r in baskets.user_aisle_embedding(spark, sf001).collect()])
    rows = baskets.customer_segment_count(spark, sf001).collect()
    assert len(rows) == 10 and sum(r.chosen for r in rows) == 1
    _check_laws(x, rows)
