import pytest
from pyspark.sql import functions as F

from tabml.plans import tumours


def test_curve_counts_every_cutoff(spark):
    rows = [(i / 40, 4 if i % 3 else 2) for i in range(41)] + [(0.07, 4), (0.07, 2), (0.5, 4)]
    got = {r.cutoff: r for r in tumours.recall_curve(spark.createDataFrame(rows, "probability double, tumour_class int")).collect()}
    assert sorted(got) == list(range(1, 100))
    malignant = sum(c == 4 for _, c in rows)
    for cutoff, r in got.items():
        flagged = [c for p, c in rows if p > cutoff / 100]
        assert (r.missed, r.false_alarms) == (malignant - flagged.count(4), flagged.count(2))
        assert r.recall == pytest.approx(flagged.count(4) / malignant) and r.precision == pytest.approx(flagged.count(4) / len(flagged))


def test_samples_are_scored_by_models_that_have_not_seen_them(spark, sf001):
    rows = tumours.tumour_clean(spark, sf001)
    scored = tumours.cross_fitted(rows).collect()
    assert len(scored) == rows.count()
    model = tumours.fit_diagnosis(rows.where(F.col("sample_code") % 5 != 2))
    want = sorted(r.probability for r in tumours.score(model, rows.where(F.col("sample_code") % 5 == 2)).collect())
    assert sorted(r.probability for r in scored if r.sample_code % 5 == 2) == pytest.approx(want, abs=1e-6)
    curve = sorted(tumours.diagnosis_recall_curve(spark, sf001).collect())
    assert [r.missed for r in curve] == sorted(r.missed for r in curve)
    assert [r.false_alarms for r in curve] == sorted((r.false_alarms for r in curve), reverse=True)
    assert curve[49].recall > 0.85
