from collections import defaultdict

import numpy as np
import pytest

from tabml.plans import baskets, exposure, recommendations
from tabml.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exposure_equals_loans_laid_out_one_by_one(spark, tables, request, tmp_path):
    root = request.getfixturevalue(tables)
    got = defaultdict(dict)
    rows = exposure.credit_exposure(spark, root, str(tmp_path / "aside")).collect()
    for r in rows:
        got[r.uid][int(r.month[:4]) * 12 + int(r.month[5:]) - 1] = r
    assert sum(map(len, got.values())) == len(rows)
    lent, due = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(float))
    loans = read_table(spark, root, "credit_loans").distinct().collect()
    used = [x for x in loans if x.loan_amount is not None and (x.plannum or 0) >= 1 and x.loan_time and len(x.loan_time) == 19]
    assert spark.read.parquet(str(tmp_path / "aside")).count() == len(loans) - len(used)
    for x in used:
        m, amount = int(x.loan_time[:4]) * 12 + int(x.loan_time[5:7]) - 1, round(5 ** x.loan_amount - 1)
        lent[x.uid][m] += amount
        for i in range(x.plannum):
            due[x.uid][m + 1 + i] += amount / x.plannum
    assert set(got) == set(lent)
    limits = {u.uid: u.limit for u in read_table(spark, root, "credit_users").collect()}
    for uid, months in got.items():
        assert sorted(months) == list(range(min(lent[uid]), max(due[uid]) + 1))
        owed = 0.0
        for m in sorted(months):
            r = months[m]
            owed += lent[uid][m] - due[uid][m]
            assert r.lent == lent[uid][m] and r.due == pytest.approx(due[uid][m])
            assert r.owed == pytest.approx(owed, abs=0.011) and r.owed >= 0
            limit = limits.get(uid)
            assert r.over_limit == (None if limit is None else r.owed > round(5 ** limit - 1))
        assert r.owed == 0


def test_loans_set_aside_say_why(spark):
    # Made-up loans for the test.
    loans = spark.createDataFrame([(1, "2016-08-01 00:00:00", 1.0, 3), (1, "2016-08-01 00:00:00", 1.0, 3), (2, "2016-08", 1.0, 3),
                                   (3, "2016-08-01 00:00:00", None, 3), (4, "2016-08-01 00:00:00", 1.0, 0),
                                   (5, "2016-13-01 00:00:00", 1.0, 1)], "uid long, loan_time string, loan_amount double, plannum int")
    got = {r.uid: r.reason for r in exposure.checked_loans(loans).collect()}
    assert got == {1: None, 2: "unreadable time", 3: "no amount", 4: "no instalments", 5: "unreadable time"}


def _by_hand(counts):
    names = sorted({a for _, a in counts})
    users = sorted({u for u, _ in counts})
    x = np.array([[counts.get((u, a), 0) for a in names] for u in users], float)
    length = np.sqrt((x ** 2).sum(0))
    similar = (x.T @ x) / length[:, None] / length
    out = []
    for u, row in zip(users, x):
        scores = sorted((-round(float(similar[j] @ row / row.sum()), 9), a) for j, a in enumerate(names) if not row[j])
        out += [(u, i + 1, a, -s) for i, (s, a) in enumerate(scores[:5]) if s < 0]
    return out


def _check(got, want):
    assert [r[:2] for r in got] == [r[:2] for r in want]
    np.testing.assert_allclose([r[3] for r in got], [r[3] for r in want], atol=2e-9)
    assert sum(a[2] != b[2] for a, b in zip(got, want)) <= len(want) // 1000  # scores that differ by rounding alone


def test_recommendations_equal_cosines_by_hand(spark, sf0001):
    counts = {(r.user_id, r.aisle): r.n for r in baskets.user_aisle_counts_job(spark, sf0001).collect()}
    got = sorted(tuple(r) for r in recommendations.aisle_recommendations(spark, sf0001).collect())
    _check(got, _by_hand(counts))
    assert not any((u, a) in counts for u, _, a, _ in got)


def test_ties_go_to_the_first_name_and_strangers_are_left_out(spark):
    # Made-up purchases: "b" and "B" are bought alike, and nobody else buys from "z".
    counts = {(1, "a"): 1, (2, "a"): 1, (2, "b"): 2, (2, "B"): 2, (3, "z"): 4}
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "user_id long, aisle string, n long")
    got = sorted(tuple(r) for r in recommendations.recommend(df).collect())
    assert [r[:3] for r in got] == [(1, 1, "B"), (1, 2, "b")]
    assert not recommendations.recommend(df.limit(0)).collect()
