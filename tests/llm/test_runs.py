import random

import numpy as np

from tabml.llm import runs


def brute_force(words, least=6, times=4):
    """Every period of every stretch, the smallest first."""
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                length = i - start + period
                if length >= max(least, times * period) and not any(a <= start and start + length <= a + m for a, m, _ in found):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Words with periodic stretches inside each other and side by side."""
    out = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([2, 3, 40])) for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))]
        if rng.random() < .3:
            unit = unit[:2] * rng.randint(2, 5) + unit
        out += (unit * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randint(1, 200)]
    return out


def test_equals_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        docs = [made_up_words(rng) for _ in range(rng.randint(1, 12))]
        docs += rng.choices(docs, k=2)
        bounds = np.cumsum([0, *map(len, docs)])
        got = runs.find_runs(np.array(sum(docs, []), np.int64), bounds)
        expected = [(a + start, n, p) for a, doc in zip(bounds.tolist(), docs) for start, n, p in brute_force(doc)]
        assert list(map(tuple, got.tolist())) == expected


def test_documents(spark):
    long = [f"w{i}" for i in range(5000)]
    rows = [(1, "a " * 7), (2, "x a b\ta b a b a b\x0ba y"), (3, None), (4, ""), (5, " \n"), (None, "no run here"),
            (6, " ".join(long * 4)), (7, " ".join(long * 4)[:-3]), (8, "b " * 5), (2, "a a a a a a z"), (9, "é é " * 6)]
    df = spark.createDataFrame([(*r, 3, "x") for r in rows], "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(df).collect()), key=repr)
    cut = " ".join(long * 4)[:-3].split()
    assert got == sorted([
        (1, 7, [(0, 7, 1)], "a"), (2, 11, [(1, 9, 2)], "x a b y"), (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""),
        (None, 3, [], "no run here"), (6, 20_000, [(0, 20_000, 5000)], " ".join(long)), (7, 20_000, [], " ".join(cut)),
        (8, 5, [], "b b b b b"), (2, 7, [(0, 6, 1)], "a z"), (9, 6, [(0, 6, 1)], "é é")], key=repr)
    assert runs.periodic_runs(df.limit(0)).count() == 0
