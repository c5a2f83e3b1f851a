import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import similar
from tabml.llm.components import components


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def expected(docs, n=4, percent=85):
    sets = {i: shingles(t, n) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_documents(seed):
    """Made-up texts around the threshold: chains of small edits, copies and short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    docs = []
    for size in (1, 2, 4, 5, 8, 12, 20, 40, 80, 200, 500):
        words = rng.choices(vocabulary, k=size)
        for _ in range(22):
            edited = list(words)
            for _ in range(rng.randint(0, max(1, size // 20))):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words = edited
            docs.append(" ".join(edited[:len(edited) - rng.randint(0, size // 15)]))
    docs += [None, "", " \n", docs[30].upper(), "w1 " * 4000]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_brute_force(spark, seed):
    docs = made_up_documents(seed)
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int").repartition(4)
    rows = similar.similar_documents(df, bucket_bytes=20_000).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(docs)


def test_similar_sets_share_a_key():
    """No pair at or above the threshold goes without a common fragment."""
    rng = np.random.default_rng(4)
    for size in [*range(5, 60), 100, 333, 1000]:
        for _ in range(8):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            lost = rng.integers(0, max(1, int(size * 0.085)) + 1)
            b = np.unique(np.concatenate([a[rng.permutation(len(a))[lost:]], rng.integers(0, 1 << 63, lost, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            keys, of = similar.fragment_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 85)
            if 100 * both >= 85 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert np.intersect1d(keys[of == 0], keys[of == 1]).size


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 10, 300, 5000):
        a, b = (np.unique(rng.integers(0, size * 2, size).astype(np.uint64)) for _ in range(2))
        bits = np.unpackbits((similar.parity_sketch(a) ^ similar.parity_sketch(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))
        assert size > 300 or 2 * bits >= len(np.setxor1d(a, b))


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (100, 60)]
    rows = components(spark.createDataFrame(edges, "a long, b long").repartition(3)).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 41)}, 60: 50, 100: 50}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar.similar_documents(empty).count() == 0
    df = spark.createDataFrame([(None, "a b c d e"), (3, "A b c d e"), (None, "alone"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar.similar_documents(df).collect()), key=repr)
    assert got == [(3, 3), (None, 3), (None, None), (None, None)]


def test_wide_sketches_bound_the_difference(spark):
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    sets = [pool[:4000], pool[100:4200], pool[:4990], pool[4500:], pool[:1], pool[:900], pool[:1100]]
    pairs = [(a, b) for a in sets for b in sets if 0.5 < len(a) / len(b) < 2]
    rows = [(similar.wide_sketch(a).tolist(), similar.wide_sketch(b).tolist(), len(np.setxor1d(a, b))) for a, b in pairs]
    got = spark.createDataFrame(rows, "a array<long>, b array<long>, differ long").select(
        similar.sketch_distance(F.col("a"), F.col("b")).alias("bits"), "differ").collect()
    assert all(r.bits <= r.differ and (r.bits - r.differ) % 2 == 0 for r in got)
    assert all(r.bits > 1800 for r in got if r.differ > 8000)
