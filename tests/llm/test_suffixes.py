import hashlib
import random

import numpy as np
import pytest

from tabml.llm import suffixes


def expected(docs, width):
    """Brute force over every string of every document."""
    first = {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts):
        for p in range(len(texts[i]) - width + 1):
            first.setdefault(texts[i][p:p + width], i)
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - width + 1):
            if first[t[p:p + width]] < i:
                gone[p:p + width] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int(np.sum(gone[:-1] & ~gone[1:]))
        out[i] = (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents(seed, n=60):
    """Made-up texts that share passages of many lengths, cut anywhere."""
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abé \n", k=rng.randint(30, 200))) for _ in range(6)]
    docs = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            s = rng.choice(pool)
            a = rng.randint(0, 20)
            parts.append(s[a:len(s) - rng.randint(0, 20)] if rng.random() < .7
                         else "".join(rng.choices("abcdefgh ", k=rng.randint(1, 80))))
        docs.append((i * 3, "".join(parts)))
    docs += [(1000, None), (1001, ""), (1002, "ab" * 400), (1003, "ab" * 300), (1004, docs[5][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    docs = made_up_documents(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = suffixes.drop_repeated_strings(df, bucket_bytes=2000).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(rows) == len(docs)
    assert got == expected(docs, 50)


def test_leading_string_over_several_buckets(spark):
    """One line in every document fills several ranges; it must meet across them."""
    line = "the same opening line stands at the top of every single document here. "
    docs = [(i, line + f"number {i} " * (i % 3)) for i in range(300)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in suffixes.drop_repeated_strings(df, bucket_bytes=1000).collect()}
    assert got == expected(docs, 50)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.drop_repeated_strings(empty).count() == 0
    text = "a passage of more than fifty bytes that two documents share, word for word"
    df = spark.createDataFrame([(None, text, 1, "x"), (5, text, 2, "y"), (5, text, 2, "y")],
                               "doc_id long, text string, block long, found string")
    rows = {(r.doc_id, r.n_removed) for r in suffixes.drop_repeated_strings(df).collect()}
    assert rows == {(None, len(text)), (5, 0)}


def test_multikey_order_sorts_and_groups():
    rows = np.random.default_rng(0).integers(0, 3, (500, 5)).astype(np.uint64)
    order, group = suffixes.multikey_order(rows)
    ordered = [tuple(r) for r in rows[order]]
    assert ordered == sorted(ordered)
    assert all((a == b) == (x == y) for a, b, x, y in zip(ordered, ordered[1:], group, group[1:]))
