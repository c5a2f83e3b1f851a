import hashlib
import random

import numpy as np
import pytest

from tabml.llm import passages


def expected(docs, width):
    texts = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - width + 1):
            first.setdefault(tuple(texts[i][p:p + width]), i)
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - width + 1):
            if first[tuple(t[p:p + width])] < i:
                gone[p:p + width] = True
        kept = b" ".join(w for w, g in zip(t, gone) if not g)
        out[i] = (len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents(seed, n=60):
    """Made-up texts that share passages of many lengths, cut anywhere."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "été", "to", "||", "x\x1cy"] + [f"w{i}" for i in range(30)]
    pool = [[rng.choice(vocabulary) for _ in range(rng.randint(45, 190))] for _ in range(6)]
    docs = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            s = rng.choice(pool)
            a = rng.randint(0, 20)
            parts += s[a:len(s) - rng.randint(0, 20)] if rng.random() < .7 else rng.choices(vocabulary, k=20)
        docs.append((i * 3, "".join(w + rng.choice([" ", "\n", " \t"]) for w in parts)))
    docs += [(1000, None), (1001, " \n"), (1002, "one two " * 300), (1003, "one two " * 200), (1004, docs[5][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    docs = made_up_documents(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = passages.drop_repeated_passages(df, shard_bytes=2000).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected(docs, 50)


def test_very_frequent_passage(spark):
    """A passage with more copies than one shard takes is dealt over all of them."""
    passage = " ".join(f"term{i}" for i in range(60))
    docs = [(i, f"{i} {passage} {i % 7}") for i in range(2500)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in passages.drop_repeated_passages(df, shard_bytes=50_000).collect()}
    assert got == expected(docs, 50)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.drop_repeated_passages(empty).count() == 0
    text = " ".join(map(str, range(55)))
    df = spark.createDataFrame([(None, text, 1, "x"), (5, text, 2, "y"), (5, text, 2, "y")],
                               "doc_id long, text string, block long, found string")
    assert {(r.doc_id, r.n_removed) for r in passages.drop_repeated_passages(df).collect()} == {(None, 55), (5, 0)}
