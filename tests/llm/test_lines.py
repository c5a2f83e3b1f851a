import hashlib
import random
from collections import defaultdict

import numpy as np

from tabml.llm import lines
from tabml.llm.cuckoo import CuckooFilter

SPACE = " \t\n\x0b\x0c\r"


def lowered(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def expected(docs, min_docs, index_docs=None):
    holders = defaultdict(set)
    for n, (_, t) in enumerate(index_docs or docs):
        for line in (t or "").split("\n"):
            holders[lowered(line.strip(SPACE))].add(n)
    common = {k for k, v in holders.items() if k and len(v) >= min_docs}
    out = []
    for i, t in docs:
        own = (t or "").split("\n")
        kept = [x for x in own if lowered(x.strip(SPACE)) not in common]
        out.append((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_documents(seed, n=80):
    rng = random.Random(seed)
    pool = [f"Line {i} é" for i in range(25)] + ["", " ", "x", "\u00a0"]
    docs = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"])
                          for _ in range(rng.randint(1, 9)))) for i in range(n)]
    return docs + [(500, None), (501, ""), (502, "\n"), (None, "LINE 1 é"), (503, "only here\n" * 5000)]


def rows_of(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in df.collect()), key=repr)


def test_equals_brute_force(spark):
    docs = made_up_documents(3)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert rows_of(lines.drop_common_lines(df, shard_bytes=500)) == expected(docs, 10)


def test_index_grows_and_shrinks(spark):
    """Adding documents and taking them out again leaves the index as it was."""
    first, second = made_up_documents(4), made_up_documents(5)
    a, b = (spark.createDataFrame(d, "doc_id long, text string").repartition(3) for d in (first, second))
    one = lines.add_documents(lines.empty_index(a, shards=5), a)
    both = lines.add_documents(one, b)
    assert rows_of(lines.screen_documents(both, a)) == expected(first, 10, first + second)
    back = lines.remove_documents(both, b)
    assert rows_of(lines.screen_documents(back, b)) == expected(second, 10, first)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_common_lines(empty).count() == 0
    clash = spark.createDataFrame([(1, "same", 3, "x")] * 12, "doc_id long, text string, block long, common string")
    assert {r.n_dropped for r in lines.drop_common_lines(clash).collect()} == {1}


def test_rows_keep_their_other_columns(spark):
    docs = [(i, t, [i or 0], f"s{n}") for n, (i, t) in enumerate(made_up_documents(6))]
    df = spark.createDataFrame(docs, "doc_id long, text string, kept array<long>, `a.b` string").repartition(4)
    got = lines.cut_common_lines(df, shard_bytes=500)
    assert got.columns == df.columns
    sums = {(r[0], hashlib.sha256(r[1].encode()).hexdigest()) for r in got.collect()}
    assert sums == {(i, h) for i, _, _, h in expected([d[:2] for d in docs], 10)}
    assert sorted(map(repr, got.drop("text").collect())) == sorted(map(repr, df.drop("text").collect()))
    assert lines.cut_common_lines(df.limit(0)).count() == 0


def test_cuckoo_filter_finds_members_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 6000, dtype=np.uint64) * np.uint64(2)
    made = CuckooFilter.of(keys[:3000])
    assert made.contains(keys[:3000]).all()
    assert made.contains(keys[3000:]).mean() < 0.01
    for k in keys[:1500]:
        made.delete(k)
    assert made.contains(keys[1500:3000]).all()
    assert made.contains(keys[:1500]).mean() < 0.01
