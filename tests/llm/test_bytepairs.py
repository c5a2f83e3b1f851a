import os
import random

import numpy as np
import pytest
import tiktoken

from tabml.llm import bytepairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("test", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})


def made_up_texts():
    rng = random.Random(2)
    letters = ["e", "th", "ing", "é", "今", "🙂", " ", "  ", "\n", "\t", "'s", "12", "-", "<|endoftext|>", " ", "́", "\x00"]
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]


def test_ids_equal_the_library(spark, path, library):
    rows = list(enumerate([*made_up_texts(), None, "", " ", "a" * 50_000, "ab" * 20_001, " " * 9_999 + "x"]))
    df = spark.createDataFrame([(*r, [1], "x") for r in rows], "doc_id long, text string, ids array<int>, decoded string").repartition(4)
    encoded = bytepairs.encode_documents(df, path)
    got = {r.doc_id: r for r in encoded.collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert list(got[i].ids) == library.encode_ordinary(text or ""), text
        assert bytes(got[i].decoded) == (text or "").encode()
    back = {r.doc_id: r.text for r in bytepairs.decode_documents(encoded, path).collect()}
    assert back == {i: t or "" for i, t in rows}
    assert bytepairs.encode_documents(df.limit(0), path).count() == 0


def test_tree_finds_the_leftmost_least_pair():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 8, 21):
        ranks = [None if x > 6 else int(x) for x in rng.integers(0, 9, size)]
        tree = bytepairs.PairTree(ranks)
        for _ in range(50):
            known = [(r, i) for i, r in enumerate(ranks) if r is not None]
            assert tree.best() == (min(known)[1] if known else None)
            i, r = int(rng.integers(size)), rng.choice([None, 0, 3, 5])
            ranks[i] = r
            tree.put(i, r)
