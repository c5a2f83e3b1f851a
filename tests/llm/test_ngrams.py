import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabml.llm import ngrams
from tabml.llm.blocks import pack_ascending, pack_planes, unpack_ascending, unpack_planes


def test_counts_and_base_score_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["The", "the", "é", "cat", "sat", "on"] + [f"w{i}" for i in range(40)], k=rng.randint(0, 60)))
             for _ in range(120)] + [None, "", "long " * 20_000]
    docs = list(enumerate(texts))
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in docs}
    fold = {i: zlib.crc32(str(i).encode()) % 7 for i, _ in docs}
    counts = Counter(w for i, ws in tokens.items() if fold[i] != 2 for w in ws)
    total = sum(counts.values())
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = ngrams.score_documents(df, bucket_bytes=10_000).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold[r.doc_id] == 2, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))


def test_model_beats_single_words_on_held_out_text(spark):
    """Made-up text in which each word mostly decides the next."""
    rng = random.Random(6)
    after = {i: rng.sample(range(200), 3) for i in range(200)}

    def text():
        w, out = rng.randrange(200), []
        for _ in range(100):
            out.append(f"w{w}")
            w = rng.choice(after[w]) if rng.random() < 0.9 else rng.randrange(200)
        return " ".join(out)

    df = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    held = [r for r in ngrams.score_documents(df).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in held)


def test_pairs_with_equal_low_bits_are_counted_apart():
    keys = np.array([6, 7, 6 | 1 << 32, 7 | 1 << 40, 6 | 1 << 47, 6 | 1 << 55], np.uint64)
    assert unpack_ascending(pack_ascending(keys)).tolist() == keys.tolist()
    counts = pack_planes(np.array([1, 20, 300, 4000, 50_000, 6]))
    rows = pd.DataFrame([{"block": 0, "bucket": 0, "keys": pack_ascending(keys), "trained": counts, "deleted": counts}])
    totals = unpack_planes(ngrams._add_up(rows)["trained"][0])
    assert totals.tolist() == [1, 20, 300, 4000, 50_000, 6]


def test_empty_table(spark):
    assert ngrams.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
