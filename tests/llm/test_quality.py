import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from tabml.llm import quality


def expected(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(again)


def test_statistics_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n", "a b c a b c", "one\none\n one\n", "é ü\x1c* | <", "x " * 30_000]
    texts += ["".join(rng.choice(["a", "bé", "#", "C"]) + rng.choice("  \n\t") for _ in range(rng.randint(1, 60)))
              for _ in range(80)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality.text_statistics(df.repartition(3)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_separate_held_out_documents():
    rng = np.random.default_rng(2)
    table = pd.DataFrame({f: rng.random(6000) for f in quality.FEATURES})
    bad = ((table["symbol_share"] > 0.8) & (table["n_words"] > 0.3) | (table["repeat_share"] > 0.9)).to_numpy()
    rules = quality.learn_rules(table[:3000], bad[:3000])
    caught = np.logical_or.reduce([quality._fits(r, table[3000:]) for r in rules])
    assert (caught & bad[3000:]).sum() > 0.9 * bad[3000:].sum()
    assert (caught & ~bad[3000:]).sum() < 0.05 * caught.sum()


def test_verdicts(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices([f"word{i}" for i in range(300)], k=80)) for _ in range(150)]
    docs = [(i, t if i % 3 else t.replace(" ", " ### ")) for i, t in enumerate(good)] + [(900, "short"), (901, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(df, labels).collect()}
    assert kept == {**{i: i % 3 > 0 for i in range(150)}, 900: False, 901: False}
    assert all(r.rule is None for r in quality.judge_quality(df, labels.limit(0)).collect())
    assert quality.judge_quality(df.limit(0), labels).count() == 0
    # Columns named like the counts stay as they are.
    wide = df.selectExpr("doc_id", "'x' as n_words", "text", "doc_id as kept").repartition(3)
    rows = quality.keep_good_rows(wide, labels)
    assert rows.columns == wide.columns
    assert {tuple(r) for r in rows.collect()} == {(i, "x", t, i) for i, t in docs if kept[i]}
    assert quality.keep_good_rows(wide.limit(0), labels).count() == 0
