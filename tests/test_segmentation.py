import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tabml.operators.segmentation import segment
from tabml.plans import documents


def _ways(text):
    """Every way to cut a text, those with longer first words first."""
    if not text:
        yield []
    for n in range(len(text), 0, -1):
        for rest in _ways(text[n:]):
            yield [text[:n], *rest]


def _brute_force(text, lexicon):
    total = sum(lexicon.values())
    runs, begin = set(), 0  # (start, end) of the whole runs of Latin letters and digits
    while begin < len(text):
        end = begin
        while end < len(text) and text[end].isascii() and text[end].isalnum():
            end += 1
        if end > begin:
            runs.add((begin, end))
        begin = end + 1

    def cost(words):
        out, at = 0, 0
        for w in words:
            if w not in lexicon and len(w) > 1 and (at, at + len(w)) not in runs:
                return math.inf
            out += round(round(-math.log(lexicon.get(w, 1) / total), 6) * 1e6)
            at += len(w)
        return out

    return min(_ways(text), key=cost)  # the first of equal ones


def _words(spark, texts, lexicon):
    rows = segment(spark.createDataFrame(list(enumerate(texts)), "text_id long, text string"),
                   spark.createDataFrame(lexicon, "word string, freq long")).collect()
    assert len(rows) == len(texts)
    return [r.words for r in sorted(rows, key=lambda r: r.text_id)]


def test_cuts_of_least_cost_by_brute_force(spark):
    # A made-up lexicon, whose few frequencies make many totals equal, and made-up texts.
    rng = random.Random(8)
    lexicon = Counter()
    rows = []
    for _ in range(60):
        word = "".join(rng.choices("今天气好a1", k=rng.randint(1, 4)))
        rows.append((word, rng.choice([1, 2, 4, 16])))
        lexicon[word] += rows[-1][1]
    texts = ["".join(rng.choices("今天气好a1，", k=rng.randint(1, 10))) for _ in range(150)]
    assert _words(spark, texts, rows) == [_brute_force(t, lexicon) for t in texts]


def test_odd_texts_and_lexicon_rows(spark):
    # Made up for the test.
    lexicon = [("今天", 30), ("今天", 20), ("天气", 40), ("", 900), (None, 5), ("气很", 0), ("很好", 30)]
    texts = ["今天天气很好，明天", None, "", " \n", "Été2024今天", "x" * 5000]
    assert _words(spark, texts, lexicon) == [
        ["今天", "天气", "很好", "，", "明", "天"], [], [], [" ", "\n"], ["Été2024", "今天"], ["x" * 5000]]
    assert _words(spark, ["今天 ok"], []) == [["今", "天", " ", "ok"]]


def test_words_give_every_text_back(spark, odd):
    texts = spark.read.parquet(f"{odd}/unspaced_texts.parquet").select("text_id", F.coalesce("text", F.lit("")).alias("text"))
    out = documents.segment_unspaced_text(spark, odd)
    assert out.columns == ["text_id", "words", "spaced"]
    assert sorted(out.select("text_id", F.array_join("words", "")).collect()) == sorted(texts.collect())


def test_terms_of_segmented_texts(spark, sf0001):
    words = documents.segment_unspaced_text(spark, sf0001).collect()
    want = Counter((r.text_id, w.lower()) for r in words for w in r.words if len(w) > 1 and w.isalnum())
    got = {(r.doc_id, r.term): r.n for r in documents.segmented_term_counts(spark, sf0001).collect()}
    assert got == want
    weights = documents.segmented_tfidf(spark, sf0001).groupBy("doc_id").agg(F.sum(F.pow("weight", F.lit(2))).alias("s"))
    assert all(math.isclose(r.s, 1) for r in weights.collect())
