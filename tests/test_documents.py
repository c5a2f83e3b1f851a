import math

import pytest
from pyspark.sql import functions as F

from tabml.operators.text import idf_table, term_counts, tfidf, tokenize
from tabml.plans import documents, reference_sql
from tabml.session import materialize
from tabml.sources.corpus import read_class_folders, write_class_folders
from tests.oracle import assert_same

CASES = [
    (documents.document_tokens, "document_tokens"),
    (documents.document_term_counts, "document_term_counts"),
    (documents.document_vocabulary, "document_vocabulary"),
    (documents.document_tfidf, "document_tfidf"),
    (documents.naive_bayes_predict, "naive_bayes_languages"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, job, sql, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), reference_sql(sql), root)


def test_tokens_keep_unicode_words(spark):
    df = spark.createDataFrame([(1, "Été a 今天 很 x_1 ß straße"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in tokenize(df, "doc_id", "text").collect()}
    assert got == {1: ["été", "今天", "x_1", "straße"], 2: []}


def test_tfidf_of_two_sentences(spark):
    df = spark.createDataFrame([(1, "Life is short, I like python"), (2, "Life is too long, I dislike python")],
                               "doc_id long, text string")
    counts = term_counts(df, "doc_id", "text")
    w = {(r.doc_id, r.term): r.weight for r in tfidf(counts, idf_table(counts, 2), "doc_id").collect()}
    assert math.isclose(w[(1, "life")], 0.379303, abs_tol=1e-6)
    assert math.isclose(w[(1, "like")], 0.533098, abs_tol=1e-6)
    assert math.isclose(w[(2, "python")], 0.334712, abs_tol=1e-6)
    assert math.isclose(w[(2, "dislike")], 0.470426, abs_tol=1e-6)
    for d in (1, 2):
        assert math.isclose(sum(v * v for (k, _), v in w.items() if k == d), 1.0)


def test_report_rows_and_ranges(spark, sf001):
    rows = {r.class_name: r for r in documents.naive_bayes_report(spark, sf001).collect()}
    assert {"accuracy", "macro avg", "weighted avg"} <= set(rows)
    assert rows["accuracy"].precision is None and rows["accuracy"].recall is None
    for r in rows.values():
        for v in (r.precision, r.recall, r.f1):
            assert v is None or 0 <= v <= 1
    n = sum(r.support for k, r in rows.items() if k not in ("accuracy", "macro avg", "weighted avg"))
    assert rows["accuracy"].support == n


def test_text_classification_is_accurate(spark, sf001):
    rows = {r.class_name: r for r in documents.text_classification(spark, sf001).collect()}
    assert rows["accuracy"].f1 > 0.8


def test_corpus_folders_round_trip(spark, tmp_path):
    # Made-up documents for the test, including an empty text and line breaks.
    df = spark.createDataFrame([(1, "one\ntwo\n", "en"), (2, None, "fr"), (3, "drei", "de"), (4, "x", None)],
                               "doc_id long, text string, lang string")
    write_class_folders(df, str(tmp_path / "corpus"), "doc_id", "text", "lang")
    got = sorted(tuple(r) for r in read_class_folders(spark, str(tmp_path / "corpus")).collect())
    assert got == [(1, "one\ntwo\n", 1, "en"), (2, "", 2, "fr"), (3, "drei", 0, "de")]


def test_class_names_survive_as_they_are(spark, tmp_path):
    # Made-up class names with characters that have a meaning in URLs.
    df = spark.createDataFrame([(1, "a", "c++"), (2, "b", "50%"), (3, "c", "x y")], "doc_id long, text string, lang string")
    root = f"file://{tmp_path}/corpus"
    write_class_folders(df, root, "doc_id", "text", "lang")
    assert {r.doc_id: r.label_name for r in read_class_folders(spark, root).collect()} == {1: "c++", 2: "50%", 3: "x y"}


def test_folder_corpus_by_uri_and_what_a_failed_task_leaves(spark, tmp_path):
    root = tmp_path / "a folder"
    df = spark.createDataFrame([(1, "old", "en"), (2, "", "en"), (3, "line\r\nline\n", "de"), (None, "x", "en"), (4, "x", None)],
                               "doc_id long, text string, lang string")
    for _ in range(2):  # a task that runs again replaces its files
        write_class_folders(df, f"file:{root}", "doc_id", "text", "lang")
    write_class_folders(df.where("doc_id = 1").withColumn("text", F.lit("new")), str(root), "doc_id", "text", "lang")
    (root / "en" / ".unfinished").write_text("ne")  # made up: what a task leaves that dies while it writes
    (root / "empty class").mkdir()
    (root / "_SUCCESS").touch()
    got = sorted(tuple(r) for r in read_class_folders(spark, f"file:{root}").collect())
    assert got == [(1, "new", 1, "en"), (2, "", 1, "en"), (3, "line\r\nline\n", 0, "de")]


def test_folder_corpus_without_documents(spark, tmp_path):
    assert read_class_folders(spark, str(tmp_path)).collect() == []


def test_rare_terms_weigh_the_same_when_looked_up_apart(spark):
    df = spark.createDataFrame([(i, " ".join(f"w{j:02}" for j in range(1, 40) if i % j == 0)) for i in range(1, 80)], "doc_id long, text string")
    counts = term_counts(df.repartition(6, "doc_id"), "doc_id", "text")
    idf = materialize(idf_table(counts, 79))
    want = {(r.doc_id, r.term): r.weight for r in tfidf(counts, idf, "doc_id").collect()}
    got = tfidf(counts, idf, "doc_id", common=10)
    assert {(r.doc_id, r.term): pytest.approx(r.weight) for r in got.collect()} == want and got.count() == len(want)


def test_texts_are_shuffled_instead_of_their_terms(spark, tmp_path):
    docs = spark.range(0, 2000, 1, 40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("word"), F.hash("id")).alias("text"),
                                              F.lit("en").alias("lang"), F.lit("web").alias("source"), F.lit(9).alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    plan = documents.document_term_counts(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "hashpartitioning(doc_id" in shuffles[0] and "term" not in shuffles[0]
