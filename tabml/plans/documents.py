"""Text jobs over the documents table: tokens, term counts, vocabulary, TF-IDF,
language classification by naive Bayes, and segmentation of unspaced text.

The class of a document is its ``lang``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import join_tokens
from tabml.operators.bayes import fit_naive_bayes
from tabml.operators.metrics import classification_report
from tabml.operators.ranking import holdout_split
from tabml.operators.segmentation import segment
from tabml.operators.text import fit_tfidf, idf_table, term_counts, tfidf, tokenize, vocabulary
from tabml.session import materialize
from tabml.sources.tables import gather, read_table, spread

SEED = 20


def _docs(spark: SparkSession, root: str) -> DataFrame:
    """The documents, gathered by ``doc_id``: texts are shuffled instead of their terms."""
    return gather(read_table(spark, root, "documents"), "doc_id")


def classify(train: DataFrame, test: DataFrame) -> DataFrame:
    """Naive Bayes on TF-IDF weights fitted on ``train``; predicts ``test``.
    Both have ``doc_id``, ``text`` and ``lang``. Returns ``(doc_id, lang, predicted)``."""
    train_counts = materialize(term_counts(train, "doc_id", "text"), "train-counts")
    idf = materialize(idf_table(train_counts, train.count()), "idf")
    model = fit_naive_bayes(tfidf(train_counts, idf, "doc_id"), train.select("doc_id", "lang"), "doc_id", "lang")
    test_counts = materialize(term_counts(test, "doc_id", "text"), "test-counts")
    w_test = materialize(tfidf(test_counts, idf, "doc_id"), "tfidf-test")
    pred = model.predict(w_test, test, "doc_id")
    return test.select("doc_id", "lang").join(pred, "doc_id")


def fixed_split_predictions(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root).where(F.col("lang").isNotNull())
    test = docs.where(F.pmod(F.col("doc_id"), F.lit(4)) == 0)
    train = docs.where(F.pmod(F.col("doc_id"), F.lit(4)) != 0)
    return classify(train, test)


def segmented(spark: SparkSession, root: str) -> DataFrame:
    """Each unspaced text cut into words of the table ``word_lexicon``, as a list and as a spaced text."""
    words = segment(read_table(spark, root, "unspaced_texts"), read_table(spark, root, "word_lexicon"))
    return words.withColumn("spaced", join_tokens("words"))


def _segmented_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of the spaced texts; words of one character are no terms."""
    return term_counts(segmented(spark, root).withColumnRenamed("text_id", "doc_id"), "doc_id", "spaced")


# --- jobs over a folder of tables --------------------------------------------------------

def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    return tokenize(spread(read_table(spark, root, "documents"), "doc_id"), "doc_id", "text")


def document_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(_docs(spark, root), "doc_id", "text")


def document_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary(term_counts(_docs(spark, root), "doc_id", "text"), "doc_id")


def document_tfidf(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    counts = materialize(term_counts(docs, "doc_id", "text"), "term-counts")
    return tfidf(counts, materialize(idf_table(counts, docs.count()), "idf"), "doc_id")


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    return fixed_split_predictions(spark, root)


def naive_bayes_report(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(fixed_split_predictions(spark, root), "lang", "predicted")


def text_classification(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Whole job on a seeded 25% holdout: TF-IDF and naive Bayes fitted on the
    training part, per-class report on the holdout."""
    docs = _docs(spark, root).where(F.col("lang").isNotNull())
    split = holdout_split(docs, ["doc_id"], seed)
    pred = classify(split.where(~F.col("in_test")), split.where(F.col("in_test")))
    return classification_report(pred, "lang", "predicted")


def segment_unspaced_text(spark: SparkSession, root: str) -> DataFrame:
    """The words of every text without spaces, by the supplied lexicon."""
    return segmented(spark, root)


def segmented_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return _segmented_counts(spark, root)


def segmented_tfidf(spark: SparkSession, root: str) -> DataFrame:
    counts = materialize(_segmented_counts(spark, root), "segmented-counts")
    idf = fit_tfidf(counts, "doc_id", read_table(spark, root, "unspaced_texts").count())
    return tfidf(counts, materialize(idf, "idf"), "doc_id")
