"""The corpus operators applied to whole stored tables, with production parameters.

Each job takes a session and the folder that holds the tables, and returns digests of
the operator's result: ids, counts, decisions and hashes rather than the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import (bytepairs, exact, hosts, interactions, lines, mixing, ngrams, packing, passages, quality, runs,
                       similar, suffixes)
from tabml.sources.tables import read_table, table_path

# Verdicts that hold whatever a host's reputation.
URL_RULES = [hosts.Rule("allow", "com", "/"), hosts.Rule("block", "example.com", "/en/"),
             hosts.Rule("allow", "www.example.com", "/en/"), hosts.Rule("block", "net", "/es/"),
             hosts.Rule("block", "net", "/fr/")]


def default_tokenizer() -> str:
    """The tokenizer of packed sequences, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Labelled pages: a page's URL ends in the number of its document, whose labels say
    whether it is good (of high quality and not toxic)."""
    pages = spark.read.parquet(table_path(root, "pages")).select(
        "url", F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d+)", 1).try_cast("long").alias("doc_id"))
    labels = spark.read.parquet(table_path(root, "labels")).select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return pages.join(labels, "doc_id").select("url", "good")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's reputation."""
    return hosts.judge_urls(spark.read.parquet(table_path(root, "pages")), page_outcomes(spark, root), URL_RULES)


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that stand in ten documents or more."""
    return lines.drop_common_lines(read_table(spark, root, "documents")).drop("kept")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word runs."""
    return similar.similar_documents(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies, and which one of each group stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """An order of all documents that holds the square-root share of every source."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 4,096."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer())


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds."""
    return suffixes.drop_repeated_strings(read_table(spark, root, "documents")).drop("kept")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return ngrams.score_documents(read_table(spark, root, "documents"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds."""
    return passages.drop_repeated_passages(read_table(spark, root, "documents")).drop("kept")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents learned quality rules keep."""
    return quality.judge_quality(read_table(spark, root, "documents"), spark.read.parquet(table_path(root, "labels")))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by byte-level BPE, and what they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bytepairs.encode_documents(read_table(spark, root, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from every source, in every order."""
    return interactions.audit_text_filters(read_table(spark, root, "documents"), spark.read.parquet(table_path(root, "labels")))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic stretches of words: their number, the longest one (the first on
    ties), a digest of them all, and one of the text that keeps a single period of each."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS less, r.start AS start, r.period AS period)))")
    listed = F.expr(r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return runs.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.less DIV longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
