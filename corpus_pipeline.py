"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept. The quality
rules judge each row by its text; later on, rows with the same id pass or go together. A missing
id is an id of its own, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import lines, mixing, packing, quality, similar
from tabml.llm.queries import default_tokenizer
from tabml.session import materialize
from tabml.sources.tables import table_path


def _beside_texts(ids: DataFrame) -> DataFrame:
    """A table of ids and numbers, to be joined to texts. Texts stay where they are if it has few
    enough rows for every task's memory; otherwise both sides are shuffled."""
    return F.broadcast(ids) if ids.count() <= similar.MOST_BROADCAST else ids


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``."""
    wanted = _beside_texts(ids.select(F.col("doc_id").alias("_wanted")).distinct())
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good_rows(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return lines.cut_common_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id. Similar
    documents share four fifths of their runs of five words."""
    groups = similar.similar_documents(docs, gram=5, percent=80)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds each source's target weight throughout."""
    places = _beside_texts(mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id"))
                           .agg(F.min("position").alias("_position")))
    return (docs.join(places, docs["doc_id"].eqNullSafe(places["_id"])).orderBy("_position").select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences, which follow the mixed order."""
    return packing.pack_in_order(docs, mixing.mix_sources(docs), default_tokenizer())


STAGES = [("quality rules", keep_good), ("line dedup", drop_common_lines), ("similar documents", keep_one_of_similar),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each result stored for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
