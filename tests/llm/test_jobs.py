import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from tabml.llm import queries

JOBS = [queries.url_verdicts, queries.common_line_removal, queries.similar_document_groups, queries.exact_copies,
        queries.source_mix, queries.packed_sequences, queries.repeated_string_removal, queries.language_scores,
        queries.repeated_passage_removal, queries.quality_verdicts, queries.byte_pair_round_trip]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_cover_tables_with_odd_rows(spark, odd, job):
    table, key = ("pages", "page_id") if job is queries.url_verdicts else ("documents", "doc_id")
    rows = spark.read.parquet(f"{odd}/{table}.parquet").count()
    got = job(spark, odd)
    assert got.select(key).distinct().count() <= rows <= got.count()


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_sequences_hold_the_source_weights(spark, odd):
    # Made-up texts: each source has lengths of its own.
    size = {"long": 900, "middle": 250, "short": 30}
    docs = spark.createDataFrame([(i, "word " * (size[s] + i % 29), "en", s, 1) for i, s in enumerate(list(size) * 3000)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix(spark, docs, odd)
    packed = corpus_pipeline.pack(spark, mixed, odd).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert sorted(packed["doc_id"]) == list(range(9000))
    assert sorted(packed["sequence_id"].unique()) == list(range(packed["sequence_id"].nunique()))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
    packed = packed.sort_values("sequence_id")
    for source in size:
        seen = (packed["source"] == source).cumsum().to_numpy()
        for end in (4096, 8192):  # the mixed order is packed by windows
            assert abs(seen[end - 1] - end / 3) < 16


def test_stages_with_odd_rows(spark, odd):
    # Rows made up for the test: no id, repeated ids, no text.
    docs = spark.createDataFrame(
        [(None, "one two three four five six", "en", None, 5)] * 2 + [(4, None, None, "s", None), (4, "", "en", "s", 0)]
        + [(9, " ".join(f"w{i}" for i in range(90)), "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, odd)
            assert out.columns == docs.columns, name
            assert out.count() <= table.count(), name
    assert corpus_pipeline.pack(spark, docs, odd).count() == 5
