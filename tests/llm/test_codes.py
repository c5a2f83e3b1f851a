"""Long texts that differ must never be taken for one another.

The two made-up texts of 1,024 letters follow the Thue-Morse sequence and its complement. Sums of
powers modulo 2**64 are equal for them whatever the base."""

import os

from tabml.llm import lines, ngrams, packing, quality, similar

ONE = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
OTHER = "".join("ba"[bin(i).count("1") % 2] for i in range(1024))


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_lines_are_counted_apart(spark):
    docs = texts(spark, *[ONE] * 5, *[OTHER] * 5)
    assert {r.n_dropped for r in lines.drop_common_lines(docs).collect()} == {0}


def test_documents_of_one_word_are_not_similar(spark):
    got = similar.similar_documents(texts(spark, ONE, OTHER)).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1}


def test_words_have_their_own_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r.doc_id: r.ids_crc32 for r in packing.pack_documents(texts(spark, ONE, OTHER).coalesce(1), path).collect()}
    assert got[0] != got[1]


def test_scores_know_which_word_was_seen(spark):
    got = {r.doc_id: r for r in ngrams.score_documents(texts(spark, ONE, OTHER)).collect()}
    assert not got[0].held_out and got[1].held_out
    assert (got[0].n_known, got[1].n_known) == (2, 1)  # the end token is known to both


def test_different_lines_are_no_copies(spark):
    got = quality.text_statistics(texts(spark, f"{ONE}\n{OTHER}", f"{ONE}\n{ONE}")).collect()
    assert {r.doc_id: r.n_dup_lines for r in got} == {0: 0, 1: 1}
