import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    word_ngrams,
    with_extra_columns,
)
from tests.support import to_multiset, final_plan, create_df
from waybill.llm import corpus
from waybill.llm.arrays import xxhash64_rows, iter_batch_slices
from waybill.llm.words import Words, split_sentences
from waybill.session import session_settings

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "abcdefgh",
    "7",
    " ",
    ". ",
    "\n",
    "—",
    "«",
    "\xa0",
    "語",
    "𐌰",
    "📦",
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    doc_indices, hashes = Words(pa.array(["skipped", *texts])[1:]).shingles(
        shingle_size
    )
    expected = [
        (i, ngram)
        for i, text in enumerate(texts)
        for ngram in word_ngrams(reference_tokenize(text), shingle_size)
    ]
    assert doc_indices.tolist() == [i for i, _ in expected]
    shingles = [ngram for _, ngram in expected]
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_sentences_split_on_newlines_and_terminal_punctuation():
    sentences, counts = split_sentences(
        pa.array(["Pi is 3.14! So é.\nNext", "", "end.", " start"])
    )
    assert sentences.to_pylist() == [
        "Pi is 3.14! ",
        "So é.\n",
        "Next",
        "end.",
        " start",
    ]
    assert counts.tolist() == [3, 0, 1, 1]


@given(st.lists(st.integers(0, 30)))
def test_batch_slices_cover_all_items_with_bounded_size(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in iter_batch_slices(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes and all(sum(batch[:-1]) < 10 for batch in batches)


def test_xxhash64_rows_matches_spark(spark):
    rows = [(0, 0), (1, -1), (-(2**63), 2**63 - 1)]
    spark_hashes = (
        create_df(spark, "a bigint, b bigint", rows)
        .select(F.xxhash64("a", "b"))
        .collect()
    )
    assert xxhash64_rows(*np.array(rows).T).tolist() == [
        value for (value,) in spark_hashes
    ]


def test_text_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        docs_df.select(
            corpus.apply_text_udf(lambda texts: texts.to_pylist(), "string")
        ).first()[0]
        == "a�b"
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_anti_join_removes_same_documents_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DOCUMENTS", limit)
    keys_df = create_documents_df(spark, EDGE_CASE_ROWS[-3:-1]).select(
        "doc_id", corpus.text_hash()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = corpus.filter_documents_by_keys(
            create_documents_df(spark, EDGE_CASE_ROWS), keys_df, "left_anti"
        )
        assert to_multiset(filtered_df) == to_multiset(
            with_extra_columns(EDGE_CASE_ROWS[:-3] + EDGE_CASE_ROWS[-1:])
        )
        assert ("BroadcastExchange" in final_plan(filtered_df)) == (limit == 2)
