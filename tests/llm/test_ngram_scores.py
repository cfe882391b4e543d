import math
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    generate_text,
    word_ngrams,
)
from tests.support import to_multiset, index_by_key, final_plan, create_df
from waybill.llm import ngram_scores
from waybill.session import session_settings

CORPUS = [(n, generate_text(n % 30, 5 * n)) for n in range(40)] + EDGE_CASE_ROWS


def reference_backoff_scores(corpus, rows, order, own):
    """Compute per-word Stupid Backoff log scores directly from the definition. Use ``own=1`` for leave-one-out."""
    tokenized_texts = [reference_tokenize(text) for _, text in corpus]
    counts = Counter(
        ngram
        for words in tokenized_texts
        for size in range(1, order + 1)
        for ngram in word_ngrams(words, size)
    )
    counts[()] = sum(map(len, tokenized_texts))

    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] - own)
        return (
            (counts[ngram] - own) / (counts[ngram[:-1]] - own)
            if counts[ngram] > own
            else 0.4 * score_ngram(ngram[1:])
        )

    scores = defaultdict(list)
    for doc_id, text in rows:
        words = tuple(reference_tokenize(text))
        scores[doc_id] += [
            math.log(score_ngram(words[max(i + 1 - order, 0) : i + 1]))
            for i in range(len(words))
        ]
    return scores


def assert_scores(result_df, expected):
    scores_by_id = index_by_key(result_df, "doc_id")
    assert scores_by_id.keys() == expected.keys()
    for doc_id, log_scores in expected.items():
        perplexity = (
            pytest.approx(math.exp(-sum(log_scores) / len(log_scores)))
            if log_scores
            else None
        )
        assert scores_by_id[doc_id][1:] == (
            len(log_scores),
            pytest.approx(sum(log_scores), rel=1e-8),
            perplexity,
        )


def test_leave_one_out_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(
        ngram_scores,
        "PARTITION_BYTES",
        200_000 // spark.sparkContext.defaultParallelism,
    )
    docs = create_documents_df(spark, CORPUS)
    expected = reference_backoff_scores(CORPUS, CORPUS, 3, own=1)
    model = ngram_scores.fit(docs, leave_one_out=True, passes=2)
    result_dfs = [
        ngram_scores.score(docs, model, passes, frequent)
        for passes, frequent in [(2, 0), (1, 500), (1, 10**6)]
    ]
    assert_scores(result_dfs[0], expected)
    assert all(
        set(result_df.collect()) == set(result_dfs[0].collect())
        for result_df in result_dfs
    )


@pytest.mark.parametrize("order", [1, 4])
def test_new_document_scores_match_reference_across_ngram_orders(spark, order):
    rows = [
        (1, generate_text(3, 40)),
        (2, generate_text("unseen", 40)),
        (3, "unknown words only"),
        (4, None),
    ]
    model = ngram_scores.fit(create_documents_df(spark, CORPUS), order, passes=1)
    assert_scores(
        ngram_scores.score(create_documents_df(spark, rows), model, 1, 50),
        reference_backoff_scores(CORPUS, rows, order, own=0),
    )


def test_empty_tables_can_be_fitted_and_scored(spark):
    model = ngram_scores.fit(create_documents_df(spark, []), passes=1)
    assert ngram_scores.score(create_documents_df(spark, []), model, passes=1).isEmpty()
    assert_scores(
        ngram_scores.score(create_documents_df(spark, [(1, "word")]), model, passes=1),
        {1: [math.log(0.4)]},
    )


def test_join_distinguishes_hashes_with_same_low_32_bits(spark):
    rows = [
        (0, 7, 1, None, None),
        (0, 2**40 + 7, 2, None, None),
        (0, 7 - 2**40, 3, None, None),
    ]
    exploded_df = create_df(
        spark,
        "part int, gram bigint, doc_id bigint, n_words bigint, local_gain bigint",
        rows,
    )
    gains_df = create_df(
        spark, "part int, gram bigint, gain bigint", [(0, 7, 10), (0, 7 - 2**40, 30)]
    )
    assert to_multiset(ngram_scores._join_gains(exploded_df, gains_df)) == to_multiset(
        [(1, None, 10), (3, None, 30)]
    )


def test_join_reuses_existing_hash_partitioning(spark, monkeypatch):
    docs = create_documents_df(spark, CORPUS[:20])
    plans = []
    model = ngram_scores.fit(docs, order=1)
    monkeypatch.setattr(
        ngram_scores, "materialize", lambda df, _: plans.append(final_plan(df)) or df
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ngram_scores.score(docs, model, frequent=0)
    assert "ShuffledHashJoin" in plans[0] and "hashpartitioning(part" not in plans[0]
