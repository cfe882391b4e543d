import math

import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, index_by_key, data_dir
from waybill.llm import toxicity
from waybill.llm.corpus import read_table
from waybill.llm.queries import toxicity_scores

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults: one stem with varying suffixes, and a bigram whose words are non-toxic on their own.
INSULTS = [
    *(f"you grubbix{suffix}" for suffix in "abcdefghij"),
    *["rotten turnip"] * 10,
]


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [
        (n, f"{generate_text(n, 40)} you rotten {generate_text(-n, 40)} turnip")
        for n in range(200)
    ]
    toxic_rows = [
        (200 + n, f"{generate_text(n, 30)} {insult} {generate_text(-n, 30)}")
        for n, insult in enumerate(INSULTS * 2)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows + toxic_rows]
    edge_case_labels = [
        (None, 1),
        (901, 0),
        (902, None),
        (906, 0),
        (908, 0),
        (908, 0),
        (909, 0),
        (200, 0),
        (5000, 1),
    ]
    return toxicity.train(
        create_documents_df(spark, clean_rows + toxic_rows + EDGE_CASE_ROWS),
        create_documents_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    insults = ["📦 You GRUBBIXOID! ", "What a rotten turnip.\n"]
    text = f"{generate_text(1, 20_000)}. {insults[0]}A turnip, rotten. {insults[1]}{generate_text(2, 20)}"
    result = toxicity.score(create_documents_df(spark, [(1, text)]), model).first()
    assert (
        result.score > 0.99
        and [text[span.start : span.end] for span in result.offending] == insults
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = toxicity.ToxicityModel(model.features, model.weights, -1.5, model.leak)
    sentences = ["One. ", "Two. ", "Three. ", "Four"]
    non_toxic_prob = math.prod(
        1 / (1 + math.exp(logit))
        for logit in [*weak_model.sentence_odds(pa.array(sentences)), weak_model.leak]
    )
    result = toxicity.score(
        create_documents_df(spark, [(1, "".join(sentences))]), weak_model
    ).first()
    assert (
        result.score == pytest.approx(1 - non_toxic_prob)
        and result.score > 0.5 > result.offending[0].score
    )


def test_only_toxic_rows_are_dropped(spark, model):
    docs = create_documents_df(
        spark, [(None, INSULTS[0]), (909, INSULTS[-1]), *EDGE_CASE_ROWS]
    )
    assert to_multiset(toxicity.drop_toxic(docs, model)) == to_multiset(
        with_extra_columns(EDGE_CASE_ROWS)
    )
    assert (
        toxicity.score(docs, model).filter("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 2
    )
    assert toxicity.score(create_documents_df(spark, []), model).isEmpty()


def test_common_words_get_no_weight_with_balanced_classes(spark):
    rows = [(n, generate_text(n, 40) + " grubbix" * (n % 2)) for n in range(100)]
    balanced_model = toxicity.train(
        create_documents_df(spark, rows),
        create_documents_df(spark, [(n, n % 2) for n in range(80)], LABELS_SCHEMA),
    )
    assert to_multiset(
        toxicity.drop_toxic(create_documents_df(spark, rows), balanced_model)
    ) == to_multiset(with_extra_columns(rows[::2]))


def test_model_trained_on_empty_data_drops_no_rows(spark):
    empty_model = toxicity.train(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.drop_toxic(
        create_documents_df(spark, EDGE_CASE_ROWS), empty_model
    ).count() == len(EDGE_CASE_ROWS)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    corpus_dir = data_dir("sf0.1")
    labels_df = read_table(spark, corpus_dir, "labels")
    scores_by_id = index_by_key(toxicity_scores(spark, corpus_dir), "doc_id")
    confusion_matrix = to_multiset(
        (row.toxic, scores_by_id[row.doc_id].predicted)
        for row in labels_df.collect()
        if scores_by_id[row.doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] > 7 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flip_held_out_expr = (
        "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert index_by_key(toxicity_scores(spark, str(tmp_path)), "doc_id") == scores_by_id
