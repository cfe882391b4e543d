import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, create_df
from waybill.llm.corpus import SCHEMAS, read_table
from waybill.sources.scratch import materialize

BENCHMARK_TEXT = generate_text("benchmark item", 30)

# The insult and the password are synthetic test data.
CLEAN_ROWS = [(n, generate_text(n, 300)) for n in range(60)]
TOXIC_ROWS = [(100 + n, f"{generate_text(-n, 50)} grubbix") for n in range(1, 20)]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, CLEAN_ROWS[1][1].replace("k", "K").replace(" ", "\n")),
]
CONTAMINATED_ROW = (300, f"{generate_text(300, 500)} {BENCHMARK_TEXT}")
SECRET_ROW = (400, "log in with password=not-a-real-one please")


def write_corpus(spark, corpus_dir, rows):
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
        ],
        "labels": [
            (doc_id, 1, int(doc_id > 100)) for doc_id, _ in rows if doc_id in range(115)
        ],
        "benchmark": [(1, BENCHMARK_TEXT)] if rows else [],
    }
    for table, table_rows in tables.items():
        create_df(spark, SCHEMAS[table], table_rows).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_only_expected_rows(spark, vocabularies, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            SECRET_ROW,
            *EDGE_CASE_ROWS,
        ],
    )
    docs = read_table(spark, corpus_dir, "documents")
    edge_case_duplicates = [*EDGE_CASE_ROWS[1:3], EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[-1]]
    for (name, stage), affected_rows in zip(
        corpus_pipeline.STAGES,
        [
            TOXIC_ROWS,
            DUPLICATE_ROWS + edge_case_duplicates,
            [CONTAMINATED_ROW],
            [SECRET_ROW, EDGE_CASE_ROWS[6]],
        ],
    ):
        output_df = materialize(stage(spark, docs, corpus_dir), name)
        assert output_df.dtypes == docs.dtypes
        assert to_multiset(docs["doc_id", "text"]) - to_multiset(
            output_df["doc_id", "text"]
        ) == to_multiset(affected_rows)
        docs = output_df
    redacted_text = "log in with password=[REDACTED] please"
    assert docs.filter("doc_id = 400").collect() == [
        (400, redacted_text, None, "web", len(redacted_text))
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert encoded_df.count() == docs.count()
    assert (
        encoded_df.filter("doc_id = 400").first().ids
        == vocabularies["word"][1].encode(redacted_text).ids
    )


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS[:3]])
def test_pipeline_encodes_all_clean_documents(spark, tmp_path, rows):
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert to_multiset(encoded_df.select("doc_id")) == to_multiset(
        row[:1] for row in rows
    )
