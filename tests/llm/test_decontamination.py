import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    generate_text,
    word_ngrams,
    with_extra_columns,
)
from tests.support import to_multiset
from waybill.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEMS = [
    (size, generate_text(f"item {size}", size))
    for size in (5, 6, 9, 14, 21, 36, 37, 70, 300)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "One"),
    (None, generate_text("no id", 20)),
    BENCHMARK_ITEMS[3],
    (4, BENCHMARK_ITEMS[3][1]),
]


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items, "item_id bigint, text string")


def shingles(text):
    words = reference_tokenize(text)
    return set(word_ngrams(words, min(len(words), 5) or 1))


def ngrams(text):
    words = reference_tokenize(text)
    return {ngram for size in range(1, 6) for ngram in word_ngrams(words, size)}


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(80, 10**6), (50, 200), (100, 10**6)]
)
def test_contamination_matches_brute_force(spark, percent, block_shingles):
    # Embed every prefix of each item from half to full length, so that some fall just below the threshold.
    prefixes = [
        " ".join(text.split()[:length])
        for size, text in BENCHMARK_ITEMS
        for length in range(size // 2, size + 1)
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {prefix.upper()}\n{generate_text(-n, 30)}")
        for n, prefix in enumerate(prefixes)
    ] + EDGE_CASE_ROWS
    items = [
        (item_id, shingles(text))
        for item_id, text in set(BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    ]
    expected = [
        (doc_id, item_id, len(doc_ngrams & item_shingles), len(item_shingles))
        for doc_id, doc_ngrams in [(doc_id, ngrams(text)) for doc_id, text in rows]
        for item_id, item_shingles in items
        if item_shingles
        and 100 * len(doc_ngrams & item_shingles) >= percent * len(item_shingles)
    ]
    input_dfs = create_documents_df(spark, rows), create_benchmark_df(
        spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    )
    matches_df = find_contamination(
        *input_dfs, percent / 100, block_shingles=block_shingles
    )
    assert to_multiset(matches_df.drop("text_hash", "containment")) == to_multiset(
        expected
    )


def test_detects_shortest_item_at_end_of_long_document(spark):
    contaminated_rows = [
        (1, f"{generate_text(1, 100_000)} “{BENCHMARK_ITEMS[0][1]}”"),
        (909, BENCHMARK_ITEMS[4][1].replace(" ", ",\n")),
        (None, BENCHMARK_ITEMS[5][1]),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert to_multiset(clean_df) == to_multiset(with_extra_columns(EDGE_CASE_ROWS))


def test_items_shorter_than_shingle_size_require_full_match(spark):
    items = [
        (1, "Fox"),
        (2, "red hen"),
        (3, "one two three"),
        (4, "up and then down"),
        (5, "?!"),
    ]
    matching_texts = [
        "fox",
        f"{generate_text(1, 500)} RED,\nhen",
        "one two three four five",
        "Up and then down!",
    ]
    non_matching_texts = [
        "foxes",
        "hen red",
        "one two",
        "three",
        "up and then not down",
        "?!",
    ]
    matches_df = find_contamination(
        create_documents_df(
            spark, list(enumerate(matching_texts + non_matching_texts, 1))
        ),
        create_benchmark_df(spark, items),
    )
    assert to_multiset(matches_df.drop("text_hash")) == to_multiset(
        (n, n, 1, 1, 1.0) for n in range(1, 5)
    )


def test_empty_tables_have_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).isEmpty()
