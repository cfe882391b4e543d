import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)
from tests.support import to_multiset, data_dir, final_plan
from waybill.llm import quality_rules
from waybill.llm.corpus import read_table
from waybill.llm.queries import quality_verdicts

SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(word_ngrams(words, 8))
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_long_word_text(seed):
    return " ".join(word * 3 for word in generate_text(seed, 80).split())


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "📦#\r\n",
        " ",
        "\x1c",
        "<|>\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_ROWS
    quality_df = quality_rules.assess_quality(
        create_documents_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    )
    assert to_multiset(quality_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_uses_group_thresholds_with_fallback_for_small_groups(spark):
    baseline_rows = [(n, generate_text(n, 80), "en", "web") for n in range(400)]
    baseline_rows += [
        (n, generate_long_word_text(n), None, "web") for n in range(400, 500)
    ]
    cases = {
        -1: (generate_long_word_text(-1), "en", "web", ["word_length"]),
        -2: (generate_long_word_text(-1), None, "web", []),
        -3: (generate_text(-1, 80), None, "rare source", ["word_length"]),
        -4: (generate_long_word_text(-1), "rare language", None, ["word_length"]),
        -5: (
            generate_text(-1, 80).upper().replace(" ", "* "),
            "en",
            "web",
            ["symbols", "capitals"],
        ),
    }
    docs = create_documents_df(
        spark,
        baseline_rows + [(doc_id, *case[:3]) for doc_id, case in cases.items()],
        SCHEMA,
    )
    failures = {
        row.doc_id: row.failed_rules
        for row in quality_rules.assess_quality(docs).where("NOT kept").collect()
    }
    assert failures == {doc_id: case[3] for doc_id, case in cases.items() if case[3]}


def test_merged_histogram_thresholds_match_full_dataset_within_tolerance(spark):
    rows = [
        (
            n,
            " ".join(f"{'x' * (n // 4)}{word_index:02}" for word_index in range(30)),
            "en",
            "web",
        )
        for n in range(200)
    ]
    metrics_df = quality_rules.measure(create_documents_df(spark, rows, SCHEMA))
    partial_histograms = [
        quality_rules.build_signal_histograms(metrics_df.where(predicate))
        for predicate in ("doc_id < 70", "doc_id >= 70")
    ]
    merged_thresholds = quality_rules.compute_thresholds(
        partial_histograms[0].union(partial_histograms[1]), fence=1
    ).first()
    full_thresholds = quality_rules.compute_thresholds(
        quality_rules.build_signal_histograms(metrics_df), fence=1
    ).first()
    q1, q3 = np.quantile(
        [n // 4 + 2 for n in range(200)], [0.25, 0.75], method="inverted_cdf"
    )
    assert merged_thresholds == full_thresholds and full_thresholds.fences[
        "word_length"
    ].high == pytest.approx(2 * q3 - q1, rel=0.02)
    assert not re.search("Python|Pandas|Arrow", final_plan(metrics_df))


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.assess_quality(
        create_documents_df(spark, [], SCHEMA)
    ).isEmpty()


def test_predictions_agree_with_quality_labels(spark):
    corpus_dir = data_dir("sf0.01")
    labelled_df = quality_verdicts(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert (
        confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
