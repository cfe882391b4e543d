import random
import re
import textwrap

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_tokenize,
    generate_text,
    word_ngrams,
)
from tests.support import assert_same_rows, index_by_key, final_plan
from waybill.llm.license_templates import LICENSE_TEXTS, load_license_texts
from waybill.llm.licenses import scan_licenses


def reference_dice_scores(text, template_bigrams):
    """Yield the Dice score of each span from the start of a run of template bigrams to the end of it or a later run."""
    bigrams = word_ngrams(reference_tokenize(text), 2)
    continues_sentence = [
        i > 0
        for sentence in re.split(r"[.\n]", text)
        for i in range(len(reference_tokenize(sentence)))
    ] + [False]
    starts = [
        i
        for i, bigram in enumerate(bigrams)
        if bigram in template_bigrams and template_bigrams.isdisjoint(bigrams[:i][-1:])
    ]
    ends = [
        i
        for i, bigram in enumerate(bigrams, 1)
        if bigram in template_bigrams and template_bigrams.isdisjoint(bigrams[i:][:1])
    ]
    for start, end in ((start, end) for start in starts for end in ends if start < end):
        span_bigrams = set(bigrams[start:end])
        extended_bigrams = set(
            bigrams[
                start - continues_sentence[start] : end + continues_sentence[end + 1]
            ]
        )
        yield 2 * len(span_bigrams & template_bigrams) / (
            max(len(span_bigrams), min(len(extended_bigrams), len(template_bigrams)))
            + len(template_bigrams)
        )


def test_dice_scores_match_brute_force(spark):
    rng = random.Random(2)
    templates = [
        (f"L{size:02}", generate_text(size % 3, size))
        for size in (2, 3, 5, 7, 10, 13, 16, 19, 25, 40)
    ]
    lines = [generate_text(rng.randrange(4), rng.randrange(60)) for _ in range(400)]
    rows = list(enumerate(map("\n".join, zip(lines[::2], lines[1::2]))))
    # Synthetic noise: drop the first word and insert filler words so that scores fall near the threshold.
    for doc_id in range(200, 400):
        words = [
            word + " x" * (rng.random() < 0.15)
            for word in rng.choice(templates)[1].split()[1:]
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(doc_id, 5), *words, generate_text(doc_id + 200, 5)]
                ),
            )
        )

    def find_best_match(text):
        template_bigram_sets = [
            (name, set(word_ngrams(reference_tokenize(template), 2)))
            for name, template in templates
        ]
        candidates = [
            (-dice, -len(t), name)
            for name, t in template_bigram_sets
            for dice in reference_dice_scores(text, t)
        ]
        negated_dice, _, name = min(candidates, default=(0, 0, None))
        passages = [
            set(word_ngrams(reference_tokenize(passage), 2))
            for passage in [text, *text.split("\n")]
        ]
        best_passage_dice = max(
            2 * len(p & t) / (len(p) + len(t))
            for p in passages
            for _, t in template_bigram_sets
        )
        assert best_passage_dice < 0.8 or -negated_dice >= best_passage_dice
        return (name, -negated_dice) if -negated_dice >= 0.8 else (None, None)

    results = (
        scan_licenses(create_documents_df(spark, rows), templates)
        .drop("licenses")
        .collect()
    )
    assert_same_rows(
        results, [(doc_id, *find_best_match(text)) for doc_id, text in rows]
    )
    assert 0.8 in {row.dice for row in results}


def test_detects_notices_headers_and_full_license_files(spark):
    texts = dict(LICENSE_TEXTS)
    header = textwrap.fill(
        texts["Apache-2.0"], 60, initial_indent="# ", subsequent_indent="# "
    )
    # The copyright holder is fictional.
    cases = {
        1: (
            f"{generate_text(1, 50)}\nRELEASED UNDER THE MIT LICENCE\n{generate_text(2, 50)}",
            ["MIT"],
        ),
        2: (f"{header}\n#\n# {generate_text(3, 50)}", ["Apache-2.0"]),
        3: (
            "Copyright (c) 2020 Nobody\n\n"
            + texts["BSD-3-Clause"].replace(". ", ".\n\n"),
            ["BSD-3-Clause"],
        ),
        4: (
            "Copyright 2001-2020 Nobody and friends. All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        5: (
            "Available under CC BY-NC 4.0\nLicensed under the GNU GPL version 2",
            ["CC-BY-NC-4.0", "GPL-2.0"],
        ),
        6: ("She applied for a driving license under the new rules", []),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()] * 2 + EDGE_CASE_ROWS
    result_df = scan_licenses(create_documents_df(spark, rows))
    results_by_id = index_by_key(result_df, "doc_id")
    assert {doc_id: row.licenses for doc_id, row in results_by_id.items()} == {
        doc_id: cases.get(doc_id, (None, []))[1] for doc_id, _ in rows
    }
    assert {row.dice for row in results_by_id.values()} == {1.0, None}
    plan = final_plan(result_df)
    assert plan.count("zip_with") == 1 and not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan
    )


def test_detects_license_at_any_position(spark):
    texts = dict(LICENSE_TEXTS)
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    # The copyright holder and the Kalomi License are fictional.
    cases = [
        ("Released under the MIT License. See LICENSE for details.", ["MIT"]),
        (
            f"{generate_text(3, 30_000)} released under the MIT License {suffix}",
            ["MIT"],
        ),
        ("Copyright 2020 Nobody, released under the MIT License", ["MIT"]),
        (f"{prefix}\n{textwrap.fill(texts['MIT'], 70)}\n{suffix}", ["MIT"]),
        (f"{textwrap.fill(texts['Apache-2.0'], 30)}\n{suffix}", ["Apache-2.0"]),
        (
            " ".join([prefix, texts["BSD-2-Clause"].replace(". ", ".\n\n"), suffix]),
            ["BSD-2-Clause"],
        ),
        (
            f"{texts['BSD-2-Clause']} {texts['BSD-3-Clause']}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        (
            "Licensed under the GNU GPL version 2 and available under the GNU GPL version 3",
            ["GPL-2.0", "GPL-3.0"],
        ),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1. " * 100,
            ["LGPL-2.1"],
        ),
        ("This project is licensed under the Kalomi License.", []),
        ("The proceeds were distributed under the terms of the will.", []),
    ]
    results = (
        scan_licenses(
            create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.licenses, row.dice) for row in results] == [
        (names, 1.0 if names else None) for _, names in cases
    ]


def test_full_license_texts_match_only_their_own_license(spark):
    texts = dict(load_license_texts())
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    } <= texts.keys()
    apache_terms = texts["Apache-2.0"].partition("APPENDIX")[0]
    # Synthetic noise: replace every 100th word.
    noisy_text = " ".join(
        word if n % 100 else "x" for n, word in enumerate(texts["LGPL-3.0"].split())
    )
    # A synthetic variant of a published license that differs only in its title.
    variant_text = texts["CC-BY-SA-4.0"].replace(
        "Attribution-ShareAlike 4.0", "Attribution-NonCommercial-ShareAlike 4.0"
    )
    embedded_text = f"{generate_text(1, 2000)} {apache_terms} {generate_text(2, 2000)}"
    cases = [
        *texts.items(),
        ("Apache-2.0", embedded_text),
        ("CC-BY-NC-SA-4.0", variant_text),
        ("LGPL-3.0", noisy_text),
    ]
    results = (
        scan_licenses(
            create_documents_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.licenses for row in results] == [[name] for name, _ in cases]
    assert {row.dice for row in results[:-1]} == {1.0} and 0.9 < results[-1].dice < 1


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert scan_licenses(
        create_documents_df(spark, [(1, "All rights reserved")]), []
    ).collect() == [(1, None, None, [])]
