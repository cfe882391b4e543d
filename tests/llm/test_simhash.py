import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    word_ngrams,
    with_extra_columns,
)
from tests.support import to_multiset, create_df
from waybill.llm import simhash


def reference_simhash(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in word_ngrams(words, min(4, len(words)))
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    variant_rows = [(n, generate_text(n % 4, 400 + n)) for n in range(60) if n % 5]
    variant_rows += [
        (n, f"{generate_text(n % 4, 400)} {generate_text(n, n % 7)}".upper())
        for n in range(0, 60, 5)
    ]
    fingerprint_rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in variant_rows + EDGE_CASE_ROWS
    ]
    fingerprints = {fingerprint for _, fingerprint in fingerprint_rows}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert max(map(len, components.values())) > 3

    def build_expected_row(doc_id, fingerprint):
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprint_rows
            if other_fingerprint in components[fingerprint]
        ]
        return (
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )

    groups_df = simhash.find_near_duplicate_groups(
        create_documents_df(spark, variant_rows + EDGE_CASE_ROWS)
    )
    assert to_multiset(groups_df) == to_multiset(
        build_expected_row(*row) for row in fingerprint_rows
    )


@pytest.mark.parametrize(
    ("table_size", "distance"), [(1, 4), (10**8, 4), (10**11, 4), (1, 0), (10**8, 7)]
)
def test_spanning_edges_preserve_components_across_segment_plans(
    spark, table_size, distance
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(400):
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(52, 64)]), rng.randint(1, distance + 2)
        )
        fingerprints.add(
            (rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bits_to_flip))
            % 2**64
            - 2**63
            ^ -(2**63)
        )
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df,
        simhash.plan_segments(table_size, distance),
        distance,
        block_size=8,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_spanning_edges_are_sparse_for_dense_component(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    edges = simhash.find_spanning_edges(
        fingerprints_df, simhash.plan_segments(1024, 4), 4
    ).collect()
    assert len(set(find_connected_components(range(1024), edges).values())) == 1
    assert len(edges) < len(find_near_duplicate_pairs(range(1024), 4)) / 10


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("original", 2000)
    duplicate_rows = [
        (None, text),
        (7, text + " more"),
        (5, text),
        (5, text),
        (6, text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + EDGE_CASE_ROWS)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_extra_columns({(5, text), *EDGE_CASE_ROWS[:1], *EDGE_CASE_ROWS[3:-1]})
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
