import hashlib
import json
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df
from tests.support import to_multiset, create_df
from waybill.llm import bpe

EDGE_CASE_FRAGMENTS = [
    *"aAsé× .,!'\n\t1Σİß́  \x1c\x85<|>📦",
    "  ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
    ).map("".join),
    max_size=8,
)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    ids, counts = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]
    ] == expected
    assert tokenizer.decode(
        pa.array(expected, pa.list_(pa.int32()))
    ) == reference.decode_batch(expected, False)


@pytest.mark.parametrize("kind", ["word", "byte"])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_matches_reference_on_edge_case_texts(vocabularies, kind, texts):
    assert_matches_reference_tokenizer(vocabularies[kind], texts)


@pytest.mark.parametrize("kind", ["word", "byte"])
def test_matches_reference_on_repeated_pairs_and_latin_characters(vocabularies, kind):
    repeated_texts = [
        unit * count for unit in ("a", "ha", "!", " ", "lol") for count in range(40)
    ]
    assert_matches_reference_tokenizer(
        vocabularies[kind],
        repeated_texts + [f"{c} a{c}b {c}.\n{c} {c}" for c in map(chr, range(0x250))],
    )


def test_byte_level_round_trip_is_lossless(spark, vocabularies):
    tokenizer = vocabularies["byte"][0]
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    invalid_ids_df = create_df(
        spark, "doc_id bigint, ids array<int>", [(1, None), (2, [None, -1, 64, 10**6])]
    )
    assert to_multiset(bpe.decode(invalid_ids_df, tokenizer)) == to_multiset(
        [(1, ""), (2, "a")]
    )


def test_checksums_match_token_ids_and_decoded_text(spark, vocabularies):
    tokenizer, reference = vocabularies["word"]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    assert to_multiset(
        bpe.round_trip(create_documents_df(spark, EDGE_CASE_ROWS), tokenizer).drop(
            "ids"
        )
    ) == to_multiset(build_expected_row(*row) for row in EDGE_CASE_ROWS)
    assert bpe.round_trip(create_documents_df(spark, []), tokenizer).isEmpty()


def test_rejects_unsupported_pre_tokenizer(vocabularies, tmp_path):
    spec = json.loads(vocabularies["word"][1].to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer(str(tmp_path / "other.json"))
