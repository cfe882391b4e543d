"""Tests for secret scanning. All credentials are fake; the keys are random bytes wrapped in a valid structure."""

import base64
import hashlib
import json
import random
import textwrap

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, with_extra_columns
from tests.support import to_multiset, create_df
from waybill.llm.queries import secret_findings
from waybill.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

random_bytes = random.Random(5).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(4, "big").lstrip(b"\0")
    return (
        bytes(
            [tag, len(content)]
            if len(content) < 128
            else [tag, 128 + len(length_bytes), *length_bytes]
        )
        + content
    )


def encode_ssh_fields(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def extract_secrets(text):
    return [
        (kind, text[start + label_length : end])
        for kind, start, end, label_length in find_secrets(text)
    ]


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5))
RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *[encode_der(2, random_bytes(size)) for size in (129, 3, 128, 65, 65, 64, 64, 64)],
)
PRIVATE_KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, random_bytes(size)) for size in (129, 21, 128, 128, 20)],
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM_IDENTIFIER, encode_der(4, RSA_KEY)
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30, encode_der(6, random_bytes(9)), encode_der(0x30, ALGORITHM_IDENTIFIER)
        ),
        encode_der(4, random_bytes(200)),
    ),
    "key_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0xA0, encode_der(4, random_bytes(300))),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(random_bytes(51), random_bytes(136)),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(140)))
CERTIFICATE = encode_der(
    0x30,
    encode_der(0x30, encode_der(2, random_bytes(8)), ALGORITHM_IDENTIFIER, PUBLIC_KEY),
    ALGORITHM_IDENTIFIER,
    encode_der(3, random_bytes(129)),
)


def test_plaintext_patterns_require_minimum_value_length():
    text = f"📦 API_Key' :  'abc.def' token=short paſſword=abcdefg AKIA{'A' * 15} AKIA{'B' * 16} {'c' * 23} {'d' * 24}"
    assert extract_secrets(text) == [
        ("assign", "abc.def"),
        ("access", "AKIA" + "B" * 16),
        ("hex", "d" * 24),
    ]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
@pytest.mark.parametrize("line_break", ["", " ", "\n", "\r\n    ", "\\n"])
def test_detects_keys_regardless_of_line_wrapping(kind, line_break):
    body = line_break.join(textwrap.wrap(b64(PRIVATE_KEYS[kind]), 64))
    assert extract_secrets(
        (line_break or " ").join(["-----BEGIN KEY-----", body, "-----END KEY-----"])
    ) == [(kind, body)]
    assert extract_secrets(f"-----BEGIN KEY-----{body}-----END KEY-----") == [
        (kind, body)
    ]
    assert extract_secrets(f"{'X' * 30}\n{body}\nRegards") == [(kind, body)]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_hex_keys_and_ignores_corrupted_keys(kind):
    assert extract_secrets(f"key {PRIVATE_KEYS[kind].hex()}.") == [
        ("hex", PRIVATE_KEYS[kind].hex()),
        (kind, PRIVATE_KEYS[kind].hex()),
    ]
    assert (kind, PRIVATE_KEYS[kind].hex().upper()) in extract_secrets(
        PRIVATE_KEYS[kind].hex().upper()
    )
    assert not extract_secrets(b64(PRIVATE_KEYS[kind][:-3])) and not extract_secrets(
        b64(PRIVATE_KEYS[kind][:9] + PRIVATE_KEYS[kind][10:] + b"\0")
    )


@pytest.mark.parametrize(
    "data",
    [
        PUBLIC_KEY,
        CERTIFICATE,
        random_bytes(3000),
        b"0" + random_bytes(300),
        b"\x30\x7e" * 300,
    ],
)
def test_ignores_data_without_private_keys(data):
    assert not extract_secrets(b64(data))


def test_jwt_requires_signature_length_matching_header_algorithm():
    valid_tokens = [
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"kid": "1", "alg": "RS256"}, 256),
    ]
    invalid_tokens = [make_jwt({"alg": "HS256"}, 40)]
    invalid_tokens += [
        make_jwt(header, 32)
        for header in ({"alg": "none"}, {"alg": ["HS256"]}, {"type": 1234})
    ]
    assert extract_secrets(". ".join(valid_tokens + invalid_tokens)) == [
        ("signed_token", token) for token in valid_tokens
    ]


def test_detects_credentials_in_encoded_text():
    for encoded_secret in (
        b64(b"user: me\npassword: not-real"),
        b64(b64(RSA_KEY).encode()),
        b"secret=abcdefgh".hex().upper(),
    ):
        for text in (
            f"data: {encoded_secret}",
            f"see {encoded_secret} there",
            f"{'z' * 25} {encoded_secret} there",
        ):
            assert extract_secrets(text) == [("encoded_secret", encoded_secret)]
    assert not extract_secrets(b64(b"nothing to see in this sentence"))


@pytest.mark.parametrize("encode", [b64, lambda data: data.hex().upper()])
def test_detects_large_keys(encode):
    large_keys = {
        "key_store": encode_der(
            0x30,
            encode_der(2, b"\3"),
            encode_der(
                0x30,
                encode_der(6, random_bytes(9)),
                encode_der(0xA0, encode_der(4, random_bytes(300_000))),
            ),
        ),
        "openssh_key": PRIVATE_KEYS["openssh_key"][:-140]
        + encode_ssh_fields(random_bytes(300_000)),
    }
    for kind, key in large_keys.items():
        assert (kind, encode(key)) in extract_secrets(f"key {encode(key)} end")
        assert kind not in dict(extract_secrets(encode(key[:-3])))


@pytest.mark.parametrize(
    "inner, kinds",
    [("password: not-real", ["encoded_secret"]), ("nothing to see in here", [])],
)
def test_decodes_deeply_nested_base64(inner, kinds):
    for _ in range(25):
        inner = base64.encodebytes(inner.encode()).decode()
    assert [span.kind for span in find_secrets(inner)] == kinds


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [(1, f'é token = "{"a" * 40}.tail" and {b64(RSA_KEY)} end'), *EDGE_CASE_ROWS]
    expected = [
        (1, 'é token = "[REDACTED]" and [REDACTED] end'),
        *EDGE_CASE_ROWS[:6],
        (907, "[REDACTED]"),
        *EDGE_CASE_ROWS[7:],
    ]
    redacted_df = redact_secrets(create_documents_df(spark, rows))
    assert to_multiset(redacted_df) == to_multiset(with_extra_columns(expected))
    assert [row.spans for row in scan_secrets(redacted_df).collect()] == [[]] * len(
        rows
    )
    assert (
        redact_secrets(create_documents_df(spark, [])).isEmpty()
        and scan_secrets(create_documents_df(spark, [])).isEmpty()
    )


def test_report_orders_spans_by_start_and_kind(spark, tmp_path):
    text = f"📦 token={'a' * 24} {b64(PRIVATE_KEYS['ec_key'])}"
    create_df(
        spark, "doc_id bigint, text string", [(1, text), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    plaintext_spans = "assign:2:32,hex:8:32"
    assert to_multiset(secret_findings(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(plaintext_spans.encode()).hexdigest(),
                f"{plaintext_spans},ec_key:33:{len(text)}",
            ),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ]
    )
