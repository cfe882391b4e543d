"""Detect and redact credentials in text.

Matches of the three plaintext patterns are always reported. Other base64 or hex runs are only candidates: they are
decoded and reported if the bytes parse as a private key or a signed token, or are text containing a credential.
Images, certificates and public keys do not qualify.
"""

import base64
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import document_id, map_slices, apply_text_udf, sanitize_text
from waybill.llm.key_formats import declared_size, is_signed_jwt, detect_private_key

REDACTION = "[REDACTED]"

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Maps each plaintext secret kind to (pattern, minimum secret length). Capture group 1 is the secret.
PLAINTEXT_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?:{_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Encoded data may be line-wrapped, with arbitrary whitespace after each full line.
_ENCODED_RUN = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{20,}}(?:(?<={_BASE64_CHAR}{{20}})\s+{_BASE64_CHAR}+)*={{0,2}}"
)
_ENCODED_LINE = re.compile(rf"{_BASE64_CHAR}+=*")
# Prefixes of a DER sequence or an OpenSSH key in each encoding.
_BASE64_OPENING = re.compile("M[A-I]|b3BlbnNzaC1r")
_HEX_OPENING = re.compile("30|6[fF]70656[eE]")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{14,})\.[\w-]*\.([\w-]{43,}))", re.A
)

# Matches every text that has a finding, so a linear-time regex engine can prefilter a whole batch in one pass.
_PREFILTER_PATTERN = rf"""(?i:{_KEYWORDS})["']? *[:=]|{_BASE64_CHAR}{{20}}"""

# Enough bytes to identify a key's format and read its first length field.
_HEADER_BYTES = 16


class Span(NamedTuple):
    """The location of a finding in its text, as code point offsets with an exclusive end.

    An assignment's span starts at the variable name. ``label`` is the length of that non-secret prefix.
    """

    kind: str
    start: int
    end: int
    label: int = 0


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found by :func:`find_secrets` for each row of ``docs``.

    Texts are scanned in full regardless of length; null or empty texts have no spans. Null and duplicate ids are passed
    through, other columns are ignored, and empty input returns no rows. Does not shuffle.
    """

    def scan_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        return ids, [
            find_secrets(text) if text else [] for text in _prefilter_texts(texts)
        ]

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, label: bigint>>"
    return map_slices(docs.select(document_id(), sanitize_text()), scan_batch, schema)


def redact_secrets(docs: DataFrame, replacement: str = REDACTION) -> DataFrame:
    """Redact secrets in ``text``, keeping all rows and columns. Null texts and texts without secrets are unchanged."""

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [text and _redact(text, replacement) for text in _prefilter_texts(texts)]

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact_batch, "string"), "text")
    )


def find_secrets(text: str) -> list[Span]:
    """Return secret spans sorted by start offset. Different kinds may overlap; plaintext matches sort first on ties.

    Supports keys of any size and any depth of nested encoding.
    """
    return _find_secrets_cached(text, {})


def _find_secrets_cached(text: str, cache: dict[str, bool]) -> list[Span]:
    """Find secrets, caching results by encoded string. Without ``cache``, each encoding layer could double the work."""
    spans = [
        Span(kind, *match.span(), match.start(1) - match.start())
        for kind, (pattern, min_length) in PLAINTEXT_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    # Replace escaped line breaks and PEM delimiter dashes with spaces so they aren't mistaken for encoded data.
    unescaped = re.sub(r"\\[rn]|-{5,}", lambda separator: " " * len(separator[0]), text)
    for match in _JWT_PATTERN.finditer(unescaped):
        if is_signed_jwt(_from_base64(match[1]), _from_base64(match[2])):
            spans.append(Span("signed_token", match.start(), match.end(2)))
    for run in _ENCODED_RUN.finditer(unescaped):
        spans += _find_encoded_secrets(
            list(_ENCODED_LINE.finditer(unescaped, *run.span())), cache
        )
    return sorted(spans, key=lambda span: span.start)


def _find_encoded_secrets(
    lines: list[re.Match], cache: dict[str, bool]
) -> Iterator[Span]:
    """Yield the secrets in consecutive encoded lines. A key may start on any line and declares its own length."""
    digits = "".join(line[0] for line in lines)
    offsets = [0, *accumulate(len(line[0]) for line in lines)]
    line_idx, found_key = 0, False
    while line_idx < len(lines):
        key = _match_encoded_key(digits, offsets[line_idx])
        if key:
            kind, length = key
            last_idx = (
                min(bisect_left(offsets, offsets[line_idx] + length), len(lines)) - 1
            )
            yield Span(kind, lines[line_idx].start(), lines[last_idx].end())
            line_idx, found_key = last_idx, True
        line_idx += 1
    if not found_key:
        yield from _find_encoded_credentials(lines, cache)


def _find_encoded_credentials(
    lines: list[re.Match], cache: dict[str, bool]
) -> list[Span]:
    """Return the spans of encoded text that contains a credential.

    Text has no length field, so the last line may just be the next word, or the lines may be unrelated values. Tries
    all lines together, then all but the last, then each line separately.
    """

    def contains_secret(candidate_lines: list[re.Match]) -> bool:
        digits = "".join(line[0] for line in candidate_lines)
        if digits not in cache:
            decode = _from_hex if re.fullmatch("[0-9a-fA-F]+", digits) else _from_base64
            cache[digits] = _has_credential(decode(digits), cache)
        return cache[digits]

    wrapped = next(filter(contains_secret, [lines, lines[:-1]]), None)
    secrets = (
        [wrapped]
        if wrapped
        else [[line] for line in lines if len(lines) > 1 and contains_secret([line])]
    )
    return [
        Span("encoded_secret", secret_lines[0].start(), secret_lines[-1].end())
        for secret_lines in secrets
    ]


def _match_encoded_key(digits: str, start: int) -> tuple[str, int] | None:
    """Return the kind and encoded length of the private key at offset ``start``, or None if there is no key."""
    for prefix, decode, bits_per_char in (
        (_BASE64_OPENING, _from_base64, 6),
        (_HEX_OPENING, _from_hex, 4),
    ):
        key = prefix.match(digits, start) and detect_private_key(
            _decode_declared_bytes(digits, start, decode, bits_per_char)
        )
        if key:
            return key[0], math.ceil(8 * key[1] / bits_per_char)
    return None


def _decode_declared_bytes(
    digits: str, start: int, decode: Callable[[str], bytes], bits_per_char: int
) -> bytes:
    """Decode from ``start`` in doubling steps until the declared size is reached or the input cannot supply it."""
    data, required_bytes = b"", _HEADER_BYTES
    while len(data) < required_bytes <= (len(digits) - start) * bits_per_char // 8:
        data = decode(digits[start : start + 2 * 8 * required_bytes // bits_per_char])
        if len(data) < required_bytes:
            break
        required_bytes = declared_size(data)
    return data


def _has_credential(data: bytes, cache: dict[str, bool]) -> bool:
    """Check for a credential in UTF-8 bytes. A bare hex match in decoded data is too weak a signal to count."""
    try:
        return any(
            span.kind != "hex" for span in _find_secrets_cached(data.decode(), cache)
        )
    except UnicodeDecodeError:
        return False


def _from_base64(digits: str) -> bytes:
    digits = digits.rstrip("=")
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _from_hex(digits: str) -> bytes:
    prefix_length = re.match("[0-9a-fA-F]*", digits).end()
    return bytes.fromhex(digits[: prefix_length - prefix_length % 2])


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that cannot contain a secret with None."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact(text: str, replacement: str) -> str | None:
    parts, cursor = [], 0
    for start, end in sorted(
        (span.start + span.label, span.end) for span in find_secrets(text)
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
