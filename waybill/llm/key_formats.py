"""Distinguish private keys and signed tokens from other high-entropy bytes by parsing their encodings."""

import json
import re

# DER tags and their symbols in the structure patterns below.
INTEGER = 0x02
BIT_STRING = 0x03
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
_TAG_SYMBOLS = {INTEGER: "i", BIT_STRING: "b", OCTET_STRING: "s", OBJECT_ID: "o"}
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# Private key structures for PKCS #1, traditional DSA, SEC 1, PKCS #8 (plain and encrypted) and PKCS #12.
# Parentheses denote a sequence, brackets any other constructed type, and v a version number. Certificates and public
# keys don't match these patterns.
KEY_STRUCTURE_PATTERNS = {
    "rsa_key": r"\(v[iv]{8}(\(.*\))?\)",
    "dsa_key": r"\(v[iv]{5}\)",
    "ec_key": r"\(vs(\[.*\])?\)",
    "pkcs8_key": r"\(v\(o.*\)s(\[.*\])?x?\)",
    "encrypted_key": r"\(\(o\(.*\)\)s\)",
    "key_store": r"\(v\(o\[s\]\)(\(.*\))?\)",
}

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 1025)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size of a private key at the start of ``data``, if all its nested lengths are consistent."""
    end = declared_size(data)
    if end > len(data):
        return None
    if data.startswith(OPENSSH_MAGIC):
        return "openssh_key", end
    try:
        structure, _ = _parse_der_structure(data, 0, end, _MAX_NESTING)
    except ValueError:
        return None
    return next(
        (
            (kind, end)
            for kind, pattern in KEY_STRUCTURE_PATTERNS.items()
            if re.fullmatch(pattern, structure)
        ),
        None,
    )


def declared_size(data: bytes) -> int:
    """Return the declared size of a key at the start of ``data``. A result above ``len(data)`` is a lower bound."""
    return (
        _find_openssh_end(data)
        if data.startswith(OPENSSH_MAGIC)
        else _der_content_bounds(data, 0)[1]
    )


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object naming a signing algorithm that matches the signature's length."""
    try:
        return len(signature) in SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _der_content_bounds(data: bytes, start: int) -> tuple[int, int]:
    """Return the content start and end offsets declared by the header of the DER element at ``start``."""
    length_byte = int.from_bytes(data[start + 1 : start + 2], "big")
    if length_byte < 0x80:
        return start + 2, start + 2 + length_byte
    content_start = start + 2 + length_byte - 0x80
    return content_start, content_start + int.from_bytes(
        data[start + 2 : content_start], "big"
    )


def _parse_der_structure(
    data: bytes, start: int, limit: int, max_depth: int
) -> tuple[str, int]:
    """Return the structure string and end offset of the DER element at ``start``, which must end by ``limit``."""
    if start + 2 > limit or not max_depth:
        raise ValueError("no element here")
    offset, end = _der_content_bounds(data, start)
    tag, size = data[start], end - offset
    if size < 0x80 <= data[start + 1]:
        raise ValueError("a length in other than its shortest form")
    if end > limit:
        raise ValueError("an element that overruns its container")
    if not tag & _CONSTRUCTED:
        return (
            "v"
            if tag == INTEGER and size == 1 and data[offset] <= 3
            else _TAG_SYMBOLS.get(tag, "x")
        ), end
    children = []
    while offset < end:
        child, offset = _parse_der_structure(data, offset, end, max_depth - 1)
        children.append(child)
    return ("({})" if tag == SEQUENCE else "[{}]").format("".join(children)), end


def _find_openssh_end(data: bytes) -> int:
    """Find the key's end offset by skipping the cipher, KDF name, KDF options, public keys and private section."""

    def read_uint32(offset: int) -> int:
        return int.from_bytes(data[offset : offset + 4], "big")

    def skip_fields(offset: int, n_fields: int) -> int:
        for _ in range(n_fields):
            if offset > len(data):
                break
            offset += 4 + read_uint32(offset)
        return offset

    offset = skip_fields(len(OPENSSH_MAGIC), 3)
    return skip_fields(offset + 4, read_uint32(offset) + 1)
