"""Corpus-scale byte-pair encoding (BPE) and decoding, with merges vectorised across words.

Each task splits its texts into words and encodes each distinct word once. The symbols of all words are stored in one
flat array. On each iteration, every word merges its lowest-ranked pair, and the ranks of the new pairs are looked up by
binary search over the sorted keys of all known pairs.

Vocabularies are loaded from ``tokenizer.json`` files, and token ids match those of the ``tokenizers`` package. Only the
normalisation and pre-tokenization of chunks other than plain Latin words is delegated to that package, because the
result depends on the version of its Unicode tables.
"""

import hashlib
import json
import re
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    cut_lists,
    to_byte_buffers,
    flatten_lists,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
)
from waybill.llm.corpus import document_id, map_slices, sanitize_text
from waybill.llm.words import make_byte_matcher

# Larger batches benefit more from word deduplication, but need more memory per task.
ENCODING_BYTES = 8 * 2**20

# Split pattern for vocabularies that drop whitespace. Byte-level ones attach a space to the following word.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_is_letter = make_byte_matcher(string.ascii_letters)
_is_visible = make_byte_matcher(
    string.ascii_letters + string.digits + string.punctuation
)
_SYMBOLS_PER_BATCH = 2**17


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and non-printable bytes use consecutive code points from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


_CHAR_TO_BYTE = _build_byte_alphabet()
_TO_LATIN_1 = str.maketrans(_CHAR_TO_BYTE)


class MergeRules:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        left, right, self._merged = rules.T
        self._no_rank = len(rules)
        producer_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self._merged, np.arange(len(rules)))
        if (
            np.maximum(producer_ranks[left], producer_ranks[right])
            >= np.arange(len(rules))
        ).any():
            raise ValueError(
                "a merge must rank after the merges that make its two parts"
            )
        keys = self._key(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of non-empty words until no rule applies. Return the token ids and per-word counts."""
        result = np.full(len(symbols), -1, np.int32)
        word_idx = parent_indices(sizes)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[sizes_to_offsets(sizes)[1:] - 1] = self._no_rank
        while len(symbols):
            offsets = sizes_to_offsets(sizes)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks != self._no_rank
            done_idx = np.flatnonzero(~is_active)
            result[positions[done_idx]] = symbols[done_idx]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[merge_idx], is_active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[
                min_ranks != self._no_rank
            ]
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]

            ranks[sizes_to_offsets(sizes)[1:] - 1] = self._no_rank
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
        token_idx = np.flatnonzero(result >= 0)
        return result[token_idx], np.bincount(word_idx[token_idx])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._key(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self._keys, keys)
        return self._ranks[np.where(self._keys[key_idx] == keys, key_idx, -1)].take(
            pairs.indices.to_numpy()
        )

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Unsupported files raise ``ValueError``."""

    def __init__(self, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._lowers, self._drops_space = _parse_preprocessing_options(spec)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)"
        )

        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._inner_ids = np.array(
            [vocabulary[character] for character in _CHAR_TO_BYTE], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[character + suffix] for character in _CHAR_TO_BYTE], np.int32
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeRules(np.array(rules, np.int32).reshape(-1, 3))

        to_bytes, self._separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            id_: to_bytes(token)
            for token, id_ in vocabulary.items()
            if token not in self.special_ids
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self.special_ids.items()}
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self.size)]
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the token count of each text."""
        chunks, text_offsets = self._chunks(texts)
        distinct = chunks.dictionary_encode()
        ids, starts, sizes = self._encode_chunks(distinct.dictionary)
        chunk_idx = distinct.indices.to_numpy()
        starts, sizes = starts.take(chunk_idx), sizes.take(chunk_idx)
        batches = [
            ids[concat_ranges(starts[batch], sizes[batch])]
            for batch in iter_batch_slices(sizes, _SYMBOLS_PER_BATCH)
        ]
        return np.concatenate([ids[:0], *batches]), np.diff(
            sizes_to_offsets(sizes)[text_offsets]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. If the vocabulary has no decoder, join its tokens with spaces."""
        texts = []
        for batch in iter_batch_slices(flatten_lists(ids)[1], _SYMBOLS_PER_BATCH):
            flat_ids, sizes = flatten_lists(ids[batch])
            joined = pc.binary_join(
                cut_lists(self._spellings.take(flat_ids), sizes),
                pa.scalar(self._separator),
            )
            texts += [text.decode(errors="replace") for text in joined.to_pylist()]
        return texts

    def _chunks(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split around special tokens and at word boundaries that adjacent Latin characters make unambiguous."""
        data, offsets = to_byte_buffers(texts)
        is_letter = _latin_letter_mask(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_visible = is_letter | _is_visible(data)
        is_single_newline = (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
        is_boundary[1:-2] = is_single_newline | (data[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[2:-1] |= is_single_newline
        is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
        for start, end in pairwise(offsets.tolist()):
            for match in self._special.finditer(data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[[*match.span()]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_chunks(
        self, chunks: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each chunk's start offset and token count."""
        special_idx = (
            pc.index_in(chunks, pa.array([*self.special_ids], pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_latin = pc.match_substring_regex(chunks, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        ) & (special_idx < 0)
        needs_split = ~is_latin & (special_idx < 0)
        words = (
            pc.utf8_lower(chunks.filter(is_latin))
            if self._lowers
            else chunks.filter(is_latin)
        )
        words = (pc.ascii_ltrim(words, " ") if self._drops_space else words).cast(
            pa.binary()
        )
        splits = pa.array(
            map(self._split, chunks.filter(needs_split).to_pylist()),
            pa.list_(pa.binary()),
        )
        ids, counts = self._encode_words(pa.concat_arrays([words, splits.flatten()]))

        offsets = sizes_to_offsets(counts)[
            np.concatenate(
                [np.arange(len(words)), len(words) + splits.offsets.to_numpy()]
            )
        ]
        encoded_idx = np.concatenate(
            [np.flatnonzero(is_latin), np.flatnonzero(needs_split)]
        )
        starts = len(ids) + special_idx
        sizes = np.ones(len(chunks), np.int32)
        starts[encoded_idx], sizes[encoded_idx] = offsets[:-1], np.diff(offsets)
        return (
            np.concatenate([ids, np.array([*self.special_ids.values()], np.int32)]),
            starts,
            sizes,
        )

    def _split(self, chunk: str) -> list[bytes]:
        normalized = (
            self._normalizer.normalize_str(chunk) if self._normalizer else chunk
        )
        return [
            _token_to_bytes(word)
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        distinct, encoded = words.dictionary_encode(), []
        for batch in iter_batch_slices(
            pc.binary_length(distinct.dictionary).to_numpy(), _SYMBOLS_PER_BATCH
        ):
            data, offsets = to_byte_buffers(distinct.dictionary[batch])
            symbols = self._inner_ids.take(data)
            last_idx = offsets[1:] - 1
            symbols[last_idx] = self._final_ids[data[last_idx]]
            encoded.append(cut_lists(*self._merges.apply(symbols, np.diff(offsets))))
        return flatten_lists(
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(distinct.indices)
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row of ``docs`` into ``doc_id``, ``n_tokens`` and ``ids``, without adding special tokens.

    Null or empty texts produce no tokens, and long texts aren't truncated. Null and duplicate document ids are
    preserved, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        ids, counts = tokenizer.encode(texts)
        return doc_ids, counts, cut_lists(ids, counts)

    schema = "doc_id bigint, n_tokens bigint, ids array<int>"
    return map_slices(
        docs.select(document_id(), sanitize_text()),
        encode_batch,
        schema,
        ENCODING_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Treat null lists as empty; skip null and unknown token ids."""
    valid_df = encoded_df.select(
        document_id(), F.filter("ids", lambda id_: id_.between(0, tokenizer.size - 1))
    )
    return map_slices(
        valid_df,
        lambda doc_ids, ids: (doc_ids, tokenizer.decode(ids)),
        "doc_id bigint, text string",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning the output of :func:`encode` with a checksum for each direction.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers; ``decoded_sha256`` hashes the decoded UTF-8 text.
    """

    def round_trip_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        ids, counts = tokenizer.encode(texts)
        id_lists = cut_lists(ids, counts)
        ids_le32 = ids.astype("<i4", copy=False)
        id_checksums = [
            hashlib.sha256(ids_le32[start:end]).hexdigest()
            for start, end in pairwise(sizes_to_offsets(counts))
        ]
        text_checksums = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in tokenizer.decode(id_lists)
        ]
        return doc_ids, counts, id_checksums, text_checksums, id_lists

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids array<int>"
    return map_slices(
        docs.select(document_id(), sanitize_text()),
        round_trip_batch,
        schema,
        ENCODING_BYTES,
    )


def _latin_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes of Latin letters. Accented letters share a lead byte with × and ÷."""
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter = _is_letter(data).copy()
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    return is_letter


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    run_starts = np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _parse_preprocessing_options(spec: dict) -> tuple[bool, bool]:
    """Validate that the tokenizer is supported, and return whether it lowercases and whether it drops whitespace."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return spec[section].get(steps_key, [spec[section]]) if spec[section] else []

    normalizers = get_steps("normalizer", "normalizers")
    splitters = get_steps("pre_tokenizer", "pretokenizers")
    pipeline = [
        (step["type"], step.get("use_regex", step.get("pattern")), step.get("behavior"))
        for step in splitters
    ]
    drops_space = pipeline == [
        ("Split", {"Regex": PRETOKENIZER_PATTERN}, "Removed"),
        ("ByteLevel", False, None),
    ]
    collapse_space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    is_supported = (
        spec["model"]["type"] == "BPE"
        and not any(
            map(
                spec["model"].get,
                ("dropout", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and (drops_space or pipeline == [("ByteLevel", True, None)])
        and not splitters[-1]["add_prefix_space"]
        and all(
            step["type"] in ("NFC", "Lowercase")
            or drops_space
            and step == collapse_space
            for step in normalizers
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            token["normalized"] and normalizers for token in spec["added_tokens"]
        )
        and all(
            step["type"] == "ByteLevel" for step in get_steps("decoder", "decoders")
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE files with the usual word splitting are supported"
        )
    return any(step["type"] == "Lowercase" for step in normalizers), drops_space
