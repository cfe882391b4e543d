"""Split batches of texts into words and sentences. A word is a lowercased run of Unicode letters, marks and digits."""

import string
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    to_byte_buffers,
    xxhash64_rows,
    parent_indices,
    concat_ranges,
)

_SEPARATOR = r"[^\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_byte_matcher(characters: str) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a byte array to a mask of the bytes equal to a code point in ``characters``."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(lookup_table), bool)


_is_word_byte = make_byte_matcher(
    string.ascii_letters + string.digits + "".join(map(chr, range(128, 256)))
)
_is_stop = make_byte_matcher(".!?")
_is_blank = make_byte_matcher(" \t")


class Words:
    """The words of a batch of texts, in order. ``counts`` holds words per text; ``text``, each word's text index."""

    def __init__(self, texts: pa.StringArray):
        data, text_offsets = to_byte_buffers(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), " ")
        )
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        _zero_non_ascii_separators(padded)
        in_word = _is_word_byte(padded)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))
        self.text = parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of the position-dependent hashes of its 8-byte blocks."""
        hashes = xxhash64_rows(self.heads(8))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = self._read(
            self._starts[word_idx] + offsets,
            np.minimum(self.lengths[word_idx] - offsets, 8),
        )
        hashes[long_word_idx] += np.add.reduceat(
            xxhash64_rows(offsets, blocks), sizes_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self._starts, np.minimum(self.lengths, num_bytes))

    def within_text(self, size: int) -> np.ndarray:
        """Return a mask of the windows of ``size`` consecutive words that lie within a single text."""
        end_text_idx = self.text[size - 1 :]
        return self.text[: len(end_text_idx)] == end_text_idx

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``size`` words."""
        is_valid = self.within_text(size)
        word_hashes = self.hashes()
        hashes = xxhash64_rows(
            *[word_hashes[offset : offset + len(is_valid)] for offset in range(size)]
        )
        return self.text[: len(is_valid)][is_valid], hashes[is_valid]

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[sizes]).view(np.int64)


def split_sentences(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into sentences, returning the flattened sentences and the sentence count per text.

    A sentence ends with a line feed, or with a space or tab that follows ``.``, ``?`` or ``!``.
    """
    data, text_offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    after_terminator = np.concatenate([[False], _is_stop(data)])
    after_terminator[text_offsets] = False
    is_boundary[1:] = (data == ord("\n")) | after_terminator[:-1] & _is_blank(data)
    is_boundary[text_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, sentence_offsets), np.diff(
        np.searchsorted(sentence_offsets, text_offsets)
    )


def _zero_non_ascii_separators(data: np.ndarray) -> None:
    """Zero out non-ASCII separators in UTF-8 data, in place. Each distinct character is classified only once."""
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    char_idx, encodings = pd.factorize(uint64_view[starts] & _LOW_BYTE_MASKS[sizes])
    characters = pa.array(encodings.astype("<u8").view("S8").tolist(), pa.string())
    is_separator = pc.match_substring_regex(characters, _SEPARATOR).to_numpy(
        zero_copy_only=False
    )[char_idx]
    data[concat_ranges(starts[is_separator], sizes[is_separator])] = 0
