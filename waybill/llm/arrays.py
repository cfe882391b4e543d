"""Utilities for ragged arrays stored in flat buffers, used to vectorize text batch processing without per-word loops."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The five XXH64 primes and the seed used by Spark's xxhash64.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)
SPARK_SEED = 42


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Iterate over consecutive batch slices. Each batch's total size, excluding its last item, is below ``limit``."""
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel index arrays."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def xxhash64_rows(*columns: np.ndarray, seed: int = SPARK_SEED) -> np.ndarray:
    """Compute the row-wise XXH64 hash of 64-bit columns, matching Spark's ``xxhash64`` on bigint columns."""
    state = np.full(len(columns[0]), seed, np.uint64)
    lane = np.empty_like(state)
    scratch = np.empty_like(state)
    for column in columns:
        _rotate_left(
            np.multiply(column.view(np.uint64), PRIME_2, out=lane), 31, scratch
        )
        lane *= PRIME_1
        state += PRIME_5 + np.uint64(8)
        state ^= lane
        _rotate_left(state, 27, scratch)
        state *= PRIME_1
        state += PRIME_4
        for shift, prime in ((33, PRIME_2), (29, PRIME_3)):
            state ^= np.right_shift(state, shift, out=scratch)
            state *= prime
        state ^= np.right_shift(state, 32, out=scratch)
    return state.view(np.int64)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, and its value offsets."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_byte_buffers`.

    Passing different offsets splits the same bytes into different values.
    """
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the size of each list. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def cut_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given sizes; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def _rotate_left(values: np.ndarray, bits: int, scratch: np.ndarray) -> None:
    """Rotate bits left in place, reusing ``scratch`` because allocation would cost more than the operations do."""
    np.right_shift(values, 64 - bits, out=scratch)
    values <<= bits
    values |= scratch
