"""NumPy helpers for hashing, sorting and segmented reductions on a task's batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_rows(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = np.full(len(columns[0]), seed + 1, np.uint64)
    shifted = np.empty_like(hashes)
    for column in columns:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= GOLDEN_RATIO
        hashes ^= np.right_shift(hashes, 32, out=shifted)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each consecutive run of `values` with `ufunc`. Empty runs yield 0."""
    reduced = ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1][lengths > 0])
    result = np.zeros(len(lengths), reduced.dtype)
    result[lengths > 0] = reduced
    return result


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of the non-negative columns as one integer key that preserves ordering and equality."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    return keys


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Return a copy of non-negative integers downcast to the smallest dtype that fits, for faster gathers."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the rows of the non-negative columns lexicographically.

    NumPy's sort is several times faster than its argsort, so this runs a least-significant-digit radix sort. Each
    pass sorts as many key bits as fit in a uint64 alongside the row index.
    """
    indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(indices).bit_length()
    keys = []
    used_bits = 64
    for column in reversed(columns):
        bit_offset = 0
        column_bits = max(1, int(column.max(initial=0)).bit_length())
        while bit_offset < column_bits:
            if used_bits == 64:
                keys = [*keys, np.zeros_like(indices)]
                used_bits = index_bits
            keys[-1] |= np.left_shift(
                column >> bit_offset, used_bits, dtype=np.uint64, casting="unsafe"
            )
            bit_offset, used_bits = bit_offset + 64 - used_bits, min(
                64, used_bits + column_bits - bit_offset
            )
    order = None
    for key in keys:
        key = key if order is None else key.take(order)
        key |= indices
        key.sort()
        key &= 2**index_bits - 1
        order = key.view(np.int64) if order is None else order.take(key.view(np.int64))
    return order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, in key order, and each element's integer code."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_start) - 1
    return order[is_start], codes


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its key occurs."""
    _, codes = factorize_keys(keys)
    return np.bincount(codes)[codes]
