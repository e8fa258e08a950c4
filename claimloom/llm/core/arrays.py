"""NumPy utilities for ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Larger power tables are not cached, so one long text cannot permanently inflate worker memory.
_POWER_CACHE_SIZE = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of total size up to ``max_size``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes; zero maps to zero."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of the ``width`` unsigned values starting at each position.

    The input is zero-padded at the end. Half-width hashes are combined, so the number of passes
    is logarithmic in the width.
    """
    uint_type = values.dtype.type
    modulus = 1 << 8 * values.itemsize
    hashes = padded = np.concatenate((values, np.zeros(width - 1, uint_type)))
    span = 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-span] * uint_type(pow(_HASH_BASE, span, modulus)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * uint_type(_HASH_BASE % modulus) + padded[span:]
            span += 1
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every complete sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each span of non-zero values."""
    powers, inverse_powers = (
        _cached_powers()
        if len(values) < _POWER_CACHE_SIZE
        else _compute_powers(len(values) + 1)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return mix_hash((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _compute_powers(count: int) -> list[np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return [np.cumprod(np.broadcast_to(np.uint64(base), count)) for base in bases]


@cache
def _cached_powers() -> list[np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)
