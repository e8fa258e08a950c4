"""Find duplicate substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The search follows Beller, Gog, Ohlebusch and Schnattinger (2013). Breadth-first backward extension
of suffix-array intervals visits the boundaries between adjacent suffixes in increasing order of
longest common prefix (LCP) length. It stops at the minimum match length, so long repeats cost no
more than short ones.
"""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BLOCK_BYTES = (1 << 21) - 2


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, shared by positions that start the same ``length`` bytes."""
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(alphabet[data], np.uint16(0))
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols[suffix_order - 1], length)
    class_ids = np.empty(len(symbols), np.int32)
    class_ids[suffix_order] = np.cumsum(lcp < length, dtype=np.int32)
    return class_ids[:-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end in a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    index_bits = size.bit_length()
    depth = (63 - index_bits) // symbol_bits
    padded = np.append(symbols, np.zeros(depth, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffix_order = np.empty(size, np.intp)
    ranks = np.empty(size, np.int32)
    rows = starts = np.arange(size)
    while len(rows):
        keys = keys << index_bits | starts
        keys.sort()
        keys, starts = keys >> index_bits, keys & (1 << index_bits) - 1
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        suffix_order[rows], ranks[starts] = starts, group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = group_ranks[tied] << index_bits | ranks[starts + depth]
        depth = 2 * depth
    return suffix_order


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``."""
    size = len(bwt)
    levels = _build_wavelet_matrix(bwt)
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        starts, ends = _extend_backwards(levels, starts, ends)
        # Prune intervals whose end was already visited: they can only lead to other visited ends.
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = depth
    return lcp[:-1]


def _build_wavelet_matrix(bwt: np.ndarray) -> list[np.ndarray]:
    """Build a wavelet matrix, least significant bit first, as prefix counts of zeros per level.

    The levels are the passes of a stable radix sort that ends in suffix-array order, so an
    interval mapped through all levels needs no additional lookup table.
    """
    levels = []
    for bit in range(int(bwt.max()).bit_length()):
        is_zero = bwt & (1 << bit) == 0
        zero_counts = np.zeros(len(bwt) + 1, np.int32)
        np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
        levels.append(zero_counts)
        bwt = np.concatenate((bwt.compress(is_zero), bwt.compress(~is_zero)))
    return levels


def _extend_backwards(
    levels: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each suffix-array interval backwards by every symbol, dropping empty intervals."""
    for zero_counts in levels:
        start_ranks = zero_counts.take(starts)
        end_ranks = zero_counts.take(ends)
        starts = np.concatenate((start_ranks, starts - start_ranks + zero_counts[-1]))
        ends = np.concatenate((end_ranks, ends - end_ranks + zero_counts[-1]))
        non_empty = (starts < ends).nonzero()[0]
        starts = starts.take(non_empty)
        ends = ends.take(non_empty)
    return starts, ends
