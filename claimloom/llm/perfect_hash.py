"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of two on average. Each bucket stores one 32-bit *pilot*: a seed that
maps its keys to free slots or, for a single-key bucket, the bitwise complement of the slot. The
``n`` keys map to slots ``0 .. n - 1``, and a lookup takes one read. Unknown keys map to an
arbitrary slot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from claimloom.llm.core.arrays import mix_hash, lengths_to_offsets


def pilot_count(n_keys: int) -> int:
    """Return the number of pilots in a perfect hash over ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket (pilot index) of each unsigned 64-bit key."""
    return (mix_hash(keys) % np.uint64(pilot_count(n_keys))).astype(np.intp)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each key, given the pilot of its bucket."""
    displaced = (mix_hash(keys ^ mix_hash(pilots)) % np.uint64(n_keys)).astype(np.intp)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys, placing buckets in batches by size, largest first."""
    n_keys = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=pilot_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), np.int32)
    occupied = np.zeros(n_keys, bool)
    for bucket_size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == bucket_size)
        seeds = count(1)
        while len(pending):
            seed = np.array([next(seeds)], np.int32)
            slots = compute_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(bucket_size)],
                seed,
                n_keys,
            )
            placed = _find_collision_free_rows(slots, occupied)
            occupied[slots[placed]], pilots[pending[placed]] = True, seed
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _find_collision_free_rows(slots: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Return the indices of rows whose slots are all free and that are first to claim each one."""
    free_rows = np.flatnonzero(~occupied[slots].any(axis=1))
    is_first = np.zeros(slots[free_rows].shape, bool)
    is_first.flat[np.unique(slots[free_rows], return_index=True)[1]] = True
    return free_rows[is_first.all(axis=1)]
