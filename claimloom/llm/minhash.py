"""MinHash LSH banding for finding near-duplicate candidates among short texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.core.arrays import (
    mix_hash,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
    run_bounds,
)
from claimloom.llm.core.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_chunks,
    iter_text_chunks,
)
from claimloom.llm.core.texts import code_points

_ENTRIES_PER_SHARD = 1 << 20
# To limit skew, a task sends at most this many members of a bucket to that bucket's shard.
# Larger buckets are also sent in full to an overflow route.
_MAX_SENT_PER_BUCKET = 8
_SIGNATURE_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows`` values over shingles of ``shingle`` characters.

    A text shorter than the shingle size is treated as a single shingle. The defaults give 99.2%
    recall at a Jaccard similarity of 0.8, and 99.95% at 0.85.
    """

    shingle: int = 7
    bands: int = 16
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        chars = np.frombuffer(
            text.ljust(self.shingle, "\n").encode("utf-32-le"), np.uint32
        )
        hashes = np.correlate(chars, self._place_values)
        hashes.sort()
        return np.append(hashes[:-1][hashes[1:] != hashes[:-1]], hashes[-1])

    @cached_property
    def _place_values(self) -> np.ndarray:
        return mix_hash(np.arange(1, self.shingle + 1)) | 1

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of 64-bit keys with one row per band and one column per text."""
        if pc.min(pc.utf8_length(texts)).as_py() < self.shingle:
            texts = pc.utf8_rpad(texts, self.shingle, "\n")
        chars, offsets = code_points(texts)
        hashes = (mix_hash(rolling_hashes(chars, self.shingle)) >> 32).astype(
            np.uint32
        ) | 1
        # Windows that cross a text boundary reuse the last valid hash, so the minima are unchanged.
        tail_starts = offsets[1:] - self.shingle + 1
        tail_lengths = np.full(len(texts), self.shingle - 1)
        hashes[expand_ranges(tail_starts, tail_lengths)] = np.repeat(
            hashes[tail_starts - 1], tail_lengths
        )
        multipliers = (
            mix_hash(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(multipliers), len(texts)), np.uint32)
        permuted = hashes.copy()
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=min_hashes)
        keys = mix_hash(np.arange(self.bands))[:, None]
        for row in signatures.reshape(self.rows, self.bands, -1):
            keys = mix_hash(keys + row)
        return keys


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two shingle sets from ``MinHash.shingles``."""
    combined = np.concatenate((left, right))
    combined.sort()
    n_shared = np.count_nonzero(combined[1:] == combined[:-1])
    return n_shared / (len(combined) - n_shared)


class ShingleSets:
    """Sets from ``MinHash.shingles``, dictionary-encoded for vectorised one-to-many comparison."""

    def __init__(self, sets: Sequence[np.ndarray]):
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._numbers = encoded.indices.to_numpy().astype(np.intp)
        self._marked = np.zeros(len(encoded.dictionary), np.int32)
        self._sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self._offsets = lengths_to_offsets(self._sizes)

    def similarities(self, index: int, start: int) -> np.ndarray:
        """Return the Jaccard similarity of set ``index`` to each set from ``start`` onwards."""
        query_ids = self._numbers[slice(*self._offsets[index : index + 2])]
        offsets = self._offsets[start:-1]
        self._marked[query_ids] = 1
        hits = self._marked.take(self._numbers[offsets[0] :])
        self._marked[query_ids] = 0
        n_shared = np.add.reduceat(hits, offsets - offsets[0], dtype=np.int32)
        return n_shared / (self._sizes[index] + self._sizes[start:] - n_shared)


def find_shared_buckets(
    texts: DataFrame, row_count: int, minhash: MinHash
) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with a ``pivot`` to compare it to.

    ``texts`` must have ``row_count`` rows of ``node`` and ``text``, in a deterministic order.
    Nearly all buckets are singletons, so entries are packed into twelve bytes each and shuffled to
    shards, where the singletons are dropped.
    """
    shards = max(
        math.ceil(row_count * minhash.bands / _ENTRIES_PER_SHARD), minhash.bands
    )
    packed = map_batches(
        texts,
        partial(_pack_entries, minhash=minhash, shards=shards),
        "route long, shard long, keys array<int>, nodes array<long>",
    )
    return map_text_chunks(
        packed, "route", _filter_shared_buckets, "bucket long, node long, pivot long"
    )


def _pack_entries(batches: Batches, minhash: MinHash, shards: int) -> Iterator[Columns]:
    for keys, nodes in _iter_band_entries(batches, minhash):
        buckets = ((keys >> 32) % np.uint64(shards) << 32 | keys & 0xFFFFFFFF).view(
            np.int64
        )
        buckets, nodes, sizes = _sort_by_bucket(buckets, nodes)
        within_limit = expand_ranges(0, sizes) < _MAX_SENT_PER_BUCKET
        yield _build_shard_rows(buckets[within_limit], nodes[within_limit])
        oversized = np.repeat(sizes > _MAX_SENT_PER_BUCKET, sizes)
        overflow_route = shards + int(np.bitwise_xor.reduce(buckets)) % shards
        yield _build_shard_rows(buckets[oversized], nodes[oversized], overflow_route)


def _iter_band_entries(
    batches: Batches, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield band keys and their nodes in roughly shard-sized batches, each deduplicated by node."""

    def merge_buffers() -> tuple[np.ndarray, np.ndarray]:
        unique_nodes, first_indices = np.unique(
            np.concatenate(nodes), return_index=True
        )
        return np.hstack(keys)[:, first_indices].ravel(), np.tile(
            unique_nodes, minhash.bands
        )

    keys, nodes, n_entries = [], [], 0
    for chunk in iter_text_chunks(batches, _SIGNATURE_CHUNK_BYTES):
        keys.append(minhash.band_keys(chunk["text"]))
        nodes.append(chunk["node"].to_numpy().copy())
        n_entries += keys[-1].size
        if n_entries >= _ENTRIES_PER_SHARD:
            yield merge_buffers()
            keys, nodes, n_entries = [], [], 0
    if n_entries:
        yield merge_buffers()


def _sort_by_bucket(
    buckets: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by bucket, along with the size of each bucket."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    return buckets, nodes[order], np.diff(run_bounds(buckets))


def _build_shard_rows(
    buckets: np.ndarray, nodes: np.ndarray, route: int | None = None
) -> Columns:
    bounds = run_bounds(buckets >> 32)
    shards = buckets[bounds[:-1]] >> 32
    lists = [
        pa.ListArray.from_arrays(bounds, values)
        for values in (buckets.astype(np.int32), nodes)
    ]
    return shards if route is None else np.full(len(shards), route), shards, *lists


def _filter_shared_buckets(parcels: pa.Table) -> Columns:
    keys, nodes = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("keys", "nodes")
    )
    shards = np.repeat(
        parcels["shard"].to_numpy(), pc.list_value_length(parcels["keys"])
    )
    buckets, nodes, sizes = _sort_by_bucket(shards << 32 | keys.view(np.uint32), nodes)
    is_candidate = np.repeat(sizes > 1, sizes)
    order = np.lexsort((nodes[is_candidate], buckets[is_candidate]))
    buckets = buckets[is_candidate][order]
    nodes = nodes[is_candidate][order]
    unique_indices = run_bounds(buckets, nodes)[:-1]
    buckets = buckets[unique_indices]
    nodes = nodes[unique_indices]
    bounds = run_bounds(buckets)
    sizes = np.diff(bounds)
    is_shared = np.repeat(sizes > 1, sizes)
    return (
        buckets[is_shared],
        nodes[is_shared],
        np.repeat(nodes[bounds[:-1]], sizes)[is_shared],
    )
