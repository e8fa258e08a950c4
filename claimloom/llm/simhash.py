"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance nearly match in at least one segment (Norouzi, Punjani
and Fleet, 2012). Each segment has a lookup table, sharded by the segment's leading bits. A
fingerprint is routed to the shards that its Hamming ball intersects. Each shard enumerates its part
of the ball, looks up candidates and verifies their full distance, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct
from xxhash import xxh64_intdigest

from claimloom.llm.core.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    slice_by_size,
)
from claimloom.llm.core.batches import Columns, numbers, make_text_udf
from claimloom.llm.core.components import (
    EDGE_SCHEMA,
    label_components,
    edges_to_roots,
    union_sets,
)
from claimloom.llm.core.documents import (
    DOC_KEY,
    join_doc_results,
    select_with_key,
    text_bytes,
    unwrap_docs,
)
from claimloom.llm.core.texts import ascii_lower, utf8_bytes
from claimloom.llm.core.tiles import Tile, assign_tiles, map_tiles
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize, materialize_with_count

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_PAIRS_PER_BATCH = 1 << 19
_MIN_SHARD_BITS = 3


class _Segment(NamedTuple):
    """A ``width``-bit slice of a fingerprint, starting at ``shift`` and searched within ``radius``.

    The leading ``shard_bits`` bits select the shard of the segment's lookup table.
    """

    shift: int
    width: int
    radius: int
    shard_bits: int


def fingerprint(text: str = "text", shingle: int = 4, seed: int = 42) -> Column:
    """Return the 64-bit SimHash of a text column as a long.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    simhash_udf = make_text_udf(
        lambda texts: [_compute_fingerprints(texts, shingle, seed)], "bits long"
    )
    return simhash_udf(text_bytes(text))["bits"]


def simhash_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, block_rows: int = 8192
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. Fingerprints are connected if
    they differ in at most ``max_distance`` bits, so all texts with no words share one component.
    ``block_rows`` limits memory per task and does not affect the result.
    """
    fingerprints_df = docs.select("doc_id", fingerprint(shingle=shingle).alias("node"))
    labelled_df = _label_groups(fingerprints_df, "doc_id", max_distance, block_rows)
    return labelled_df.selectExpr(
        "doc_id", "node as fingerprint", "smallest as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, block_rows: int = 8192
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, choosing the smallest id (nulls last)."""
    node_col = fingerprint(shingle=shingle).alias("node")
    fingerprints_df = select_with_key(docs, isnull("doc_id").alias("unnamed"), node_col)
    fingerprints_df = fingerprints_df.select(
        "node", struct("unnamed", *DOC_KEY).alias("rank")
    )
    duplicates_df = (
        _label_groups(fingerprints_df, "rank", max_distance, block_rows)
        .filter("rank != smallest or copies > 1")
        .selectExpr(*[f"rank.{name}" for name in DOC_KEY], "rank != smallest as loses")
        .distinct()
    )
    return unwrap_docs(
        join_doc_results(docs, duplicates_df, once=True).filter("loses is not true")
    )


def find_hamming_edges(
    nodes: DataFrame,
    n_nodes: int,
    max_distance: int,
    block_rows: int = 8192,
    n_segments: int | None = None,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    ``nodes`` holds ``n_nodes`` distinct 64-bit ``node`` values. ``n_segments`` defaults to
    ``segments_needed`` and affects performance but not the result.
    """
    shard_bits = max((2 * n_nodes // block_rows).bit_length(), _MIN_SHARD_BITS)
    n_segments = n_segments or segments_needed(n_nodes, max_distance)
    segments = _plan_segments(max_distance, n_segments, shard_bits)
    stack_rows = []
    for segment_idx, (shift, width, radius, prefix_bits) in enumerate(segments):
        shard_expr = f"shiftrightunsigned(node, {shift + width - prefix_bits}) & {(1 << prefix_bits) - 1}L"
        masks = ", ".join(
            f"{mask}L" for mask in _hamming_ball(prefix_bits, radius).tolist()
        )
        stack_rows.append(f"{segment_idx}, {shard_expr}, array({masks})")
    stack_expr = (
        f"stack({n_segments}, {', '.join(stack_rows)}) as (segment, home, ball)"
    )
    # Compare cross-shard pairs only in the lower-numbered shard.
    bucketed_df = (
        nodes.selectExpr("node", stack_expr)
        .selectExpr("node", "segment", "home", "explode(ball) as mask")
        .filter("(home ^ mask) <= home")
        .selectExpr(
            "node",
            f"(home ^ mask) * {n_segments} + segment as bucket",
            "mask != 0 as visitor",
            "1 as weight",
        )
    )
    search_fn = partial(_search_tiles, segments, max_distance)
    return map_tiles(assign_tiles(bucketed_df, block_rows), search_fn, EDGE_SCHEMA)


def segments_needed(n_nodes: int, max_distance: int) -> int:
    """Choose a segment count with about log2(n_nodes) bits each, so chance collisions are rare.

    For small tables, the count is capped at the number that needs a search radius of only 1.
    """
    return min(round(64 / max(n_nodes.bit_length(), 1)), max_distance // 2 + 1)


def _label_groups(
    df: DataFrame, label_col: str, max_distance: int, block_rows: int
) -> DataFrame:
    """Add each component's minimum label (``smallest``) and fingerprint's row count (``copies``)."""
    df = materialize(df, "fingerprints")
    nodes_df = df.groupBy("node").agg(
        F.min(label_col).alias("first"), count("*").alias("copies")
    )
    nodes_df, n_nodes = materialize_with_count(nodes_df, "distinct")
    edges_df = find_hamming_edges(nodes_df, n_nodes, max_distance, block_rows)
    return join_lookup(df, label_components(nodes_df, edges_df, "first"), "node")


def _compute_fingerprints(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    # Append a space to terminate each text's last word, then keep exactly one space after each word.
    data = np.insert(ascii_lower(data), offsets[1:], ord(" "))
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_word_end = is_space & ~np.roll(is_space, 1)
    keep_mask = ~is_space | is_word_end
    normalized = np.where(is_space, np.uint8(ord(" ")), data)[keep_mask].tobytes()
    word_starts = np.append(0, np.flatnonzero(is_word_end[keep_mask]) + 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )

    n_words = np.diff(word_offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    rows = lengths_to_parent_indices(n_shingles)
    first_words = expand_ranges(word_offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.minimum(n_words, shingle)[rows]] - 1
    spans = zip(starts.tolist(), ends.tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[a:b], seed) for a, b in spans), "<u8", len(rows)
    )

    result = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            256 * rows + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority = 2 * (histogram @ _BYTE_TO_BITS) > n_shingles[:, None]
        result[:, byte_idx] = np.packbits(majority, bitorder="little")
    return result.view("<u8").ravel()


def _plan_segments(
    max_distance: int, n_segments: int, shard_bits: int
) -> list[_Segment]:
    """Build segments with minimal radii so any pair within ``max_distance`` matches at least one."""
    if not 0 < n_segments <= max_distance + 1 <= 64:
        raise ValueError(
            "the distance must be from 0 to 63 bits, with at most one segment more"
        )
    widths = [(64 + i) // n_segments for i in range(n_segments)]
    radii = [(max_distance - i) // n_segments for i in range(n_segments)]
    prefix_bits = [min(shard_bits, width) for width in widths]
    return list(
        map(_Segment, lengths_to_offsets(widths).tolist(), widths, radii, prefix_bits)
    )


@cache
def _hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _search_tiles(
    segments: list[_Segment],
    max_distance: int,
    batch: pa.RecordBatch,
    tiles: list[Tile],
) -> Columns:
    nodes, buckets = numbers(batch, "node", "bucket")
    fingerprints = nodes.view(np.uint64)
    roots = np.arange(len(batch))
    for table, probes in tiles:
        segment = segments[buckets[table.start] % len(segments)]
        for table_idx, probe_idx in _probe_table(
            fingerprints[table], fingerprints[probes], segment
        ):
            table_idx = table.start + table_idx
            probe_idx = probes.start + probe_idx
            is_match = (
                np.bitwise_count(fingerprints[table_idx] ^ fingerprints[probe_idx])
                <= max_distance
            )
            roots = union_sets(roots, table_idx[is_match], probe_idx[is_match])
    return edges_to_roots(nodes, roots)


def _probe_table(
    table: np.ndarray, probes: np.ndarray, segment: _Segment
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the table and probe indices of one shard's candidate pairs within the segment radius.

    For a probe from another shard, the differing shard prefix bits count against the radius.
    """
    keys, probe_keys = (
        values >> segment.shift & (1 << segment.width) - 1 for values in (table, probes)
    )
    suffix_bits = segment.width - segment.shard_bits
    prefix_diff = (probe_keys ^ keys[0]) >> suffix_bits << suffix_bits
    probe_keys = probe_keys ^ prefix_diff
    prefix_distances = np.bitwise_count(prefix_diff)
    table_order = np.argsort(keys)
    probe_order = np.argsort(probe_keys)
    keys = keys[table_order]
    for distance in np.unique(prefix_distances).tolist():
        probe_idx = probe_order[prefix_distances[probe_order] == distance]
        for mask in _hamming_ball(suffix_bits, segment.radius - distance):
            lookup_keys = probe_keys[probe_idx] ^ mask
            starts, ends = (
                np.searchsorted(keys, lookup_keys, side) for side in ("left", "right")
            )
            counts = ends - starts
            for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
                match_idx = expand_ranges(starts[chunk], counts[chunk])
                yield table_order[match_idx], np.repeat(probe_idx[chunk], counts[chunk])
