"""Test SimHash fingerprints and clustering against a brute-force reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from claimloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    segments_needed,
    simhash_groups,
)
from claimloom.sources.frames import create_constant_table
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    find_connected_components,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@cache
def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def cluster_fingerprints(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def grouped_rows():
    rng = random.Random(14)
    base_texts = [prose(rng, 400) for _ in range(8)]
    texts = [
        apply_random_edits(rng, base, n % 4) for base in base_texts for n in range(9)
    ]
    texts += ["A b\x0bC", " a  B\tc\n", "É a", "é a", "a b c d e", "a\u00a0b c"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    components = cluster_fingerprints({plain_fingerprint(text) for _, text in rows}, 4)
    roots = [components[plain_fingerprint(text)] for _, text in rows]
    doc_ids = {
        root: [row[0] for row, r in zip(rows, roots) if r == root] for root in roots
    }
    min_ids = {
        root: min((i for i in doc_ids[root] if i is not None), default=None)
        for root in doc_ids
    }
    return [(*row, min_ids[root]) for row, root in zip(rows, roots)]


@pytest.mark.parametrize(
    ("distance", "segments"),
    [(0, None), (1, None), (4, None), (7, None), (4, 2), (7, 3)],
)
def test_components_match_brute_force_with_skewed_shards(spark, distance, segments):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, 2**64 - 1] * 40 + [rng.getrandbits(64) for _ in range(200)]:
        for n_flips in (0, distance, distance + 1, distance + 2):
            fingerprints.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
                )
            )
    nodes_df = create_constant_table(spark, [(fp,) for fp in fingerprints], "node long")
    edges = find_hamming_edges(
        nodes_df, len(fingerprints), distance, 32, segments
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )


def test_segment_count_decreases_as_row_count_grows():
    assert [segments_needed(count, 4) for count in (0, 10**6, 10**9, 10**11)] == [
        3,
        3,
        2,
        2,
    ]


def test_simhash_groups_match_reference(spark, grouped_rows):
    groups_df = simhash_groups(documents(spark, grouped_rows))
    actual = collect_row_counts(groups_df, "doc_id", "fingerprint", "component_id")
    assert actual == Counter(
        (i, plain_fingerprint(text), min_id) for i, text, min_id in grouped_rows
    )
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) - 20


def test_deduplication_keeps_one_row_per_group(spark, grouped_rows):
    deduplicated_df = drop_near_duplicates(documents(spark, grouped_rows))
    expected = {(i, text) for i, text, min_id in grouped_rows if i == min_id}
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
