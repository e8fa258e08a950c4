"""Tests for the shared core utilities against brute-force reference implementations."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, xxhash64

from claimloom.llm.core import sieve, tokens
from claimloom.llm.core.arrays import (
    rolling_hashes,
    rolling_minima,
    slice_by_size,
    span_hashes,
)
from claimloom.llm.core.components import EDGE_SCHEMA, connected_components, union_sets
from claimloom.llm.core.documents import join_doc_results, select_with_key, unwrap_docs
from claimloom.llm.core.tiles import assign_tiles, map_tiles
from claimloom.sources.frames import create_constant_table
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    find_connected_components,
    token_ids,
    get_tokenizer_path,
)

TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *"aZ7 \n\t\r.,;:!?'<>|-éİΣß\u0301\u00a0\u2003\u0085\x1c語🙂",
    "'s",
    "<|endoftext|>",
]


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_rolling_hashes_and_minima_match_brute_force(values, width):
    array = np.array(values, np.uint64)
    windows = [tuple(values[start : start + width]) for start in range(len(values))]
    hashes = rolling_hashes(array, width).tolist()
    assert len(hashes) == len(values)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert rolling_minima(array, width).tolist() == [
        min(w) for w in windows if len(w) == width
    ]


def test_span_hash_is_independent_of_offset_and_array_length():
    values = np.tile(np.arange(1, 11, dtype=np.uint8), 100_000)
    starts = np.array([0, 999_990])
    (expected_hash,) = span_hashes(values[:10], starts[:1], starts[:1] + 10)
    assert span_hashes(values, starts, starts + 10).tolist() == [
        expected_hash,
        expected_hash,
    ]


@given(st.lists(st.integers(0, 20)))
def test_slices_cover_all_items_within_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_local_union_find(edges):
    roots = union_sets(np.arange(30), *np.array(edges).T)
    assert roots.tolist() == list(find_connected_components(range(30), edges).values())


def test_connected_components_handles_chains_hubs_and_self_loops_across_partitions(
    spark,
):
    rng = random.Random(1)
    random_nodes = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    edges = [
        *zip(range(500), range(1, 501)),
        *zip(random_nodes, random_nodes[1:]),
        *[(10**9, 8 * leaf) for leaf in range(1000, 3000)],
        *[(rng.randrange(-900, -100), rng.randrange(-900, -100)) for _ in range(400)],
        (777, 777),
    ]
    components_df = connected_components(
        create_constant_table(spark, edges * 2, EDGE_SCHEMA).repartition(5), 200
    )
    nodes = {node for edge in edges for node in edge if edge[0] != edge[1]}
    assert sorted(map(tuple, components_df.collect())) == sorted(
        find_connected_components(
            nodes, [edge for edge in edges if edge[0] != edge[1]]
        ).items()
    )


def test_tiles_generate_each_candidate_pair_once_in_bounded_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members = [(0, node, node >= 40, 1) for node in range(70)]
    members += [(1, 1, False, 1), (1, 2, False, 1), (2, 1, False, 1), (2, 2, False, 1)]
    members += [(3, 1, False, 1), (4, 1, True, 1), (4, 2, True, 1)]
    df = create_constant_table(
        spark, members, "bucket long, node long, visitor boolean, weight int"
    )

    def generate_pairs(batch, tiles):
        buckets = batch["bucket"].to_pylist()
        nodes = batch["node"].to_pylist()
        assert all(right.stop - left.start < 40 for left, right in tiles)
        pairs = [
            (buckets[i], *sorted((nodes[i], nodes[j])))
            for left, right in tiles
            for i in range(left.start, left.stop)
            for j in range(max(right.start, i + 1), right.stop)
        ]
        return np.array(pairs, int).reshape(-1, 3).T

    pairs_df = map_tiles(
        assign_tiles(df, 10, merge_equal=True),
        generate_pairs,
        f"bucket long, {EDGE_SCHEMA}",
    )
    expected = [(0, *pair) for pair in combinations(range(70), 2) if pair[0] < 40] + [
        (1, 1, 2)
    ]
    assert collect_row_counts(pairs_df, "bucket", "a", "b") == Counter(expected)


def test_bloom_filter_results_match_in_spark_and_numpy(spark):
    df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = sieve.BloomFilter(df.filter("id < 500"), "hash", 500)
    matched_ids = sorted(row.id for row in bloom_filter.passing(df).collect())
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        matched_ids
        == sieve.probe_bloom_filter(bloom_filter.to_numpy(), hashes).tolist()
    )
    assert matched_ids[:500] == list(range(500)) and len(matched_ids) < 1000
    assert bloom_filter.stopped(df).count() == 20_000 - len(matched_ids)


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_results_join_to_documents_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    rows = [
        *make_edge_case_rows(),
        (0, None),
        *[(doc_id, "a" * doc_id) for doc_id in range(100)],
    ]
    docs = documents(spark, rows)
    lengths_df = (
        select_with_key(docs, length("text").alias("n")).filter("n % 2 = 0").distinct()
    )
    expected = [
        (i, t, len(t) if t is not None and len(t) % 2 == 0 else None) for i, t in rows
    ]
    joined_df = unwrap_docs(join_doc_results(docs, lengths_df), n=col("n"))
    assert collect_row_counts(joined_df, "doc_id", "text", "n") == Counter(expected)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    encoder = tokens.Encoder(get_tokenizer_path(name).read_text(encoding="utf-8"))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts), 9)
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [[*token_ids(name, text), 9] for text in texts]

    check_encoding()
    unicode_text = "".join(
        f"{chr(code)}. a{chr(code)} b{chr(code)}\n" for code in range(1, 0x600)
    )
    assert encoder.encode(pa.array([unicode_text]), 9)[0].tolist() == [
        *token_ids(name, unicode_text),
        9,
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(get_tokenizer_path(TOKENIZERS[0]).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    ids, _ = tokens.Encoder(json.dumps(config)).encode(
        pa.array(["One, two.\nThree"]), 0
    )
    assert ids[:-1].tolist() == token_ids(
        str(tmp_path / "prefixed.json"), "One, two.\nThree"
    )
