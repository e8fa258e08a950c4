"""Tests for minimum bin slack packing: brute-force comparison and a token ID round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose, token_ids

TOKENIZER = "word_bpe_49k.json"


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    multisets = product(*[range(count + 1) for count in length_counts.values()])
    totals = (np.dot(counts, list(length_counts)) for counts in multisets)
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert all(count <= length_counts[length] for length, count in selected.items())
    assert sum(length * n for length, n in selected.items()) == max(
        t for t in totals if t <= capacity
    )


@given(st.lists(st.integers(1, 70)), st.integers(0, 20))
def test_plan_covers_each_token_once_with_bounded_padding(sizes, max_padding):
    plan = list(plan_sequences(sizes, 20, max_padding))
    covered = [
        (c.document, c.start + n)
        for chunks in plan
        for c in chunks
        for n in range(c.length)
    ]
    assert sorted(covered) == [
        (d, n) for d, size in enumerate(sizes) for n in range(size)
    ]
    seq_lengths = [sum(chunk.length for chunk in chunks) for chunks in plan]
    assert all(0 < n <= 20 for n in seq_lengths) and all(
        n >= 20 - max_padding for n in seq_lengths[:-1]
    )


def test_finds_exact_fit_that_first_fit_misses():
    plan = plan_sequences([5, 4, 4, 3, 2, 2], capacity=10, max_padding=10)
    assert [sorted(chunk.length for chunk in chunks) for chunks in plan] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_documents_and_sequences_round_trip_through_packed_chunks(spark):
    rng = random.Random(13)
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, prose(rng, rng.randint(1, 90))) for doc_id in range(600)],
    ]
    packed_df = pack_documents(
        documents(spark, rows), TOKENIZER, 1, 256, pool_tokens=12_000
    )
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.length, chunk.offset) == (
            len(ids),
            len(sequences[chunk.sequence_id]),
        )
        sequences[chunk.sequence_id] += ids
        packed_tokens.update(
            (chunk.doc_id, chunk.doc_tokens, *entry)
            for entry in enumerate(ids, chunk.start)
        )
    tokenized = [(doc_id, [*token_ids(TOKENIZER, text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized
        for entry in enumerate(ids)
    )
    assert packed_tokens.total() > 0.99 * 256 * len(sequences)

    for row in assemble_sequences(packed_df, 256, pad_id=70_000).collect():
        ids = sequences.pop(row.sequence_id)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [70_000] * (
            256 - sum(row.lengths)
        )
    assert not sequences


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), TOKENIZER, 1).collect() == []
