"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.line_dedup import dedup_lines, drop_repeated_lines
from claimloom.llm.minhash import MinHash, ShingleSets
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    find_connected_components,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 7] for start in range(len(line) - 6)} or {line}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_dedup(rows: list[tuple[int, str]]) -> Counter:
    shingle_sets = {
        line: shingles(line) for _, text in rows for line in text.split("\n")
    }
    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= 0.8
    ]
    components = find_connected_components(shingle_sets, edges)
    seen = set()
    result = Counter()
    for doc_id, text in sorted(rows):
        unique_lines = []
        for line in text.split("\n"):
            if components[line] not in seen:
                unique_lines.append(line)
            seen.add(components[line])
        result[
            doc_id, "\n".join(unique_lines), text.count("\n") + 1 - len(unique_lines)
        ] += 1
    return result


@given(
    st.lists(st.text("aé🙂", min_size=1, max_size=30), min_size=1, max_size=8),
    st.data(),
)
def test_one_to_many_similarities_match_exact_jaccard(lines, data):
    lines += [line + "a" for line in lines]
    query_index, start = (data.draw(st.integers(0, len(lines) - 1)) for _ in range(2))
    shingle_sets = ShingleSets([MinHash().shingles(line) for line in lines])
    for index in (query_index, start):
        expected = [
            jaccard(shingles(lines[index]), shingles(other)) for other in lines[start:]
        ]
        assert shingle_sets.similarities(index, start).tolist() == expected


def test_chains_and_skewed_buckets_match_brute_force(spark):
    rng = random.Random(3)
    chain = [prose(rng, 30)]
    base_line = prose(rng, 30)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1]))
    lines = chain + [
        apply_random_edits(rng, base_line, rng.randint(0, 4)) for _ in range(300)
    ]
    lines += [prose(rng, rng.randint(1, 20)) for _ in range(160)]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    deduped_df = dedup_lines(
        documents(spark, rows), minhash=MinHash(bands=48), block_bytes=8000
    )
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_lines_removed"
    ) == brute_force_dedup(rows)


def test_handles_blank_lines_surrounding_whitespace_and_edge_case_rows(spark):
    rows = [(1, "menu\n\n  \nmenu\nfirst"), (2, " menu\r\n\nsecond\n"), (3, "menu\n")]
    docs = documents(spark, rows + make_edge_case_rows())
    expected = [
        (1, "menu\n\n  \nfirst"),
        (2, "\nsecond\n"),
        *set(make_edge_case_rows()),
    ]
    deduped_df = drop_repeated_lines(docs)
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)
    assert deduped_df.columns == docs.columns


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_lsh_banding_achieves_expected_recall_near_threshold():
    rng, minhash = random.Random(4), MinHash()
    pairs = [
        (line := prose(rng, 30), apply_random_edits(rng, line, 2)) for _ in range(3000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83]
    left_keys, right_keys = (minhash.band_keys(pa.array(side)) for side in zip(*pairs))
    assert len(pairs) > 300 and minhash.recall(0.8) > 0.99
    assert (left_keys == right_keys).any(axis=0).mean() > 0.985
    assert not (left_keys[:, 1:] == right_keys[:, :-1]).any()
