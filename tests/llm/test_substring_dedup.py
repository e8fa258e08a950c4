"""Test substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimloom.llm.bwt import lcp_array, suffix_array, window_classes
from claimloom.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)


def brute_force_dedup(rows: list, length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    result = Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = ", ".join(
            f"{{{run.start()}, {run.end()}}}"
            for run in re.finditer(b"\1+", duplicate_mask)
        )
        result[
            doc_id,
            f"[{spans}]",
            bytes(b for b, masked in zip(text, duplicate_mask) if not masked),
        ] += 1
    return result


def removed(spark, rows: list, *dedup_args: int) -> Counter:
    result_df = remove_repeats(documents(spark, rows), *dedup_args)
    return collect_row_counts(
        result_df.withColumn("spans", col("spans").cast("string")),
        "doc_id",
        "spans",
        "kept",
    )


@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(values, limit):
    symbols = np.array([*values, 0], np.uint16)
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    suffix_order = suffix_array(symbols)
    assert [symbols[start:].tolist() for start in suffix_order] == suffixes
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(symbols[suffix_order - 1], limit).tolist() == [0, *expected]


def test_window_classes_supports_all_byte_values():
    classes = window_classes(np.tile(np.arange(256, dtype=np.uint8), 3), 300)
    assert (classes[:213] == classes[256:469]).all() and len(set(classes)) == 768 - 213


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    rng = random.Random(7)
    exact, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300)
    )
    passage = prose(rng, 200)
    texts = [f"1{exact}2", f"3{exact}4", f"1{short}2", f"3{short}4"]
    texts += [split, split[:150], split[150:]]
    texts += ["q" * 200, "r" * 201, "xyz" * 4000, exact, f"{exact}{passage}"]
    texts += [
        prose(rng, 9) + apply_random_edits(rng, passage, 3) + prose(rng, 9)
        for _ in range(10)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert removed(spark, rows) == brute_force_dedup(rows, 200)


def test_handles_common_substring_with_contexts_exceeding_block_size(spark):
    rng = random.Random(8)
    common_substring = "".join(rng.choices("abcdefgh", k=34))

    def generate_digits() -> str:
        return "".join(rng.choices("0123456789", k=30))

    rows = [
        (doc_id, generate_digits() + common_substring + generate_digits())
        for doc_id in range(600)
    ]
    assert removed(spark, rows, 40, 1200) == brute_force_dedup(rows, 40)


def test_removes_both_copies_of_multi_megabyte_text(spark):
    text = random.Random(9).randbytes(2_000_000).hex()
    assert removed(spark, [(1, text), (2, f"<{text}>")]) == {
        (1, "[{0, 4000000}]", b""): 1,
        (2, "[{1, 4000001}]", b"<>"): 1,
    }


def test_handles_empty_input_and_rejects_invalid_block_size(spark):
    assert removed(spark, []) == Counter()
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 200, block_bytes=100)
