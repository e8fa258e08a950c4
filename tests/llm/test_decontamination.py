"""Tests for template matching of benchmark items. All questions and people are fictional."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from claimloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    list_matches,
)
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose

WALK_TEMPLATE = (
    "{} walks {} {} to the market with a heavy basket while {} rides {} {} along the river."
    " How much farther does {} travel in total?"
)
QUESTION = WALK_TEMPLATE.format("Alice", "3", "miles", "Bob", "12", "miles", "Bob")
GIFT_TEMPLATE = (
    "{} gives {} some apples, and later {} eats half of them. What does {} owe?"
)
SHORT_QUESTION = "Name the largest desert today."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, "7 + 5 = ?"),
    (4, None),
    (None, ""),
]
BENCHMARK_ITEMS += [(5, GIFT_TEMPLATE.format("Alice", "Bob", "Bob", "Bob"))]

CASES = {
    "verbatim": (QUESTION, [(1, 0)]),
    "shouted": (QUESTION.upper().replace(" ", "!!\n"), [(1, 0)]),
    "other numbers": (
        WALK_TEMPLATE.format(
            "Alice", "1,250.5", "km", "Bob", "twenty two", "km", "Bob"
        ),
        [(1, 3)],
    ),
    "other people": (
        WALK_TEMPLATE.format("Zoë", "4", "feet", "Li Wei", "9", "feet", "Li Wei"),
        [(1, 5)],
    ),
    "word inserted": (QUESTION.replace("while", "and meanwhile"), [(1, 0)]),
    "first half": (QUESTION[: QUESTION.index(" while")], [(1, 0)]),
    "short item": (f"{SHORT_QUESTION} {QUESTION}", [(1, 0), (2, 0)]),
    "two people": (GIFT_TEMPLATE.format("Zoë", "Omar", "Omar", "Omar"), [(5, 2)]),
    "three people": (GIFT_TEMPLATE.format("Zoë", "Omar", "Ines", "Omar"), []),
    "one person": (GIFT_TEMPLATE.format("Omar", "Omar", "Omar", "Omar"), []),
    "long stretch": (
        WALK_TEMPLATE.format("Zoë", "4", "feet", "Omar", "9", "feet", "Ines"),
        [(1, 3)],
    ),
    "mixed units": (
        WALK_TEMPLATE.format("Alice", "3", "miles", "Bob", "12", "km", "Bob"),
        [],
    ),
    "a few words": ("to the market with a heavy basket", []),
    "only numbers": ("3 + 4 = ?", []),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def matches(spark, benchmark):
    rng = random.Random(5)
    texts = [f"{prose(rng, 40)} {text} {prose(rng, 40)}" for text, _ in CASES.values()]
    docs = documents(spark, list(enumerate(texts)))
    rows = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    item_matches = list_matches(docs, benchmark).orderBy("item_id").collect()
    return {
        case: (
            row,
            [match for match in item_matches if match.excerpt_id == row.excerpt_id],
        )
        for case, row in zip(CASES, rows, strict=True)
    }


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_benchmark_items(matches, case):
    (row, item_matches), expected = matches[case], CASES[case][1]
    assert [(match.item_id, match.changed_slots) for match in item_matches] == expected
    assert (row.contaminated, row.n_items) == (bool(expected), len(expected))
    closest = [(row.closest.item_id, row.closest.changed_slots)] if row.closest else []
    assert closest == expected[:1]


def test_inconsistent_names_limit_match_to_spans_between_them(matches):
    (consistent,), (partial,) = (
        matches[case][1] for case in ("other people", "long stretch")
    )
    assert consistent.item_tokens == consistent.matched_tokens == 27
    assert partial.matched_tokens == 21


def test_preserves_edge_case_rows_and_detects_leak_at_end_of_long_text(
    spark, benchmark
):
    split_item_rows = [(1, "Name the largest"), (2, "desert today.")]
    leaked_rows = [
        (-7, prose(random.Random(6), 80_000) + " " + QUESTION),
        (None, SHORT_QUESTION),
        (None, SHORT_QUESTION),
    ]
    docs = documents(
        spark, [*make_edge_case_rows(), *split_item_rows, *leaked_rows], partitions=1
    )
    assert collect_row_counts(
        decontaminate(docs, benchmark), "doc_id", "text"
    ) == Counter(make_edge_case_rows() + split_item_rows)


def test_passage_shared_by_many_documents_and_items_is_aligned_once(spark):
    rng = random.Random(7)
    passage = prose(rng, 14)
    items = [(item_id, f"{passage} q{prose(rng, 20)}") for item_id in range(200)]
    rows = [(n, f"{prose(rng, n % 50)} {passage} {prose(rng, 20)}") for n in range(300)]
    docs = documents(spark, [*rows, rows[0], (300, items[77][1])])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(docs, benchmark).select("n_items", "closest.item_id")
    assert collect_row_counts(result_df, "n_items", "item_id") == {
        (200, 0): 301,
        (200, 77): 1,
    }
    assert collect_row_counts(list_matches(docs, benchmark), "n_documents") == {
        (300,): 200,
        (1,): 200,
    }


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert decontaminate(documents(spark, []), benchmark).collect() == []
    assert (
        decontaminate(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )
