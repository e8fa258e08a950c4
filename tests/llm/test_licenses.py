"""Tests for exact and fuzzy matching of license phrases and notices."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.alignment import Aligner
from claimloom.llm.license_texts import NOTICES, LicenseTemplate
from claimloom.llm.licenses import scan_licenses
from tests.llm.corpora import documents, apply_random_edits, make_edge_case_rows, prose

LICENSE_GRANT_WORDS = re.findall(r"\w+", NOTICES[0].text)
FILLER = prose(random.Random(12), 100)

CASES = {
    "repeated": ("MIT license; mit_LICENSE", [(0, "mit license"), (2, "mit license")]),
    "nested": (
        "GNU Lesser General\nPublic License",
        [(1, "lesser general public license"), (2, "general public license")],
    ),
    "near misses": (
        "submit license, mit licenses, mit\u00a0license, general license public",
        [],
    ),
    "ends in a first word": ("apache", []),
    "starts with a last word": ("license", []),
    "whole notice": (
        f"{FILLER} {' '.join(LICENSE_GRANT_WORDS)} {FILLER}",
        [(100, "mit grant")],
    ),
    "twice": (
        " ".join(LICENSE_GRANT_WORDS * 2),
        [(0, "mit grant"), (len(LICENSE_GRANT_WORDS), "mit grant")],
    ),
    "drifting": (
        " ".join(
            [
                *LICENSE_GRANT_WORDS[:15],
                "x",
                *LICENSE_GRANT_WORDS[15:30],
                "y z",
                *LICENSE_GRANT_WORDS[30:45],
                *LICENSE_GRANT_WORDS[46:],
            ]
        ),
        [(0, "mit grant")],
    ),
    "beheaded": (" ".join(LICENSE_GRANT_WORDS[5:]), [(0, "mit grant")]),
    "half": (
        " ".join(LICENSE_GRANT_WORDS[: len(LICENSE_GRANT_WORDS) // 2]) + " " + FILLER,
        [],
    ),
    "reordered": (" ".join(LICENSE_GRANT_WORDS[35:] + LICENSE_GRANT_WORDS[:35]), []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *enumerate(text for text, _ in CASES.values()),
        (0, CASES["repeated"][0]),
        *make_edge_case_rows(),
    ]
    results = scan_licenses(documents(spark, rows, partitions=1)).collect()
    assert len(results) == len(rows)
    return {row.text: row for row in results}


@pytest.mark.parametrize("case", CASES)
def test_license_match_positions(scanned, case):
    text, expected = CASES[case]
    assert [
        (match.first_word, match.name) for match in scanned[text].licenses
    ] == expected


def test_scores_and_word_counts(scanned):
    (fuzzy_match,) = scanned[CASES["drifting"][0]].licenses
    assert fuzzy_match.score == (len(LICENSE_GRANT_WORDS) - 1) / (
        len(LICENSE_GRANT_WORDS) + 2
    )
    for text, row in scanned.items():
        lowercased = (text or "").encode().lower()
        assert row.n_words == len(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        )


def test_matches_long_templates_with_repeated_phrases(spark):
    # Synthetic terms that repeat a few phrases many times, as a full license text does.
    rng = random.Random(14)
    phrases = [prose(rng, 4) for _ in range(6)]
    terms = " ".join(
        f"{prose(rng, rng.randint(3, 15))} {rng.choice(phrases)}" for _ in range(80)
    )
    n_words = len(terms.split())
    filler = prose(rng, 2000)
    texts = [
        terms,
        " ".join([terms] * 3),
        apply_random_edits(rng, terms, 50),
        " ".join(phrases * 100),
    ]
    docs = documents(
        spark, [(n, f"{filler} {text} {filler}") for n, text in enumerate(texts)]
    )
    result_df = scan_licenses(docs, [LicenseTemplate("terms", "own", terms)]).orderBy(
        "doc_id"
    )
    assert [
        [(m.first_word, m.n_words, m.score) for m in r.licenses]
        for r in result_df.collect()
    ] == [
        [(2000, n_words, 1.0)],
        [(2000 + i * n_words, n_words, 1.0) for i in range(3)],
        [(2000, n_words, (n_words - 50) / n_words)],
        [],
    ]


@given(
    st.text("abc", min_size=1, max_size=12), st.text("abcd", max_size=30), st.booleans()
)
def test_bit_parallel_alignment_matches_dynamic_programming(template, words, anchored):
    edits = list(range(len(template) + 1))
    lcs = [0] * (len(template) + 1)
    expected = []
    for word in words:
        next_edits, next_lcs = [edits[0] + anchored], [0]
        for i, target in enumerate(template):
            next_edits.append(
                min(edits[i] + (word != target), edits[i + 1] + 1, next_edits[i] + 1)
            )
            next_lcs.append(max(lcs[i] + (word == target), lcs[i + 1], next_lcs[i]))
        edits, lcs = next_edits, next_lcs
        expected.append(edits[-1])
    aligner = Aligner(template)
    assert list(aligner.edits(words, anchored)) == expected
    assert aligner.common_words(words) == lcs[-1]
    assert any(match.score == 1 for match in aligner.copies(list(words), 0.8)) == (
        template in words
    )


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "none", "--")])
