"""Test descriptive statistics."""

from __future__ import annotations

import statistics

import pytest

from claimloom.operators import summaries
from claimloom.operators.persons import get_latest_records
from claimloom.sources.frames import create_constant_table
from tests.compare import rows


@pytest.fixture(scope="module")
def people(spark):
    values = [(0, "a", True), (2, "a", None), (7, "z", False), (None, None, True)]
    return create_constant_table(spark, values, "score int, kind string, flag boolean")


def test_mean_and_sample_stddev_ignore_nulls(people):
    expected = ("score", 3.0, pytest.approx(statistics.stdev([0, 2, 7])))
    assert rows(summaries.summarize_continuous(people, ["score"])) == [expected]


def test_frequency_weights_match_repeated_rows(people):
    weighted = people.selectExpr("score", "coalesce(score, 1) as copies")
    values = [2] * 2 + [7] * 7
    expected = ("score", statistics.mean(values), statistics.stdev(values))
    result = summaries.summarize_continuous(weighted, ["score"], "copies")
    assert rows(result) == [pytest.approx(expected)]


def test_proportions_include_nulls_and_unlisted_values_in_denominator(people):
    by_kind = summaries.summarize_categories(people, "kind", {"a": "A", "b": "B"})
    assert rows(by_kind) == [("A", 2, 0.5), ("B", 0, 0.0)]
    by_band = summaries.summarize_bands(
        people, "score", {"low": (0, 2), "top": (3, None)}
    )
    assert rows(by_band) == [("low", 2, 0.5), ("top", 1, 0.25)]
    assert rows(summaries.summarize_flags(people, ["flag"])) == [("flag", 2, 0.5)]


def test_empty_input_still_returns_summary_rows(people):
    assert rows(summaries.summarize_flags(people.filter("false"), ["flag"])) == [
        ("flag", 0, None)
    ]


def test_table_one_uses_thousands_separators_and_rounds_half_to_even(spark):
    cohort = spark.range(1600).selectExpr(
        "70 + id % 2 as age_at_index",
        "if(id < 100, 'F', null) as sex",
        "if(id < 300, '1', '4') as race_cd",
        "bigint(id < 200) as charlson_index",
        "boolean(null) as cms_depression_flag_2009",
        "true as hospitalized_1y",
        "false as died_1y",
    )
    values = [row.value for row in summaries.table_one(cohort).collect()]
    assert values[:4] == ["1,600", "70.5 (0.5)", "6.2%", "18.8%"]
    assert values[7:] == [
        "0.12 (0.33)",
        "87.5%",
        "12.5%",
        "0.0%",
        "0.0%",
        "100.0%",
        "0.0%",
    ]


def test_latest_record_takes_all_columns_from_same_row(spark):
    values = [
        ("A", 1, 9, 9),
        ("A", 2, 1, 2),
        ("A", 2, 2, 1),
        (None, 1, 0, 0),
        (None, 3, None, 5),
    ]
    df = create_constant_table(spark, values, "bene_id string, year int, x int, y int")
    assert rows(get_latest_records(df)) == [(None, 3, None, 5), ("A", 2, 2, 1)]
