"""Test code set expansion and prefix matching."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimloom.functions.charlson import CONDITION_BITS, CONDITIONS
from claimloom.operators import codesets, comorbidity
from claimloom.sources.frames import create_constant_table
from tests.compare import assert_tables_equal, rows

RANGE_SCHEMA = "condition_name string, code_lo string, code_hi string"


def expand_ranges(spark, *ranges):
    ranges_df = create_constant_table(
        spark, [("c", *bounds) for bounds in ranges], RANGE_SCHEMA
    )
    return dict(rows(codesets.expand_code_ranges(ranges_df), "prefix", "n_ranges"))


def test_range_expansion_preserves_zero_padding_without_truncation(spark):
    range_counts = expand_ranges(
        spark, ("098", "101"), ("99", "100"), ("008", "9"), ("V43", "V43")
    )
    single_range_counts = dict.fromkeys(
        ["098", "099", "101", "99", "008", "009", "V43"], 1
    )
    assert range_counts == {**single_range_counts, "100": 2}


def test_range_expansion_skips_malformed_ranges(spark):
    assert (
        expand_ranges(
            spark, ("5", "4"), ("V1", "V3"), ("1.0", "1.2"), (" 1", "2"), ("１", "３")
        )
        == {}
    )


def test_range_expansion_handles_wide_ranges_and_long_codes(spark):
    assert len(expand_ranges(spark, ("00000", "20000"))) == 20_001
    assert list(expand_ranges(spark, ("9" * 24 + "0", "9" * 24 + "1"))) == [
        "9" * 24 + d for d in "01"
    ]


def test_range_expansion_handles_arbitrary_length_bounds(spark):
    assert expand_ranges(spark, ("1" + "0" * 39, "5"), ("0" * 50 + "2", "1")) == {}
    rollover_codes = ["1" + "9" * 44, "2" + "0" * 44, "2" + "0" * 43 + "1"]
    actual = expand_ranges(
        spark, (rollover_codes[0], rollover_codes[-1]), ("0", "0" * 60 + "1")
    )
    assert set(actual) == {*rollover_codes, "0", "1"}
    with pytest.raises(Exception, match="too many codes"):
        expand_ranges(spark, ("1", "5" + "0" * 30))


def test_charlson_codes_match_expanded_ranges(spark):
    bounds = [
        (c.name, entry.split("-")) for c in CONDITIONS for entry in c.codes.split()
    ]
    ranges_df = create_constant_table(
        spark, [(name, b[0], b[-1]) for name, b in bounds], RANGE_SCHEMA
    )
    code_rows = rows(codesets.charlson_codes(spark), "condition", "prefix")
    assert code_rows == rows(
        codesets.expand_code_ranges(ranges_df), "condition_name", "prefix"
    )
    assert len(code_rows) == 235
    assert [prefix for name, prefix in code_rows if name == "hiv_aids"] == [
        "042",
        "043",
        "044",
    ]


@pytest.mark.parametrize("depth", [2, 8], ids=["by category", "by every length"])
@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_prefix_join_matches_brute_force(spark, depth, small):
    prefixes = [
        "",
        "1",
        "é",
        *["101" + "".join(bits) for bits in product("01", repeat=depth)],
    ]
    prefixes += ["101", "101", "1010"]
    codes = ["", "1", "10", "é1", "101", "10100", "1010011010101", "2"]
    code_set = codesets.CodeSet.from_table(
        create_constant_table(spark, zip(prefixes), "prefix string")
    )
    events_df = create_constant_table(spark, zip([*codes, None]), "icd9 string")
    matched_df = codesets.match_code_prefixes(events_df, replace(code_set, small=small))
    assert rows(matched_df) == sorted(
        (c, p) for c in codes for p in prefixes if c.startswith(p)
    )


def test_large_code_set_is_not_broadcast(spark):
    prefixes_df = spark.range(codesets.MAX_BROADCAST_PREFIXES + 1).selectExpr(
        "string(id) as prefix"
    )
    assert not codesets.CodeSet.from_table(prefixes_df).small


def test_bitmask_and_table_scores_match_for_all_condition_combinations(spark):
    beneficiaries_df = spark.range(1, 2 ** len(CONDITIONS)).selectExpr(
        "id as bene_id", "id as conditions"
    )
    structs_sql = ", ".join(
        f"('{c.name}', {c.weight}L, {CONDITION_BITS[c.name]})" for c in CONDITIONS
    )
    conditions_df = beneficiaries_df.selectExpr(
        "*", f"inline(array({structs_sql})) as (condition, weight, bit)"
    )
    table_scores_df = comorbidity.charlson_index(
        conditions_df.filter("conditions & bit != 0"),
        codesets.charlson_hierarchy(spark),
    )
    bitmask_scores_df = comorbidity.with_charlson_scores(beneficiaries_df)
    assert_tables_equal(bitmask_scores_df, table_scores_df)
    assert bitmask_scores_df.agg(
        F.min("charlson_index"), F.max("charlson_index")
    ).first() == (1, 29)
