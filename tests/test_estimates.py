"""Tests that sketch, sampling and bootstrap estimates stay within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from claimloom.operators import sketches
from claimloom.operators.sampling import PersonSample
from claimloom.plans import estimates, outcomes, staging
from claimloom.plans.inputs import open_table
from claimloom.plans.sql import SqlStatements
from tests.compare import rows, run_sql


@pytest.fixture(params=["messy_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_non_null_rows(data_dir: str, query_name: str, *columns: str) -> list[tuple]:
    """Run a named SQL query, select the given columns and drop rows containing nulls."""
    table = run_sql(data_dir, SqlStatements()[query_name]).select(columns).drop_null()
    return list(zip(*table.to_pydict().values()))


def test_frequent_drug_estimates_are_within_error_bounds(spark, data_dir):
    fills = [
        (day.year, ndc)
        for day, ndc in query_non_null_rows(
            data_dir, "stage_drug_events", "fill_dt", "ndc"
        )
    ]
    exact_counts = Counter(fills)
    yearly_totals = Counter(year for year, _ in fills)
    result = rows(estimates.approx_frequent_drugs(spark, data_dir))
    frequent_keys = {
        key for key, n in exact_counts.items() if 200 * n >= yearly_totals[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in result}
    for year, ndc, n_year, estimate in result:
        assert (
            n_year == yearly_totals[year] and exact_counts[year, ndc] >= 0.004 * n_year
        )
        assert abs(estimate - exact_counts[year, ndc]) <= 0.001 * n_year


def test_frequent_drugs_when_cardinality_exceeds_sketch_capacity(spark):
    ndc = "case when id % 200 = 0 then 'just' when id % 280 = 1 then 'not' else string(id) end"
    fills_df = spark.range(400_000).selectExpr(
        "date'2009-01-01' as fill_dt", f"{ndc} as ndc"
    )
    expected = (2009, "just", 400_000, pytest.approx(2000, abs=200))
    assert rows(sketches.find_frequent_drugs(fills_df)) == [expected]


def test_condition_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    diagnoses_df = spark.range(600_000).selectExpr(
        "string(id % 500000) as bene_id", "if(id < 300000, '4280', '5859') as icd9"
    )
    overlap_df = sketches.estimate_condition_overlap(diagnoses_df).filter(
        "approx_both > 0"
    )
    ((*_, n_union, n_intersection),) = rows(overlap_df)
    assert (n_union, n_intersection) == pytest.approx((500_000, 100_000), abs=15_000)


def test_sample_includes_all_rows_for_sampled_beneficiaries(spark, messy_dir, tmp_path):
    counts = rows(
        staging.beneficiary_sample(spark, messy_dir, str(tmp_path), fraction=0.5)
    )
    sampled_ids = {bene_id for bene_id, *_ in counts}
    assert sampled_ids < {
        bene_id
        for (bene_id,) in query_non_null_rows(messy_dir, "listed_people", "bene_id")
    }
    counts_by_source = defaultdict(Counter)
    for table_path in tmp_path.iterdir():
        source_df = open_table(spark, messy_dir, table_path.stem)
        expected = [row for row in rows(source_df) if row[0] in sampled_ids]
        assert rows(spark.read.parquet(str(table_path))) == expected
        counts_by_source[table_path.stem.split("_")[0]].update(
            row[0] for row in expected
        )
    sources = ("bene", "inpatient", "outpatient", "drug")
    assert counts == sorted(
        (p, *[counts_by_source[source][p] for source in sources]) for p in sampled_ids
    )


def test_sample_cannot_overwrite_source(spark, tmp_path):
    with pytest.raises(ValueError, match="drawn from"):
        staging.beneficiary_sample(spark, str(tmp_path), f"file:{tmp_path}/")


def test_sample_membership_depends_only_on_id_and_seed(spark):
    def sample_ids(n_people: int, seed: int) -> set[int]:
        people_df = spark.range(n_people).selectExpr("string(id) as desynpuf_id")
        return {
            int(bene_id)
            for (bene_id,) in rows(PersonSample([people_df], 0.05, seed).people)
        }

    large_sample = sample_ids(100_000, seed=0)
    assert len(large_sample) == pytest.approx(5000, abs=300)
    assert (
        sample_ids(1000, seed=0)
        == {p for p in large_sample if p < 1000}
        != sample_ids(1000, seed=1)
    )


def test_bootstrap_returns_null_estimates_for_empty_input(spark, empty_dir):
    result = rows(outcomes.bootstrap_outcome_intervals(spark, empty_dir))
    assert [row[1:] for row in result] == [(0, None, None, None, None)] * 3
