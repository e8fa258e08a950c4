"""Test results and query plans under data skew, where one key holds a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    row_number,
    spark_partition_id,
)

from claimloom.operators import quality, rules
from claimloom.operators.events import (
    get_first_event_after_index,
    build_person_bloom_filter,
)
from claimloom.operators.exposure import drug_eras
from claimloom.operators.intervals import merge_intervals
from claimloom.operators.skew import (
    explode_range,
    find_hot_keys,
    join_lookup,
    rank_in_groups,
)
from claimloom.operators.staging import STAGED_TABLES, StagedClaims
from claimloom.plans import conditions, reports
from claimloom.plans.inputs import open_staged
from claimloom.sources.store import TableStore
from claimloom.study import Study
from tests.builders import claim, make_summary_rows, summary, write_folder
from tests.compare import assert_tables_equal, rows


@pytest.fixture
def tiny_partitions(configure):
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def claims(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 2000)) as bene_id",
        "date_add(date'2009-01-01', int(id * 7919 % 701)) as from_dt",
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_uses_skew_join_with_aggregated_lookup(
    tiny_partitions, capsys, claims, how
):
    lookup = (
        claims.filter("bene_id < 1000")
        .groupBy("bene_id")
        .agg(F.min("id").alias("first"))
    )
    plain_join = claims.join(lookup, "bene_id", how)
    skew_join = join_lookup(claims, lookup, "bene_id", how)
    assert "skew=true" not in get_final_plan(plain_join, capsys)
    assert "skew=true" in get_final_plan(skew_join, capsys)
    assert_tables_equal(skew_join, plain_join)


def test_join_lookup_matches_int_and_long_keys(spark):
    int_lookup = spark.range(5).selectExpr("int(id) as id")
    assert join_lookup(spark.range(9), int_lookup, "id").count() == 5


def test_first_event_after_index_uses_skew_join(tiny_partitions, capsys, claims):
    members = claims.groupBy("bene_id").agg(F.min("from_dt").alias("index_dt"))
    assert "skew=true" in get_final_plan(
        get_first_event_after_index(members, claims), capsys
    )


def test_quality_rules_use_skew_join(tiny_partitions, capsys, claims):
    people = claims.selectExpr("bene_id", "from_dt as death_dt")
    rules_by_name = {"after_death": quality.STARTS_BEFORE_DEATH}
    counts = rules.count_violations(
        claims, rules_by_name, rules.person_status(people, rules_by_name)
    )
    assert "skew=true" in get_final_plan(counts, capsys)


def test_quality_rules_prefilter_with_broadcast_semi_join(
    tiny_partitions, capsys, claims
):
    people = claims.selectExpr(
        "bene_id", "if(bene_id = '7', from_dt, null) as death_dt"
    )
    rules_by_name = {
        "dated": quality.HAS_START,
        "after_death": quality.STARTS_BEFORE_DEATH,
    }
    counts = rules.count_violations(
        claims, rules_by_name, rules.person_status(people, rules_by_name), 2**30
    )
    assert "BroadcastHashJoin LeftSemi" in get_final_plan(counts, capsys)
    assert rows(counts) == [("after_death", 19, 60_000), ("dated", 0, 60_000)]


def test_duplicate_row_fan_out_is_distributed_or_avoided(spark, tmp_path):
    duplicated_summaries = make_summary_rows("A") + 999 * [summary("A", 2009)]
    data_dir = write_folder(
        tmp_path,
        summaries=duplicated_summaries,
        outpatient_claims=[claim("A", 0, "311")],
    )
    study = Study(open_staged(spark, data_dir))
    partition_sizes = [
        n for _, n in rows(study.cohort.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 1_000_000
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )
    assert study.counted_cohort.count() == 1000
    report_rows = rows(reports.table_one(spark, data_dir))
    assert [value for *_, value in report_rows[:2]] == ["1,000,000", "78.0 (0.0)"]


def test_find_hot_keys_detects_skewed_key_with_few_false_positives(spark):
    people = spark.range(600_000).selectExpr("if(id % 3 = 0, 0, id) as bene_id")
    flagged = people.filter(find_hot_keys(people, "bene_id"))
    n_hot_rows, n_false_positives = flagged.selectExpr(
        "count_if(bene_id = 0)", "count_if(bene_id > 0)"
    ).first()
    assert n_hot_rows == 200_000 and n_false_positives < 100


def test_drug_eras_are_independent_of_hot_key_predicate(claims):
    fills = claims.selectExpr(
        "bene_id",
        "id % 2 as ingredient",
        "from_dt as start_dt",
        "from_dt + 9 as end_dt",
    )
    assert_tables_equal(
        drug_eras(fills, hot=expr("nullif(bene_id, '7') = '0'")), drug_eras(fills)
    )


@pytest.mark.parametrize("distinct", [False, True])
def test_merged_intervals_match_with_and_without_skew_handling(claims, distinct):
    intervals = claims.selectExpr(
        "nullif(bene_id, '7') as bene_id",
        "nullif(id % 5, 0) as claim",
        "from_dt as start_dt",
        "date_add(from_dt, int(id % 4) * 9) as end_dt",
    )
    merged = merge_intervals(intervals, ["bene_id"], 3, distinct, hot_keys=False)
    assert_tables_equal(
        merged,
        merge_intervals(
            intervals.distinct() if distinct else intervals, ["bene_id"], 3
        ),
    )


def test_bloom_filter_keeps_all_members_with_few_false_positives(spark):
    population = spark.range(100_000).selectExpr("id", "string(id) as bene_id")
    filtered = build_person_bloom_filter(population.filter("id < 2000"), words=500)(
        population
    )
    n_members, n_false_positives = filtered.selectExpr(
        "count_if(id < 2000)", "count_if(id >= 2000)"
    ).first()
    assert n_members == 2000 and n_false_positives < 7000


@pytest.mark.parametrize("keys", [["bene_id"], []], ids=["hot group", "one group"])
def test_ranks_across_partitions_match_window_row_number(tiny_partitions, claims, keys):
    order_by = ["from_dt", "id"]
    expected = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    assert_tables_equal(
        rank_in_groups(claims, keys, order_by), claims.withColumn("rank", expected)
    )


def test_global_rank_avoids_redundant_sort(tiny_partitions, claims):
    plan = (
        rank_in_groups(claims, [], ["from_dt", "id"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    sort_nodes = [line for line in plan.toString().splitlines() if "Sort [" in line]
    assert not any("from_dt" in line for line in sort_nodes)


@pytest.mark.parametrize("spread", [False, True])
def test_explode_range_handles_block_boundaries(spark, spread):
    lengths = spark.range(1).selectExpr(
        "explode(array(null, -1, 0, 1, 4096, 4097, 9000)) as n"
    )
    grouped = explode_range(lengths, "n", "copy", spread).groupBy("n")
    stats = grouped.agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert rows(stats) == [(n, n, n, 0, n - 1) for n in (1, 4096, 4097, 9000)]


def test_filters_are_pushed_down_to_stored_staging_scans(spark, capsys, messy_dir):
    store = TableStore(spark)
    staged = open_staged(spark, messy_dir)
    store.save_all({name: staged.table(name) for name in STAGED_TABLES})
    study = Study(StagedClaims(store.load))
    eligibility_plan = get_final_plan(study.eligibility, capsys)
    assert "StringStartsWith(icd9,311)" in eligibility_plan
    assert "In(year, [2008,2009])" in eligibility_plan
    scores_plan = get_final_plan(study.scores, capsys)
    assert (
        "GreaterThanOrEqual(dx_dt,2008-01-02), LessThanOrEqual(dx_dt,2009-12-31)"
        in scores_plan
    )
    assert "ReadSchema: struct<bene_id:string,dx_dt:date,icd9:string>" in scores_plan


def test_raw_claims_scan_prunes_unused_columns(spark, capsys, messy_dir):
    plan = get_final_plan(conditions.top_diagnoses(spark, messy_dir), capsys)
    assert "struct<desynpuf_id:string,clm_from_dt:string,icd9_dgns_cd_1:string>" in plan
