"""Test scratch tables, stored tables and upserts."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from claimloom.session import run_concurrently
from claimloom.sources.frames import create_constant_table
from claimloom.sources.scratch import materialize, get_shared_folder
from claimloom.sources.store import TableStore
from claimloom.sources.upserts import UpsertTable
from tests.compare import rows

SCHEMA = "k int, v int"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["k"], max_changes=4
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_save_drops_stale_partitions_despite_dynamic_overwrite_mode(spark, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = TableStore(spark)
    store.save(
        "t", create_constant_table(spark, [(1, 1), (2, 2)], SCHEMA), partition_by=["k"]
    )
    assert rows(
        store.save("t", create_constant_table(spark, [(2, 5)], SCHEMA), ["k"])
    ) == [(2, 5)]


def test_save_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "cohort").mkdir()
    (tmp_path / "cohort" / "notes.txt").write_text("keep")
    for name in ("cohort", "cohort/notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            TableStore(spark, str(tmp_path)).save(name, spark.range(1))
    assert (tmp_path / "cohort" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("foreign", ["a-note.txt", "year=2009/a-note.txt"])
def test_save_detects_unrelated_file_among_many_part_files(spark, tmp_path, foreign):
    (tmp_path / "t" / "year=2009").mkdir(parents=True)
    for name in [foreign, *[f"part-{number}.parquet" for number in range(2000)]]:
        (tmp_path / "t" / name).touch()
    with pytest.raises(FileExistsError, match="a-note.txt"):
        TableStore(spark, str(tmp_path)).save("t", spark.range(1))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_upserts_match_reference_dict_across_snapshots(spark, table):
    rng, expected, expected_versions = Random(1), {}, []
    for version in range(10):
        keys = rng.sample([None, 1, 2, 3, 4, 5], 4)
        updates = {key: [version] * rng.randint(1, 2) for key in keys[:2]}
        deleted_keys = keys[1:3]
        table.upsert(
            create_constant_table(
                spark, [(k, v) for k in updates for v in updates[k]], SCHEMA
            ),
            withdraw=create_constant_table(spark, zip(deleted_keys), "k int"),
        )
        expected = {
            k: values for k, values in expected.items() if k not in deleted_keys
        } | updates
        expected_versions.append(
            [
                (k, v)
                for k in sorted(expected, key=lambda k: k or 0)
                for v in expected[k]
            ]
        )
    assert [
        rows(table.read(before=version + 1)) for version in range(10)
    ] == expected_versions
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "0000000008-snapshot",
        "0000000009-changes",
    }


def test_only_latest_version_is_replayable_even_after_snapshot(spark, table):
    for version in (0, 1, 2, 3, 4, 4):
        table.upsert(
            create_constant_table(spark, [(version, 0)], SCHEMA), version=version
        )
    assert rows(table.read()) == [(key, 0) for key in range(5)]
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(create_constant_table(spark, [(0, 0)], SCHEMA), version=0)


def test_failed_upsert_leaves_table_unchanged_and_allows_retry(spark, table):
    assert rows(table.read()) == []
    table.upsert(create_constant_table(spark, [(1, 1), (2, 2)], SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) as k", "int(6 / (id - 3)) as v"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert rows(table.read()) == [(1, 1), (2, 2)]
    table.upsert(create_constant_table(spark, [(2, 7)], SCHEMA))
    assert rows(table.read()) == [(1, 1), (2, 7)]
