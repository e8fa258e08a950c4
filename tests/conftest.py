from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from claimloom.session import build_session
from tests.builders import write_folder
from tests.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scans(spark, configure):
    """Return a function that counts the scans that read rows during this test, by path suffix."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in to_list(status_store.executionsList())
        }

    @cache
    def get_scans(exec_id: int) -> list[str]:
        metric_ids = status_store.executionMetrics(exec_id).keys().mkString(" ").split()
        return [
            node.desc()
            for node in to_list(status_store.planGraph(exec_id).allNodes())
            if node.name().startswith("Scan")
            for metric in to_list(node.metrics())
            if metric.name() == "number of output rows"
            and str(metric.accumulatorId()) in metric_ids
        ]

    def count_scans(suffix: str) -> int:
        return sum(
            f"{suffix}]" in scan
            for exec_id in get_execution_ids() - prior_ids
            for scan in get_scans(exec_id)
        )

    prior_ids = get_execution_ids()
    return count_scans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset of about 2,000 people."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample dataset of about 20,000 people, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small dataset with many window boundary cases, duplicates and malformed strings."""
    return write_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_folder(tmp_path_factory.mktemp("empty"))
