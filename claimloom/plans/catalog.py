"""Discover and run jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom import plans
from claimloom.design import DEPRESSION_STUDY
from claimloom.operators.audit import profile_typed_columns
from claimloom.plans import delivery
from claimloom.plans.inputs import open_study
from claimloom.session import once, run_concurrently
from claimloom.sources.store import TableStore
from claimloom.study import Study

_NON_JOB_MODULES = ("catalog", "inputs", "sql")

# Jobs that accept a prebuilt ``study``.
_COHORT_JOBS = {"study_cohort", "table_one", "carrier_definition_comparison"}


def get_folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data folder, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name in _NON_JOB_MODULES:
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_candidate and "data_dir" in inspect.signature(function).parameters:
                jobs[name] = function
    return jobs


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the file ingestion jobs and those from ``get_folder_jobs``, keyed by name."""
    ingestion_jobs = (
        delivery.run_study,
        delivery.stage_delivery,
        delivery.load_raw_files,
    )
    return {job.__name__: job for job in ingestion_jobs} | get_folder_jobs()


def run_job(
    spark: SparkSession, name: str, source: str, out_dir: str, **settings: Any
) -> DataFrame:
    """Run a job with the ``settings`` it accepts and write its output to ``results/<name>``."""
    job = get_all_jobs()[name]
    job_params = inspect.signature(job).parameters
    kwargs = {"out_dir": out_dir, **settings}
    result = job(
        spark,
        source,
        **{key: value for key, value in kwargs.items() if key in job_params},
    )
    return TableStore(spark, out_dir).save(f"results/{name}", result)


def run_analyses(
    spark: SparkSession,
    job_names: Sequence[str],
    source: str,
    out_dir: str,
    **settings: Any,
) -> DataFrame:
    """Run several jobs concurrently and profile every column of their saved results.

    If ``study_cohort`` runs along with other jobs on the same cohort, that cohort is built once
    from ``source`` and passed to each of them as ``study``. The remaining jobs do not block on it.
    """
    cohort_jobs = _COHORT_JOBS.intersection(job_names)
    shared_study_jobs = (
        cohort_jobs if "study_cohort" in cohort_jobs and len(cohort_jobs) > 1 else ()
    )

    @once
    def get_shared_study() -> Study:
        design = settings.get("design", DEPRESSION_STUDY)
        return open_study(spark, source, design).written(TableStore(spark, out_dir))

    def run_analysis(name: str) -> DataFrame:
        study_kwargs = (
            {"study": get_shared_study()} if name in shared_study_jobs else {}
        )
        return run_job(spark, name, source, out_dir, **settings, **study_kwargs)

    tasks = [partial(run_analysis, name) for name in job_names]
    profile = profile_typed_columns(
        dict(zip(job_names, run_concurrently(spark, *tasks)))
    )
    return profile.withColumnRenamed("table_name", "job")
