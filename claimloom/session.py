"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE coalesces shuffle partitions, checks sizes before broadcasting and handles skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A study run generates several hundred classes; the default cache of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is regenerated after every AQE stage; simple mode halves the cost.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs do not require them."""
    builder = SparkSession.builder.appName("claimloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Writing small tables sequentially underutilizes the cluster. The actions inherit the caller's
    job group, and all of them finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Wrap an action to run at most once; later callers wait for the same result or error."""
    start_lock, future = Lock(), Future()

    def wrapper() -> Any:
        if start_lock.acquire(blocking=False):
            try:
                future.set_result(action())
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    return wrapper
