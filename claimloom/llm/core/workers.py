"""Python worker configuration for running the operators with low memory usage."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import claimloom

# Arrow batches default to 10,000 rows, and the JVM and the worker each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def configure_workers(spark: SparkSession) -> None:
    """Apply worker defaults without overriding existing session settings."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    # Extend PYTHONPATH so that local workers can import the package even if it is not installed.
    package_parent = str(Path(claimloom.__file__).resolve().parents[1])
    paths = [*worker_env.get("PYTHONPATH", "").split(os.pathsep), package_parent]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def release_memory() -> None:
    """Release unused memory to the OS, since a worker may be idle for many stages."""
    pa.default_memory_pool().release_unused()
