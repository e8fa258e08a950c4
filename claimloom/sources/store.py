"""Named Parquet tables under one output location."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.functions.parsing import quoted
from claimloom.session import run_concurrently
from claimloom.sources.files import join_path, is_file, list_names
from claimloom.sources.scratch import make_scratch_path

_LOG = logging.getLogger(__name__)

# Matches Spark output: data files, success markers, checksums, partitions and temporary files.
_TABLE_ENTRY_PATTERN = re.compile(
    r"\.?(part-.*\.parquet|_SUCCESS)(\.crc)?|\w+=.*|_temporary|__magic.*"
)

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def save_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    Raises ``FileExistsError`` without writing if the path holds anything but Spark Parquet output.
    """
    _validate_overwrite_target(df.sparkSession, path)
    start_time = time.monotonic()
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS, **options)
    writer.partitionBy(*partition_by).parquet(path)
    _LOG.info("stored %s in %.1f s", path, time.monotonic() - start_time)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


class TableStore:
    """Reads and writes named tables under a job's output location.

    Without a ``root``, tables are written to the shared scratch directory and kept until the
    application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or make_scratch_path(spark, "store")

    def path(self, name: str) -> str:
        """Return the path of a table or report."""
        return join_path(self.root, name)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Overwrite a table and read it back; ``options`` are passed to the Parquet writer."""
        return save_table(df, self.path(name), partition_by, **options)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and read them back."""
        write_tasks = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def replace_partition(
        self, name: str, column: str, value: int, df: DataFrame
    ) -> None:
        """Overwrite a single partition, even if ``df`` is empty, leaving the others unchanged."""
        save_table(df, join_path(self.path(name), f"{column}={value}"))

    def has(self, name: str) -> bool:
        """Return whether anything has been stored under ``name``."""
        return any(list_names(self.spark, self.path(name)))

    def load(
        self,
        name: str,
        schema: StructType | str | None = None,
        merge_schemas: bool = False,
    ) -> DataFrame:
        """Read a stored table; ``merge_schemas`` aligns partitions whose columns differ."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name), mergeSchema=merge_schemas)


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    if is_file(spark, path):
        raise FileExistsError(f"{path} is a file, not a stored table")
    for name in list_names(spark, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} is not a stored table: it holds {name}")
        if "=" in name:
            _validate_overwrite_target(spark, join_path(path, name))
