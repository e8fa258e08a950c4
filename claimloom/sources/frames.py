"""Helpers for building DataFrames from constants and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants. ``rows`` must not be empty.

    Using Arrow gives Spark a relation of known size that needs no Python workers.
    """
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, zip(*rows), strict=True))), struct
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def fill_missing_report_rows(
    metrics: DataFrame, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Left join ``metrics`` onto the expected report ``rows``, so rows without data still appear.

    ``metrics`` has at most one row per report row, so it is safe to broadcast. The join keys are
    the columns it shares with ``schema``; its other columns are null for unmatched rows.
    """
    expected_df = create_constant_table(metrics.sparkSession, rows, schema)
    join_keys = [name for name in expected_df.columns if name in metrics.columns]
    return expected_df.join(broadcast(metrics), join_keys, "left")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each DataFrame's key as ``tag_col``."""
    return union_by_name(df.withColumn(tag_col, lit(key)) for key, df in dfs.items())
