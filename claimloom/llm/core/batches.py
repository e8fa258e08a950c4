"""Run NumPy code inside Spark tasks on Arrow batches of bounded size.

Functions passed to these helpers return their output as a sequence of columns in schema order.
Unsigned 64-bit hashes are reinterpreted as Spark longs with the same bit pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.core.arrays import run_bounds, slice_by_size
from claimloom.llm.core.workers import configure_workers, release_memory

Columns = Sequence[Any]
Batches = Iterable[pa.RecordBatch]

# Text is processed in chunks so that temporary arrays roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 64


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map the batches of each partition to any number of output batches."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        yield from filter(
            len, (_to_record_batch(columns, arrow_schema) for columns in func(batches))
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of rows to one output batch. The ``text`` column must be non-null."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def map_text_chunks(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and the row offsets of the group boundaries.

    Grouping keys must be non-null integers, and the caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        last_group: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*last_group, batch])
            group_offsets = run_bounds(*numbers(batch, *keys))[:-1]
            if group_offsets[-1]:
                yield from func(batch[: group_offsets[-1]], group_offsets)
            last_group = [batch[group_offsets[-1] :]]
        for batch in last_group:
            yield from func(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols),
        process_partition,
        schema,
    )


def make_text_udf(
    func: Callable[..., Columns], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. Its first argument must be non-null text."""
    arrow_schema = _prepare_arrow_execution(SparkSession.active(), schema)

    def run(*columns):
        chunks = slice_by_size(_sizes(columns[0]), chunk_bytes)
        results = (func(*[column[chunk] for column in columns]) for chunk in chunks)
        batches = [_to_record_batch(result, arrow_schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(run, StructType.fromDDL(schema))


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for chunk in slice_by_size(_sizes(batch["text"]), chunk_bytes):
            yield batch[chunk]


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named non-null numeric columns to NumPy arrays."""
    return [batch[name].to_numpy() for name in names]


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for column, field in zip(columns, arrow_schema, strict=True):
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        is_arrow = isinstance(column, pa.Array)
        arrays.append(
            column.cast(field.type) if is_arrow else pa.array(column, field.type)
        )
    return pa.record_batch(arrays, schema=arrow_schema)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    configure_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
