"""Skew-aware joins, ranking and row explosion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from claimloom.sources.scratch import materialize

_EXPLODE_BLOCK_SIZE = 4096
_KEY_BUCKETS = 16_384

# A hash bucket is hot when its row count exceeds twice the mean by more than this margin.
HOT_KEY_ROWS = 100_000


def find_hot_keys(df: DataFrame, key: str) -> Column:
    """Return a predicate matching every key too large for one task, with few false positives.

    Triggers one Spark job over the column. Rows are counted in a fixed number of hash buckets,
    which bounds both the shuffle size and the data collected to the driver.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = HOT_KEY_ROWS + 2 * sum(bucket_sizes.values()) / _KEY_BUCKETS
    return bucket.isin(
        [bucket_id for bucket_id, n_rows in bucket_sizes.items() if n_rows > threshold]
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has few rows per key.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle and no later step relies on their partitioning. Aggregating the
    lookup on the key just before the join, or the result just after, silently disables this.
    Adding the key's hash as a second join key forces a dedicated shuffle without changing which
    rows match. The lookup is still broadcast if Spark finds it small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = expr(f"hash(string({join_keys[0]}))")
    left = df.withColumn("_lane", key_hash)
    right = lookup.withColumn("_lane", key_hash)
    return left.join(right, [*join_keys, "_lane"], how).drop("_lane")


def rank_in_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Assign 1-based row numbers within each group without sorting a whole group in one task.

    ``order_by`` must be unique within a group, and ``keys`` must not be null. Rows are evenly
    range-partitioned, then materialized to keep the partition assignment stable. Each partition is
    ranked independently, and ranks are offset by the group's row count in preceding partitions.
    """
    if not keys:
        return _rank_globally(df, order_by, rank_col)
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranked")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys, "_slice", F.sum("count").over(preceding_window).alias("_carried")
        )
        .filter("_carried is not null")
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.withColumn(rank_col, local_rank)
        .join(broadcast(offsets), [*keys, "_slice"], "left")
        .select(*df.columns, expr(f"{rank_col} + coalesce(_carried, 0) as {rank_col}"))
    )


def explode_range(
    df: DataFrame, length: str, index_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row ``length`` times, with a 0-based index in ``index_col``.

    Rows are exploded in blocks to avoid building large arrays. With ``spread``, the blocks are
    repartitioned first, which suits small inputs whose rows may each have a large fan-out.
    """
    blocks = df.filter(f"{length} > 0").selectExpr(
        "*",
        f"explode(sequence(0L, bigint({length}) - 1, {_EXPLODE_BLOCK_SIZE}L)) as _block",
    )
    if spread:
        blocks = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    index_expr = f"explode(sequence(_block, least(_block + {_EXPLODE_BLOCK_SIZE}, bigint({length})) - 1))"
    return blocks.selectExpr("*", f"{index_expr} as {index_col}").drop("_block")


def _rank_globally(df: DataFrame, order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Rank all rows as one group, numbering each partition's rows as they are materialized.

    A window over the partitions would add a shuffle and send several of them to the same task.
    """
    id_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
    partitioned = materialize(partitioned, "ranked")
    cumulative_window = Window.partitionBy(lit(0)).orderBy("_slice")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            "_slice",
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    with_offsets = partitioned.join(broadcast(offsets), "_slice")
    return with_offsets.select(*df.columns, expr(f"_place + _shift as {rank_col}"))
