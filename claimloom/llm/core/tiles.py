"""Pairwise comparison within hash buckets of any size, without materializing the pairs.

Each bucket is split into blocks of bounded size, and each pair of blocks (a *tile*) is processed
by one task. A typical bucket fits in a single tile. Tasks return spanning forests or counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimloom.llm.core.batches import Columns, map_small_groups, numbers
from claimloom.operators.skew import join_lookup

# Row slices of a tile's two blocks. They are equal when a block is compared with itself.
Tile = tuple[slice, slice]

_TILE_KEY = ("bucket", "first_block", "second_block")


def assign_tiles(
    members_df: DataFrame, block_capacity: int, merge_equal: bool = False
) -> DataFrame:
    """Replicate each ``node`` in a ``bucket`` once per tile that it belongs to.

    Each block has a total ``weight`` of about ``block_capacity``. Members flagged as ``visitor``
    are probe-only: they are compared with non-visitors, but not with each other. Buckets with no
    pairs to compare are dropped. With ``merge_equal``, buckets with identical members are
    deduplicated, keeping the lowest bucket id.
    """
    bucket_stats_df = members_df.groupBy("bucket").agg(
        expr(
            f"int(ceil(sum(if(visitor, 0, weight)) / {block_capacity})) as resident_blocks"
        ),
        expr(
            f"int(ceil(sum(if(visitor, weight, 0)) / {block_capacity})) as visitor_blocks"
        ),
        expr("bit_xor(xxhash64(node, visitor)) as membership"),
        F.min("node").alias("lowest"),
        F.max("node").alias("highest"),
    )
    bucket_stats_df = bucket_stats_df.filter("resident_blocks > 0 and lowest < highest")
    if merge_equal:
        bucket_stats_df = bucket_stats_df.groupBy(*bucket_stats_df.columns[1:]).agg(
            F.min("bucket").alias("bucket")
        )
    bucket_stats_df = bucket_stats_df.select(
        "bucket", "resident_blocks", "visitor_blocks"
    )
    block_expr = (
        "if(visitor, resident_blocks + pmod(hash(node), visitor_blocks),"
        " pmod(hash(node), resident_blocks))"
    )
    paired_blocks_expr = (
        "sequence(0, resident_blocks - 1 + if(visitor, 0, visitor_blocks))"
    )
    return (
        join_lookup(members_df, bucket_stats_df, "bucket")
        .selectExpr(
            "bucket",
            "node",
            f"{block_expr} as block",
            f"explode({paired_blocks_expr}) as partner",
        )
        .selectExpr(
            "node",
            "bucket",
            "block",
            "least(block, partner) as first_block",
            "greatest(block, partner) as second_block",
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch, list[Tile]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles.

    ``tiled_df`` is the output of ``assign_tiles``, optionally with additional columns.
    """

    def process_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        block, first_block, second_block = numbers(
            batch, "block", "first_block", "second_block"
        )
        starts, ends = offsets[:-1], offsets[1:]
        n_left, n_right = (
            np.add.reduceat(block == side, starts, dtype=int)
            for side in (first_block, second_block)
        )
        spans = np.column_stack((starts, starts + n_left, ends - n_right, ends))[
            n_left * n_right > 0
        ]
        yield func(batch, [(slice(a, b), slice(c, d)) for a, b, c, d in spans.tolist()])

    return map_small_groups(
        tiled_df, _TILE_KEY, ("block", "node"), process_batch, schema
    )
