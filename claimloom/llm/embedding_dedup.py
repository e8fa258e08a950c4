"""Deduplicate embeddings with random-hyperplane LSH, exact cosine similarity and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, posexplode

from claimloom.llm.core.batches import Batches, Columns, map_batches, numbers
from claimloom.llm.core.components import label_components, union_sets
from claimloom.llm.core.tiles import Tile, assign_tiles, map_tiles
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

# The high bits of a bucket id hold its table index, so earlier tables have smaller bucket ids.
_TABLE_SHIFT = 54
_VECTOR_KEY = ["digest", "checksum"]
_MAX_TABLES = (1 << 63 - _TABLE_SHIFT) - 1
_TYPICAL_BITS = 20


def tables_needed(threshold: float, bits: int, miss_rate: float) -> int:
    """Return the LSH table count for a false negative rate of at most ``miss_rate`` at the threshold."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def bits_needed(count: int, threshold: float, miss_rate: float) -> int:
    """Return enough signature bits for one bucket per vector, subject to the table count limit."""
    candidate_bits = range(max(count.bit_length(), _TYPICAL_BITS), 1, -1)
    return next(
        (
            n
            for n in candidate_bits
            if tables_needed(threshold, n, miss_rate) <= _MAX_TABLES
        ),
        1,
    )


def dedup_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    bits: int | None = None,
    miss_rate: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows are linked if their ``embedding`` values have the same dimension and a double-precision
    cosine similarity of at least ``threshold``, and their ``within`` values match. Rows with a null,
    empty, zero or non-finite vector, or a null ``within`` value, are never linked. Duplicate rows
    link to each other. ``component_id`` is the smallest ``vec_id`` in the connected component, and
    rows with that ``vec_id`` are marked ``kept``.

    Each LSH table hashes a vector to the signs of ``bits`` random projections. By default ``bits``
    scales with the row count to prevent quadratic growth in random collisions, and the table count
    is adjusted to keep recall constant. Identical vectors are compared only once. ``block_rows``
    limits memory usage per task.
    """
    bits = bits or bits_needed(vectors_df.count(), threshold, miss_rate)
    tables = tables_needed(threshold, bits, miss_rate)
    if bits > 62 or tables > _MAX_TABLES:
        raise ValueError(f"{bits} bits would need {tables} tables; choose fewer")
    keyed_df = _with_vector_keys(vectors_df, within)
    distinct_df = (
        keyed_df.filter("digest is not null")
        .groupBy(*_VECTOR_KEY, "space", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    schema = f"{distinct_df.schema.toNullable().toDDL()}, codes array<long>"
    distinct_df = materialize(
        map_batches(distinct_df, partial(_compute_signatures, tables, bits), schema),
        "vectors",
    )

    bucket_hash_expr = f"shiftrightunsigned(xxhash64(space, code), {64 - _TABLE_SHIFT})"
    members_df = distinct_df.select(
        "node", "space", posexplode("codes").alias("number", "code")
    )
    members_df = members_df.selectExpr(
        "node",
        f"shiftleft(bigint(number), {_TABLE_SHIFT}) | {bucket_hash_expr} as bucket",
        "1 as weight",
        "false as visitor",
    )
    tiled_df = assign_tiles(members_df, block_rows, merge_equal=True)
    tiled_df = tiled_df.join(
        distinct_df.select("node", "space", "embedding", "codes", "copies"), "node"
    )
    edges_df = map_tiles(
        tiled_df,
        partial(_link_similar_vectors, threshold),
        "a long, b long, links long",
    )
    edges_df = materialize(edges_df, "neighbours")

    degrees_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes_df = distinct_df.select(*_VECTOR_KEY, "node", "copies", "first_id").join(
        degrees_df, "node", "left"
    )
    components_df = label_components(nodes_df, edges_df.select("a", "b"), "first_id")
    return join_lookup(
        keyed_df.select("vec_id", *_VECTOR_KEY), components_df, _VECTOR_KEY, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) as n_links",
        "coalesce(smallest, vec_id) as component_id",
        "vec_id <=> coalesce(smallest, vec_id) as kept",
    )


def _with_vector_keys(vectors_df: DataFrame, within: str | None) -> DataFrame:
    """Add the blocking key ``space`` and the hashes used to identify exact duplicates.

    ``digest`` is null for rows that cannot be linked.
    """
    group_col = col(within) if within else lit(0)
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    is_valid = f"label is not null and {is_finite} and exists(embedding, x -> x != 0)"
    return vectors_df.select(
        "vec_id", "embedding", group_col.alias("label")
    ).selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) as space",
        f"if({is_valid}, xxhash64(label, embedding), null) as digest",
        "hash(label, embedding) as checksum",
    )


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return their flattened values and offsets."""
    values = embeddings.flatten().to_numpy().astype(float)
    offsets = embeddings.offsets.to_numpy() - embeddings.offsets[0].as_py()
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    values /= np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
    )
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
    )
    return values, offsets


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(dimensions).normal(size=(dimensions, count))


def _compute_signatures(tables: int, bits: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            for chunk in pa.table(batch.filter(lengths == dimensions)).to_batches(1024):
                unit_vectors = _normalize_vectors(chunk["embedding"])[0].reshape(
                    len(chunk), dimensions
                )
                signs = (
                    unit_vectors @ _random_hyperplanes(dimensions, tables * bits) > 0
                )
                signatures = signs.reshape(-1, bits) @ (1 << np.arange(bits))
                signature_lists = pa.ListArray.from_arrays(
                    tables * np.arange(len(chunk) + 1), signatures
                )
                yield *chunk.columns, signature_lists


def _link_similar_vectors(
    threshold: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Columns:
    """Return an edge to the local union-find root and a linked row count for each linked vector.

    To avoid double counting, a pair is counted only in the first table in which it collides.
    """
    nodes, buckets, spaces, row_counts = numbers(
        batch, "node", "bucket", "space", "copies"
    )
    values, offsets = _normalize_vectors(batch["embedding"])
    signatures = batch["codes"].flatten().to_numpy().reshape(len(batch), -1).T
    roots = np.arange(len(batch))
    link_counts = np.zeros(len(batch), np.int64)
    for left, right in _split_by_space(tiles, spaces):
        dim_indices = np.arange(offsets[left[0] + 1] - offsets[left[0]])
        similarities = (
            values[offsets[left, None] + dim_indices]
            @ values[offsets[right, None] + dim_indices].T
        )
        src, dst = np.nonzero((similarities >= threshold) & (left[:, None] < right))
        src, dst = left[src], right[dst]
        for prior_signatures in signatures[: buckets[left[0]] >> _TABLE_SHIFT]:
            if not len(src):
                break
            is_new_pair = prior_signatures[src] != prior_signatures[dst]
            src, dst = src[is_new_pair], dst[is_new_pair]
        if len(src):
            np.add.at(
                link_counts,
                np.concatenate((src, dst)),
                row_counts[np.concatenate((dst, src))],
            )
            rows = np.union1d(left, right)
            roots[rows] = rows[
                union_sets(np.arange(len(rows)), *rows.searchsorted((src, dst)))
            ]
    return (
        nodes[link_counts > 0],
        nodes[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def _split_by_space(
    tiles: list[Tile], spaces: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the row indices of each tile's blocks per space, since bucket ids can collide across spaces."""
    for left, right in tiles:
        for space in set(spaces[left].tolist()) & set(spaces[right].tolist()):
            yield [
                block.start + np.flatnonzero(spaces[block] == space)
                for block in (left, right)
            ]
