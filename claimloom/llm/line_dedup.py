"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

from functools import lru_cache, partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.core.batches import Columns, map_texts
from claimloom.llm.core.components import EDGE_SCHEMA, connected_components
from claimloom.llm.core.documents import (
    DOC_KEY,
    join_doc_results,
    select_with_key,
    unwrap_docs,
)
from claimloom.llm.core.sieve import BloomFilter
from claimloom.llm.core.tiles import Tile, assign_tiles, map_tiles
from claimloom.llm.minhash import MinHash, ShingleSets, jaccard, find_shared_buckets
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize, materialize_with_count

_TRIM_CHARS = " \t\r"
# Short lines count as this many bytes, which also caps the number of rows per block.
_MIN_LINE_WEIGHT = 256


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove exact and near-duplicate lines, and add an ``n_lines_removed`` column.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Two lines are linked if they share a MinHash bucket and the exact Jaccard similarity of
    their character shingles is at least ``threshold``. Each connected component keeps only its
    first line, ordered by ``doc_id`` and then line number. A null id is treated as 0.

    Blank lines are always kept. Null texts and texts with no removed lines are returned unchanged.
    Rows with the same id and the same non-blank text are collapsed into one. Distinct lines are
    identified by a 64-bit hash. ``block_bytes`` limits the text in each comparison block.
    """
    deduped = _deduplicate_doc_lines(docs, threshold, minhash, block_bytes)
    return unwrap_docs(deduped, text=col("text"), n_lines_removed=col("removed"))


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but omit the count and drop documents that become blank."""
    deduped = _deduplicate_doc_lines(docs, threshold, minhash, block_bytes)
    # The explode blocks predicate pushdown, which would compute each text twice.
    deduped = deduped.withColumn("text", explode(array("text")))
    should_keep = (col("removed") == 0) | col("text").rlike(f"[^{_TRIM_CHARS}\n]")
    return unwrap_docs(deduped.filter(should_keep), text=col("text"))


def _deduplicate_doc_lines(
    docs: DataFrame, threshold: float, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return each ``doc`` with its deduplicated ``text`` and the number of lines ``removed``."""
    texts = select_with_key(docs, col("text").cast("string"))
    occurrences, count = materialize_with_count(
        _explode_lines(texts).drop("text"), "lines"
    )
    sorted_lines = _explode_lines(texts.sortWithinPartitions(*DOC_KEY)).select(
        "node", "text"
    )
    members, count = materialize_with_count(
        find_shared_buckets(sorted_lines, count, minhash), "buckets"
    )
    lines = BloomFilter(members, "node", count).passing(
        _explode_lines(texts).select("node", "text")
    )
    lines = materialize(
        lines.distinct().withColumn("size", octet_length("text")), "candidates"
    )

    pivot_components = connected_components(
        _find_pivot_edges(members, lines, threshold, minhash)
    )
    tiled = assign_tiles(
        _find_unresolved_members(members, pivot_components, lines),
        block_bytes,
        merge_equal=True,
    )
    tiled = tiled.join(lines, "node").join(pivot_components, "node", "left")
    tile_edges = map_tiles(tiled, partial(_link_tiles, threshold, minhash), EDGE_SCHEMA)
    components = connected_components(tile_edges.union(pivot_components))
    return _remove_lines(docs, _find_duplicate_lines(occurrences, components))


def _explode_lines(texts: DataFrame) -> DataFrame:
    # Trimming by a character set scans the whole line, so only trim the lines that need it.
    line = col("text")
    needs_trim = reduce(
        or_, [line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS]
    )
    return (
        texts.select(*DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "text"))
        .withColumn(
            "text", when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)
        )
        .filter(line != "")
        .withColumn("node", xxhash64("text"))
    )


def _find_pivot_edges(
    members: DataFrame, lines: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Link each line to one pivot if they are similar, resolving most buckets in linear time."""

    def filter_similar_pairs(pairs: pa.RecordBatch) -> Columns:
        cached_shingles = lru_cache(maxsize=16)(minhash.shingles)
        is_similar = [
            jaccard(minhash.shingles(text), cached_shingles(pivot)) >= threshold
            for text, pivot in zip(
                pairs["text"].to_pylist(), pairs["pivot_text"].to_pylist()
            )
        ]
        return pairs.select(["node", "pivot"]).filter(is_similar).columns

    pairs = (
        members.filter("node != pivot")
        .groupBy("node")
        .agg(F.min("pivot").alias("pivot"))
    )
    pivots = lines.selectExpr("node as pivot", "text as pivot_text")
    return map_texts(
        join_lookup(pairs.join(lines, "node"), pivots, "pivot"),
        filter_similar_pairs,
        EDGE_SCHEMA,
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Members of a bucket's largest component are flagged as ``visitor`` because they do not need to
    be compared with each other.
    """
    nodes = lines.join(components, "node", "left").selectExpr(
        "node",
        "coalesce(root, node) as root",
        f"greatest(size, {_MIN_LINE_WEIGHT}) as weight",
    )
    member_roots = materialize(
        members.select("bucket", "node").join(nodes, "node").distinct(), "rooted"
    )
    unresolved = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, root)).root as largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    return join_lookup(member_roots, unresolved, "bucket").withColumn(
        "visitor", expr("root = largest")
    )


def _link_tiles(
    threshold: float, minhash: MinHash, batch: pa.RecordBatch, tiles: list[Tile]
) -> Columns:
    """Return a spanning forest per tile, skipping lines already connected to all candidates."""
    texts = batch["text"].to_pylist()
    old_roots = pc.coalesce(batch["root"], batch["node"]).to_numpy()
    roots = old_roots.copy()
    for left, right in tiles:
        rows = slice(left.start, right.stop)
        shingle_sets = ShingleSets([minhash.shingles(text) for text in texts[rows]])
        tile_roots = roots[rows]
        for i in range(left.stop - left.start):
            start = max(right.start - left.start, i + 1)
            if (disconnected := tile_roots[start:] != tile_roots[i]).any():
                matched_roots = tile_roots[start:][
                    disconnected & (shingle_sets.similarities(i, start) >= threshold)
                ]
                for root in set(matched_roots.tolist()):
                    tile_roots[tile_roots == root] = tile_roots[i]
    return old_roots[old_roots != roots], roots[old_roots != roots]


def _find_duplicate_lines(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return the line numbers to remove (``surplus``) for each document with a non-unique line."""
    duplicate_nodes = (
        occurrences.groupBy("node")
        .count()
        .join(components, "node", "left")
        .filter("count > 1 or root is not null")
        .selectExpr("node", "coalesce(root, node) as root")
    )
    position = struct(*DOC_KEY, "line_no")
    duplicates = materialize(
        join_lookup(occurrences, duplicate_nodes, "node").drop("node"), "rivals"
    )
    canonical = duplicates.groupBy("root").agg(F.min(position).alias("keeper"))
    to_remove = collect_set(when(position != col("keeper"), col("line_no")))
    return (
        join_lookup(duplicates, canonical, "root")
        .groupBy(*DOC_KEY)
        .agg(to_remove.alias("surplus"))
    )


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    has_duplicates = size("surplus") > 0
    joined = join_doc_results(docs, duplicate_lines, once=True)
    joined = joined.withColumn("lines", when(has_duplicates, split("doc.text", "\n")))
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), surplus), n -> lines[n])"
    )
    text = when(has_duplicates, array_join(expr(retained_sql), "\n")).otherwise(
        col("doc.text")
    )
    n_removed = when(has_duplicates, size("surplus")).otherwise(0).cast("long")
    return joined.select("doc", text.alias("text"), n_removed.alias("removed"))
