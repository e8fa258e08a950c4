"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

A single corpus-wide suffix array cannot be built or searched in parallel, so the corpus is
partitioned in a way that preserves all matches. Every window of the minimum length has an *anchor*
(minimizer): its shorter substring with the smallest hash. Equal windows have equal anchors.
Consecutive windows with the same anchor form a *segment*, and all segments of an anchor go into the
same block, where ``bwt`` finds duplicate windows. Anchors that occur only once are skipped.

Skewed anchors whose segments exceed one block are repartitioned recursively using longer anchors.
The longest anchor is the window itself, whose segments are identical, so the recursion terminates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    struct,
)
from xxhash import xxh3_64_intdigest

from claimloom.llm.bwt import MAX_BLOCK_BYTES, window_classes
from claimloom.llm.core.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    rolling_hashes,
    rolling_minima,
    run_bounds,
    slice_by_size,
)
from claimloom.llm.core.batches import (
    Columns,
    map_small_groups,
    map_texts,
    numbers,
    make_text_udf,
)
from claimloom.llm.core.documents import (
    DOC_KEY,
    join_doc_results,
    select_with_key,
    text_bytes,
    unwrap_docs,
)
from claimloom.llm.core.sieve import BloomFilter
from claimloom.llm.core.texts import binary_array, utf8_bytes
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize, materialize_with_count

_SEGMENT_KEY = ["anchor", "content"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Periodic text can keep the same anchor indefinitely, so split segments at multiples of this stride.
_STRIDE = 1024


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 500_000
) -> DataFrame:
    """Add each text's maximal repeated byte ranges (``spans``) and remaining bytes (``kept``).

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere in any
    row, including self-overlaps. All occurrences are removed, so duplicate rows of at least that
    length become empty. Matches never cross document boundaries. ``kept`` is binary because spans
    may split a character. ``block_bytes`` limits memory per task and does not affect the result.
    """
    if min_bytes < 1 or not 2 * min_bytes + _STRIDE <= block_bytes <= MAX_BLOCK_BYTES:
        raise ValueError(
            f"blocks must hold a segment and at most {MAX_BLOCK_BYTES} bytes"
        )
    anchor_sizes = sorted({max(min_bytes * quarters // 4, 1) for quarters in (1, 3, 4)})
    texts = select_with_key(docs, text_bytes().alias("text"), lit(1).alias("copies"))
    spans_df = _find_repeated_spans(texts, min_bytes, anchor_sizes, block_bytes)
    doc_spans_df = spans_df.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("found")
    )
    remove_udf = make_text_udf(_remove_spans, f"spans {_SPANS_SCHEMA}, kept binary")
    result_df = join_doc_results(docs, doc_spans_df).withColumn(
        "cut", remove_udf(text_bytes("doc.text"), "found")
    )
    return unwrap_docs(result_df, spans=col("cut.spans"), kept=col("cut.kept"))


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], block_bytes: int
) -> DataFrame:
    """Find possibly overlapping spans covering all repeats, counting each text ``copies`` times."""
    locations_df, n_locations = _find_shared_segments(texts, length, anchor_sizes[0])
    distinct_df = locations_df.groupBy(*_SEGMENT_KEY, "size").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*DOC_KEY, "offset")).alias("source"),
    )
    distinct_df = materialize(distinct_df, "distinct")
    group_sizes_df = distinct_df.groupBy("anchor").agg(F.sum("size").alias("load"))
    hot_keys_df, n_hot_keys = materialize_with_count(
        group_sizes_df.filter(col("load") > block_bytes), "common"
    )

    spans_df = map_small_groups(
        _fetch_segment_texts(
            texts, distinct_df.join(hot_keys_df, "anchor", "left_anti"), n_locations
        ),
        ["anchor"],
        [],
        partial(_search_blocks, length, block_bytes),
        "anchor long, content long, start long, end long",
    )
    if n_hot_keys:
        skewed_df = _fetch_segment_texts(
            texts, distinct_df.join(hot_keys_df, "anchor", "left_semi"), n_locations
        )
        skewed_df = materialize(skewed_df.toDF(*DOC_KEY, "text", "copies"), "crowded")
        skewed_spans_df = _find_repeated_spans(
            skewed_df, length, anchor_sizes[1:], block_bytes
        )
        spans_df = spans_df.union(materialize(_merge_spans(skewed_spans_df), "spans"))
    return join_lookup(locations_df, spans_df, _SEGMENT_KEY).selectExpr(
        *DOC_KEY, "offset + start as start", "offset + `end` as `end`"
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each segment's overlapping spans before they are joined to all of its occurrences."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("detached", col("start") > prev_max_end)
        .withColumn("run", count_if("detached").over(window))
        .groupBy(*DOC_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_shared_segments(
    texts: DataFrame, length: int, anchor_size: int
) -> tuple[DataFrame, int]:
    """Return the locations and count of segments whose anchor occurs more than once."""
    segments_df = map_texts(
        texts,
        partial(_split_segments, length, anchor_size),
        "key_id long, key_hash long, copies long, anchors int, offset int, size int,"
        " anchor long, content long",
    )
    segments_df = materialize(segments_df, "segments")
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        expr("sum(copies * anchors) as occurrences")
    )
    shared_anchors_df, n_shared = materialize_with_count(
        anchor_counts_df.filter("occurrences > 1").select("anchor"), "anchors"
    )
    candidates_df = BloomFilter(shared_anchors_df, "anchor", n_shared).passing(
        segments_df.drop("anchors")
    )
    return materialize_with_count(
        candidates_df.join(shared_anchors_df, "anchor"), "places"
    )


def _split_segments(length: int, anchor_size: int, chunk: pa.RecordBatch) -> Columns:
    data, offsets = utf8_bytes(chunk["text"])
    hashes = rolling_hashes(data.astype(np.uint32), anchor_size)
    hashes = (hashes ^ hashes >> 15) * np.uint32(0x9E3779B1)
    # Pack the position into the low bits so each minimum carries its index; ties pick the leftmost.
    packed = hashes.astype(np.uint64) << 32 | np.arange(len(data), dtype=np.uint64)
    minima = rolling_minima(packed, length - anchor_size + 1)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_bounds(minima)] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    starts = bounds[:-1]
    ends = np.minimum(bounds[1:] + length - 1, offsets[rows + 1])
    has_full_window = ends - starts >= length
    rows, starts, ends = (
        rows[has_full_window],
        starts[has_full_window],
        ends[has_full_window],
    )
    anchor_starts = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    anchors = _compute_digests(data, anchor_starts, anchor_starts + anchor_size)

    stride = _STRIDE if anchor_size < length else 1
    segment_bounds = run_bounds(rows, anchors, (starts - offsets[rows]) // stride)
    first = segment_bounds[:-1]
    last = segment_bounds[1:] - 1
    rows, starts, ends = rows[first], starts[first], ends[last]
    return (
        *[column[rows] for column in numbers(chunk, *DOC_KEY, "copies")],
        np.diff(segment_bounds),
        starts - offsets[rows],
        ends - starts,
        anchors[first],
        _compute_digests(data, starts, ends),
    )


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return np.fromiter(
        (xxh3_64_intdigest(raw[a:b]) for a, b in spans), np.uint64, len(starts)
    )


def _fetch_segment_texts(
    texts: DataFrame, distinct_df: DataFrame, max_segments: int
) -> DataFrame:
    """Fetch the bytes of at most ``max_segments`` distinct segments, each from one source text."""
    slices_df = distinct_df.select("source.*", *_SEGMENT_KEY, "size", "copies")
    sources_df = BloomFilter(
        slices_df, "key_hash", max_segments, keys_per_word=16
    ).passing(texts.drop("copies"))
    doc_slices_df = slices_df.groupBy(*DOC_KEY).agg(
        collect_list(struct(*_SEGMENT_KEY, "offset", "size", "copies")).alias("cuts")
    )
    # A SQL higher-order function over ``cuts`` would copy the entire binary text for each element.
    return map_texts(
        sources_df.dropDuplicates(DOC_KEY)
        .join(doc_slices_df, DOC_KEY)
        .select("text", "cuts"),
        _extract_segment_bytes,
        "anchor long, content long, text binary, copies long",
    )


def _extract_segment_bytes(chunk: pa.RecordBatch) -> Columns:
    data, offsets = utf8_bytes(chunk["text"])
    anchors, content_hashes, starts, sizes, copies = chunk["cuts"].flatten().flatten()
    starts = (
        offsets[lengths_to_parent_indices(chunk["cuts"].value_lengths().to_numpy())]
        + starts.to_numpy()
    )
    raw = data.tobytes()
    spans = zip(starts.tolist(), (starts + sizes.to_numpy()).tolist())
    return anchors, content_hashes, [raw[start:end] for start, end in spans], copies


def _search_blocks(
    length: int, block_bytes: int, segments: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    """Yield each segment's spans of consecutive windows that are duplicated within its block."""
    for group_slice in slice_by_size(
        np.diff(utf8_bytes(segments["text"])[1][groups]), block_bytes
    ):
        block = segments[groups[group_slice.start] : groups[group_slice.stop]]
        data, offsets = utf8_bytes(block["text"])
        anchors, content_hashes, copies = numbers(block, *_SEGMENT_KEY, "copies")
        # Exclude windows that cross a segment boundary.
        n_windows = np.diff(offsets) - length + 1
        rows = lengths_to_parent_indices(n_windows)
        windows = expand_ranges(offsets[:-1], n_windows)
        classes = window_classes(data, length)[windows]
        is_repeated = np.bincount(classes, copies[rows])[classes] > 1
        rows = rows[is_repeated]
        windows = windows[is_repeated]
        runs = run_bounds(rows, windows - np.arange(len(windows)))
        rows = rows[runs[:-1]]
        starts = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + length
        yield anchors[rows], content_hashes[rows], starts - offsets[
            rows
        ], ends - offsets[rows]


def _remove_spans(texts: pa.Array, found: pa.Array) -> Columns:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = utf8_bytes(texts)
    rows = lengths_to_parent_indices(found.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        field.to_numpy() + offsets[rows] for field in found.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = np.zeros(len(starts), bool)
    has_gap[1:] = starts[1:] > max_ends[:-1]
    runs = run_bounds(rows, np.cumsum(has_gap))
    rows, starts, ends = rows[runs[:-1]], starts[runs[:-1]], max_ends[runs[1:] - 1]

    relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    )
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return spans, binary_array(
        remaining_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
