"""Finding benchmark items in documents, even with other numbers, names and units filled in.

Only windows that pass a sieve of the benchmark's windows leave the scan. Those that a document
shares with the benchmark are its *excerpt*, and each distinct excerpt is aligned with the items
once. So wording that stands in many documents and in many items does not pair them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, expr, lit, xxhash64

from claimloom.llm.core.arrays import expand_ranges, rolling_hashes
from claimloom.llm.core.batches import (
    Batches,
    Columns,
    map_batches,
    numbers,
    iter_text_chunks,
)
from claimloom.llm.core.documents import (
    DOC_KEY,
    join_doc_results,
    select_with_key,
    unwrap_docs,
    sanitize_text,
)
from claimloom.llm.core.sieve import BloomFilter, probe_bloom_filter
from claimloom.llm.templates import Slot, Template, canonical_forms
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize, materialize_with_count

_WINDOW_SCHEMA = (
    "key_id long, key_hash long, form int, hash long, position long, tokens long,"
    " slots array<tinyint>, values array<long>"
)
_WINDOW_JOIN_KEY = ["hash", "form"]

# Takes a template, a window size and all window hashes; returns the start positions to keep.
_WindowSelector = Callable[[Template, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Texts are matched on sliding windows of ``window`` tokens; a shorter item is a single window.
    A window needs at least ``min_words`` non-placeholder tokens. Matching windows must cover at
    least ``min_tokens`` of the item's tokens, or a ``min_share`` fraction of them.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 10
    min_share: float = 0.5


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the ``n_items`` matched and the ``closest`` match to each document.

    A match contains the ``item_id`` and the counts ``item_tokens``, ``matched_tokens`` and
    ``changed_slots`` (0 for a verbatim copy). Aligned windows must substitute slots consistently:
    each number, unit or name in the item maps to a single value in the document, and distinct
    names stay distinct. Matches are ranked by most matched tokens, then fewest changed slots, then
    smallest id. ``list_matches`` returns all matches, keyed by the document's ``excerpt_id``.

    Returns one row per input row; null and empty texts are never flagged. Items that are null or
    have too few words never match, duplicate items count once, and a null ``item_id`` is reported as 0.
    """
    return unwrap_docs(
        _with_closest_match(docs_df, benchmark_df, rule),
        contaminated=col("closest").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        closest=col("closest"),
        excerpt_id=col("excerpt_id"),
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input columns."""
    return unwrap_docs(
        _with_closest_match(docs_df, benchmark_df, rule).filter("closest is null")
    )


def list_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per ``excerpt_id`` and matched item, with the excerpt's ``n_documents`` count.

    Sum ``n_documents`` by item to see how often each has leaked. Duplicate rows count as one document.
    """
    doc_excerpts_df, matches_df = _find_overlaps(docs_df, benchmark_df, rule)
    doc_counts_df = doc_excerpts_df.groupBy("excerpt_id").agg(
        F.count("*").alias("n_documents")
    )
    return join_lookup(
        matches_df.select("excerpt_id", "match.*"), doc_counts_df, "excerpt_id"
    )


def _with_closest_match(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule
) -> DataFrame:
    doc_excerpts_df, matches_df = _find_overlaps(docs_df, benchmark_df, rule)
    sort_key = "struct(-match.matched_tokens, match.changed_slots, match)"
    match_summary_df = matches_df.groupBy("excerpt_id").agg(
        F.count("*").alias("n_items"), expr(f"min({sort_key}).match as closest")
    )
    return join_doc_results(
        docs_df, join_lookup(doc_excerpts_df, match_summary_df, "excerpt_id")
    )


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule
) -> tuple[DataFrame, DataFrame]:
    """Return each overlapping document's ``excerpt_id`` and each excerpt's ``match`` rows."""

    def select_item_windows(template: Template, size: int, _: np.ndarray) -> np.ndarray:
        lengths = np.diff(template.offsets)
        matches_size = np.minimum(lengths, rule.window) == size
        return expand_ranges(
            template.offsets[:-1][matches_size], lengths[matches_size] - size + 1
        )

    items_df = benchmark_df.selectExpr("item_id as doc_id", "text")
    all_sizes = range(rule.min_words, rule.window + 1)
    item_windows_df, count = materialize_with_count(
        _extract_windows(items_df, all_sizes, select_item_windows, rule), "windows"
    )
    sizes = [
        size for (size,) in item_windows_df.select(F.size("slots")).distinct().collect()
    ]
    bloom_filter = BloomFilter(
        item_windows_df, "hash", count, keys_per_word=0.25
    ).to_numpy()
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(bloom_filter)
    doc_windows_df = _extract_windows(
        docs_df,
        sizes,
        lambda _template, _size, hashes: probe_bloom_filter(
            broadcast_filter.value, hashes
        ),
        rule,
    )
    doc_windows_df = materialize(
        _build_excerpts(doc_windows_df, item_windows_df), "excerpts"
    )
    alignments_df = _find_consistent_alignments(
        doc_windows_df.drop(*DOC_KEY).distinct(), item_windows_df
    )
    return doc_windows_df.select(
        *DOC_KEY, "excerpt_id"
    ).distinct(), _select_best_matches(alignments_df, rule)


def _build_excerpts(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Keep the windows found in the benchmark and hash them into one ``excerpt_id`` per document.

    Positions are made relative to the document's first matching window.
    """
    doc_window_spec = Window.partitionBy(*DOC_KEY)
    row_hash = xxhash64("form", "hash", "position", "values")
    return (
        join_lookup(
            doc_windows_df.drop("tokens"),
            item_windows_df.select(*_WINDOW_JOIN_KEY).distinct(),
            _WINDOW_JOIN_KEY,
        )
        .distinct()
        .withColumn(
            "position", col("position") - F.min("position").over(doc_window_spec)
        )
        .withColumn("excerpt_id", bit_xor(row_hash).over(doc_window_spec))
    )


def _extract_windows(
    docs_df: DataFrame, sizes: Sequence[int], selector: _WindowSelector, rule: MatchRule
) -> DataFrame:
    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            for form, template in enumerate(canonical_forms(chunk["text"])):
                for size in sizes:
                    hashes = rolling_hashes(template.symbols, size)
                    starts = _filter_valid_windows(
                        template, selector(template, size, hashes), size, rule.min_words
                    )
                    if len(starts):
                        yield _build_window_rows(
                            chunk, form, template, starts, size, hashes
                        )

    return map_batches(
        select_with_key(docs_df, sanitize_text().alias("text")),
        generate_windows,
        _WINDOW_SCHEMA,
    )


def _filter_valid_windows(
    template: Template, starts: np.ndarray, size: int, min_words: int
) -> np.ndarray:
    """Keep windows that fit within one text and have at least ``min_words`` non-placeholder tokens."""
    text_ends = template.offsets[np.searchsorted(template.offsets, starts, "right")]
    starts = starts[starts + size <= text_ends]
    is_word = template.slots[starts[:, None] + np.arange(size)] < Slot.NUMBER
    return starts[is_word.sum(axis=1) >= min_words]


def _build_window_rows(
    chunk: pa.RecordBatch,
    form: int,
    template: Template,
    starts: np.ndarray,
    size: int,
    hashes: np.ndarray,
) -> Columns:
    row_indices = np.searchsorted(template.offsets, starts, "right") - 1
    token_indices = (starts[:, None] + np.arange(size)).ravel()
    list_offsets = size * np.arange(len(starts) + 1)
    return (
        *[key[row_indices] for key in numbers(chunk, *DOC_KEY)],
        np.full(len(starts), form),
        hashes[starts],
        starts - template.offsets[row_indices],
        np.diff(template.offsets)[row_indices],
        pa.ListArray.from_arrays(list_offsets, template.slots[token_indices]),
        pa.ListArray.from_arrays(
            list_offsets, template.values[token_indices].view(np.int64)
        ),
    )


def _find_consistent_alignments(
    excerpts_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Return the item tokens ``covered`` by each alignment with consistent slot substitutions."""
    item_windows_df = item_windows_df.selectExpr(
        "form",
        "hash",
        "struct(key_id as id, key_hash, tokens) as item",
        "position as item_position",
        "values as item_values",
    )
    substitutions_expr = f"filter(arrays_zip(slots, item_values, values), s -> s.slots >= {Slot.NUMBER:d})"
    names_expr = f"filter(fillings, filling -> filling.slots = {Slot.NAME:d})"
    return (
        join_lookup(excerpts_df, item_windows_df, _WINDOW_JOIN_KEY)
        .selectExpr(
            "excerpt_id",
            "item",
            "form",
            "position - item_position as shift",
            "sequence(item_position, item_position + size(slots) - 1) as covered",
            f"{substitutions_expr} as fillings",
        )
        .groupBy("excerpt_id", "item", "form", "shift")
        .agg(
            expr("array_distinct(flatten(collect_set(covered))) as covered"),
            expr("array_distinct(flatten(collect_set(fillings))) as fillings"),
        )
        .filter("size(array_distinct(fillings.item_values)) = size(fillings)")
        .filter(f"size(array_distinct({names_expr}.values)) = size({names_expr})")
    )


def _select_best_matches(alignments_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one ``match`` per excerpt and item, using the canonical form with the highest coverage."""
    changed_slots_expr = (
        "size(filter(fillings, filling -> filling.item_values != filling.values))"
    )
    match_expr = "struct(item.id as item_id, item.tokens as item_tokens, matched_tokens, changed_slots)"
    return (
        alignments_df.groupBy("excerpt_id", "item", "form")
        .agg(
            expr(
                "size(array_distinct(flatten(collect_set(covered)))) as matched_tokens"
            ),
            expr(f"max({changed_slots_expr}) as changed_slots"),
        )
        .filter(
            f"matched_tokens >= least({rule.min_tokens}, {rule.min_share} * item.tokens)"
        )
        .groupBy("excerpt_id", col("item.id"), col("item.key_hash"))
        .agg(expr(f"max_by({match_expr}, struct(matched_tokens, -form)) as match"))
    )
