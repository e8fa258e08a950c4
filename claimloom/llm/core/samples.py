"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from claimloom.sources.frames import create_constant_table
from claimloom.sources.scratch import materialize


class TrainingSample(NamedTuple):
    """Full texts, binary labels, and sample weights that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def text_metadata_columns() -> list[Column]:
    """Return the ``digest`` and ``size`` columns used in place of ``text`` during sampling."""
    return [xxhash64("text").alias("digest"), octet_length("text").alias("size")]


def draw_stratified_sample(
    texts_df: DataFrame, labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample up to half of ``max_rows`` and ``max_bytes`` from each class, in text hash order.

    ``labelled_df`` holds ``label`` and the ``text_metadata_columns``, so ``texts_df`` is never
    shuffled. Duplicate texts count once and take the majority label; ties resolve to 1.
    """
    deduped_df = labelled_df.groupBy("digest", "size").agg(
        expr("int(avg(label) >= 0.5) as label")
    )
    deduped_df = materialize(deduped_df, "labelled")
    selected_rows = []
    for label, class_count in sorted(deduped_df.groupBy("label").count().collect()):
        candidates_df = (
            deduped_df.filter(col("label") == label)
            .orderBy("digest")
            .limit(max_rows // 2)
        )
        digests = _take_within_budget(
            candidates_df.select("digest", "size").collect(), max_bytes // 2
        )
        selected_rows += [
            (digest, label, class_count / len(digests)) for digest in digests
        ]
    if not selected_rows:
        return TrainingSample(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))
    selected_df = create_constant_table(
        texts_df.sparkSession, selected_rows, "digest long, label int, weight double"
    )
    sample_df = texts_df.select("text", *text_metadata_columns()).join(
        broadcast(selected_df), "digest"
    )
    table = sample_df.distinct().toArrow().sort_by("digest")
    weights = table["weight"].to_numpy()
    return TrainingSample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        weights / weights.sum(),
    )


def _take_within_budget(
    candidates: list[tuple[int, int]], remaining_bytes: int
) -> list[int]:
    digests = []
    for digest, size in candidates:
        if size <= remaining_bytes:
            digests.append(digest)
            remaining_bytes -= size
    return digests
