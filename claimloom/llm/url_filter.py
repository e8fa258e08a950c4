"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    translate,
    when,
)

from claimloom.llm.core.arrays import (
    mix_hash,
    lengths_to_parent_indices,
    expand_ranges,
    rolling_hashes,
)
from claimloom.llm.core.batches import make_text_udf
from claimloom.llm.core.documents import sanitize_text
from claimloom.llm.core.learning import Adam, sigmoid
from claimloom.llm.core.samples import text_metadata_columns, draw_stratified_sample
from claimloom.llm.core.texts import code_points

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as written in results, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket; bucket 0 holds the intercept."""

    weights: np.ndarray
    gram_sizes: tuple[int, ...]

    def block_probability(self, locations: pa.Array) -> np.ndarray:
        """Score strings of the form ``host#path``."""
        return sigmoid(_Features(locations, self).times(self.weights))


def split_url(url_col: str = "url") -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules take precedence over allow rules of equal length.
    """
    host, path = col("host"), col("path")
    conditions = [
        (
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            rule,
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    null_string = lit(None).cast("string")
    return pages.withColumns(dict(zip(("host", "path"), split_url()))).withColumns(
        {
            "rule": coalesce(
                *[when(matches, rule.name) for matches, rule in conditions], null_string
            ),
            "verdict": coalesce(
                *[when(matches, rule.verdict) for matches, rule in conditions],
                null_string,
            ),
        }
    )


def train_url_model(
    labelled: DataFrame,
    gram_sizes: tuple[int, ...] = (3, 4, 5),
    n_buckets: int = 1 << 18,
    penalty: float = 1e-6,
    steps: int = 80,
    max_urls: int = 20_000,
    max_bytes: int = 1 << 20,
) -> UrlModel:
    """Fit a ridge-penalised model on rows with a ``url`` and a ``verdict`` of allow or block.

    Rows with any other verdict are ignored. Training uses a sample of at most ``max_urls`` distinct
    URLs and ``max_bytes``. With no labels, the model scores every URL 0.5 and blocks nothing.
    """
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _location(*split_url()).alias("text"),
        (col("verdict") == BLOCK).cast("int").alias("label"),
    )
    sample = draw_stratified_sample(
        examples,
        examples.select("label", *text_metadata_columns()),
        max_urls,
        max_bytes,
    )
    model = UrlModel(np.zeros(n_buckets), gram_sizes)
    features = _Features(sample.texts, model)
    optimizer = Adam({"weights": model.weights})
    for step in range(steps):
        errors = (
            sigmoid(features.times(model.weights)) - sample.labels
        ) * sample.weights
        gradient = features.transposed_times(errors) + penalty * model.weights
        optimizer.step({"weights": gradient}, rate=0.3 * (1 - step / steps))
    return model


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], model: UrlModel
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``score``, and block unmatched URLs scoring above 0.5.

    A null URL is scored as an empty host and path. Requires no shuffle.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: [broadcast_model.value.block_probability(texts)], "score double"
    )
    model_verdict = when(col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .withColumn("score", score_udf(_location(col("host"), col("path")))["score"])
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def _location(host: Column, path: Column) -> Column:
    return concat_ws("#", host, path)


class _Features:
    """A sparse matrix of n-gram counts, each row divided by the square root of its total.

    Host and path are wrapped in boundary markers and hashed separately, so ``.net`` at the end of a
    host is a different feature from ``.net`` inside a host or in a path.
    """

    def __init__(self, locations: pa.Array, model: UrlModel):
        self.shape = len(locations), len(model.weights)
        fields = pc.split_pattern(locations.cast(pa.string()), "#").flatten()
        chars, offsets = code_points(pc.binary_join_element_wise("#", fields, "#", ""))
        rows, columns = [], []
        for size in model.gram_sizes:
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            ngrams = rolling_hashes(chars.astype(np.uint64), size)[
                expand_ranges(offsets[:-1], counts)
            ]
            row, in_path = np.divmod(lengths_to_parent_indices(counts), 2)
            rows.append(row)
            columns.append(
                1
                + mix_hash(mix_hash(ngrams) + in_path.astype(np.uint64))
                % (self.shape[1] - 1)
            )
        self.rows = np.concatenate(rows)
        self.columns = np.concatenate(columns).astype(np.intp)
        self.scales = (
            np.maximum(np.bincount(self.rows, minlength=self.shape[0]), 1) ** -0.5
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.rows, weights[self.columns], self.shape[0])
        return sums * self.scales + weights[0]

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.columns, (errors * self.scales)[self.rows], self.shape[1]
        )
        return np.concatenate(([errors.sum()], sums[1:]))
