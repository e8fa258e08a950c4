"""Deterministic person-level sampling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import union_by_name

_HASH_BUCKETS = 1 << 30


class PersonSample:
    """A hash-based sample of the people in the summary tables.

    Membership depends only on the id and the seed, so every table can be filtered during its scan,
    before any join, and adding rows never changes whether an existing person is sampled.
    """

    def __init__(
        self,
        summaries: Iterable[DataFrame],
        fraction: float,
        seed: int,
        key: str = "desynpuf_id",
    ):
        if not 0 <= fraction <= 1:
            raise ValueError(f"fraction must lie between 0 and 1: {fraction}")
        self.key = key
        bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
        self._drawn: Column = (col(key) != "") & (bucket < fraction * _HASH_BUCKETS)
        ids = union_by_name(summary.select(key) for summary in summaries)
        self.people = ids.filter(self._drawn).distinct()

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` that belong to sampled people, unchanged."""
        sampled = join_lookup(
            df.filter(self._drawn), self.people, self.key, "left_semi"
        )
        return sampled.select(*df.columns)
