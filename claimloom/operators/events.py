"""Join a population with an ``index_dt`` to its members' dated events.

All of these are hash or sort-merge joins on ``bene_id``, with the date range as a residual
condition. The population should have few rows per person; the events may have any number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from claimloom.functions.dates import in_days_after
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

# 268 million bits, about 100 MB as a broadcast table, regardless of cohort size.
MAX_FILTER_WORDS = 1 << 22


def build_person_bloom_filter(
    cohort: DataFrame, words: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter that keeps all cohort rows, plus few false positives, without a shuffle.

    A cohort is a few percent of the population, but can still be too large to broadcast. A bitmap
    of its hashed IDs, sized in 64-bit ``words``, always fits. Pre-filtering with it avoids most of
    the exact join's shuffle. The bitmap is materialized once and can be reused across tables.
    """
    bit_index = f"pmod(xxhash64(bene_id), {64 * min(max(words, 1), MAX_FILTER_WORDS)})"
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = cohort.groupBy(expr(f"{word_index} as _word")).agg(
        expr(f"bit_or({bit_mask}) as _bits")
    )
    bitmap = broadcast(materialize(bitmap, "people-bitmap"))
    is_set = expr(f"{word_index} = _word and _bits & {bit_mask} != 0")
    return lambda df: df.join(bitmap, is_set, "left_semi")


def get_events_around_index(
    population: DataFrame,
    events: DataFrame,
    date_col: str,
    start_offset: int,
    end_offset: int | str,
) -> DataFrame:
    """Return events ``start_offset`` to ``end_offset`` days after the index date.

    Negative offsets refer to days before the index date.
    """
    joined = join_lookup(events, population, "bene_id")
    return joined.filter(in_days_after(date_col, "index_dt", end_offset, start_offset))


def get_lookback_events(
    population: DataFrame,
    events: DataFrame,
    lookback_days: int = 365,
    date_col: str = "dx_dt",
) -> DataFrame:
    """Return events in the ``lookback_days`` days before the index date. Null dates never match."""
    return get_events_around_index(population, events, date_col, -lookback_days, -1)


def get_first_event_after_index(
    population: DataFrame,
    events: DataFrame,
    follow_up_days: int | str = 365,
    date_col: str = "from_dt",
    output_col: str = "first_admit_dt",
    keys: Sequence[str] = ("bene_id",),
) -> DataFrame:
    """Return the earliest event date 1 to ``follow_up_days`` days after the index date.

    Members without such an event are omitted. ``follow_up_days`` may name a column of
    ``population``, and ``keys`` identify its rows.
    """
    follow_up_events = get_events_around_index(
        population, events.select("bene_id", date_col), date_col, 1, follow_up_days
    )
    return follow_up_events.groupBy(*keys).agg(F.min(date_col).alias(output_col))
