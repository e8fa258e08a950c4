"""Merge inclusive ``start_dt`` to ``end_dt`` date intervals into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, rank, row_number


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Assign run IDs per key, starting a new run after a gap of more than ``max_gap`` days.

    Returns one row per key and ``start_dt``, with the latest ``end_dt``, ``n_intervals``, the
    ``run`` ID and ``new_days`` (days not covered by an earlier interval). Intervals are
    pre-aggregated by start date, so the window processes at most one row per key and calendar day.
    """
    daily = intervals.groupBy(*keys, "start_dt").agg(
        F.max("end_dt").alias("end_dt"), count("*").alias("n_intervals")
    )
    return _with_run_ids(daily, Window.partitionBy(*keys).orderBy("start_dt"), max_gap)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    distinct: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Return ``start_dt``, ``end_dt``, ``n_intervals`` and ``days_covered`` per key and run.

    With ``distinct=True``, exact duplicate rows count as one interval. ``hot_keys=False`` skips
    pre-aggregation and sorts each key's rows directly, producing the same runs in one shuffle.
    """
    if hot_keys:
        with_runs = assign_run_ids(
            intervals.distinct() if distinct else intervals, keys, max_gap
        )
    else:
        # Duplicates tie when sorted by every column, so only the first has rank == row_number.
        other_cols = intervals.drop(*keys, "start_dt").columns
        window = Window.partitionBy(*keys).orderBy("start_dt", *other_cols)
        weight = (
            rank().over(window) == row_number().over(window) if distinct else lit(1)
        )
        weighted = intervals.withColumn("n_intervals", weight.cast("long"))
        with_runs = _with_run_ids(weighted, window, max_gap)
    return (
        with_runs.groupBy(*keys, "run")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("n_intervals").alias("n_intervals"),
            F.sum("new_days").alias("days_covered"),
        )
        .drop("run")
    )


def _with_run_ids(intervals: DataFrame, window: WindowSpec, max_gap: int) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_run_start = expr(f"_reach is null or datediff(start_dt, _reach) > {max_gap + 1}")
    new_days = expr(
        "greatest(datediff(end_dt, greatest(date_sub(start_dt, 1), _reach)), 0)"
    )
    return (
        intervals.withColumn("_reach", F.max("end_dt").over(preceding_window))
        .withColumns(
            {"run": count_if(is_run_start).over(running_window), "new_days": new_days}
        )
        .drop("_reach")
    )
