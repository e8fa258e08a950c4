"""Seven types of data quality rule, and functions to evaluate any set of them with one join.

Rules only report violations and never drop rows. A comparison with null never flags a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from claimloom.design import COVERAGE_COLUMNS
from claimloom.functions.rows import explode_records
from claimloom.operators.events import build_person_bloom_filter
from claimloom.operators.skew import explode_range, join_lookup
from claimloom.sources.frames import union_by_name
from claimloom.sources.scratch import BROADCASTABLE_BYTES

_MATCH_ALL_SQL = "true"


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated on each row, optionally using the person's status.

    Attributes:
        hits: SQL expression for the row's violation count, over its own columns and those of
            ``person_status``.
        concerns: SQL predicate for the summary rows that can affect ``hits``, or None if there are
            none. People without a matching row are excluded from the join.
        suspects: SQL predicate for the ``person_status`` rows of people who can be flagged, or None
            if anyone can be.
    """

    hits: str
    concerns: str | None = None
    suspects: str | None = None

    @property
    def total(self) -> str:
        return f"coalesce(sum({self.hits}), 0)"


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness rule that counts the extra rows of duplicate keys, treating nulls as equal."""

    key: tuple[str, ...]
    concerns = suspects = None

    @property
    def total(self) -> str:
        return f"count(*) - count(distinct struct({', '.join(self.key)}))"


Rule = RowRule | KeyRule


def unique_key(*key: str) -> KeyRule:
    """Flag all but one row for each key."""
    return KeyRule(key)


def not_null(column: str) -> RowRule:
    """Flag a null value, meaning the source value was missing or malformed."""
    return _flag_if(f"{column} is null")


def in_range(
    values: Sequence[str], low: int, high: int | None = None, required: bool = False
) -> RowRule:
    """Flag a row if any value is outside the inclusive bounds, or is null when ``required``."""
    conditions = [f"{value} < {low}" for value in values]
    if high is not None:
        conditions += [f"{value} > {high}" for value in values]
    if required:
        conditions += [f"{value} is null" for value in values]
    return _flag_if(" or ".join(conditions))


def date_order(start: str, end: str) -> RowRule:
    """Flag a period that ends before it starts."""
    return _flag_if(f"{end} < {start}")


def not_after_death(date_expr: str) -> RowRule:
    """Flag a date after the person's earliest recorded death."""
    return _flag_if(f"{date_expr} > _died", "death_dt is not null", "_died is not null")


def known_person() -> RowRule:
    """Flag a row whose person id is null or missing from every year's summary."""
    return _flag_if("_listed is null", concerns=_MATCH_ALL_SQL)


def covered(date_expr: str, part: str) -> RowRule:
    """Flag a date once per summary row for that person and year with zero months of ``part``."""
    months_col = COVERAGE_COLUMNS[part]
    count_sql = f"coalesce(try_element_at(_without_{months_col}, year({date_expr})), 0)"
    return RowRule(count_sql, f"{months_col} = 0", f"size(_without_{months_col}) > 0")


def person_status(
    beneficiaries: DataFrame,
    rules: Mapping[str, Rule],
    years: Sequence[int] | None = None,
) -> DataFrame | None:
    """Build a lookup table with one row per person, so that all ``rules`` can share one join.

    Each row holds the earliest death date and, for each coverage type, a map from year to the
    number of summary rows with zero covered months. Duplicate summary rows cannot cause join
    fan-out. Passing all summary ``years`` saves a scan. Returns None if no rule needs person data.
    """
    predicates = {rule.concerns for rule in rules.values() if rule.concerns}
    if not predicates:
        return None
    filtered = beneficiaries.filter(" or ".join(sorted(predicates)))
    coverage_cols = [
        column for column in COVERAGE_COLUMNS.values() if f"{column} = 0" in predicates
    ]
    # Each summary file covers one year. Using a counter per year needs only one groupBy on person.
    if coverage_cols and years is None:
        years = [
            year
            for (year,) in beneficiaries.select("year").dropna().distinct().collect()
        ]
    count_exprs, gap_exprs = [], []
    for column in coverage_cols:
        aliases = {year: f"`_{column}_{year}`" for year in sorted(years)}
        count_exprs += [
            f"count_if(year = {y} and {column} = 0) as {a}" for y, a in aliases.items()
        ]
        entries = ", ".join(f"{year}, {alias}" for year, alias in aliases.items())
        by_year = f"cast(map({entries}) as map<int, bigint>)"
        gap_exprs.append(
            f"map_filter({by_year}, (year, n) -> n > 0) as _without_{column}"
        )
    status = (
        filtered.groupBy("bene_id")
        .agg(expr("min(death_dt) as _died"), *map(expr, count_exprs))
        .selectExpr("bene_id", "_died", *gap_exprs)
    )
    return status.withColumn("_listed", lit(True))


def with_status(df: DataFrame, status: DataFrame | None) -> DataFrame:
    """Left join ``df`` to a ``person_status`` table, if one is given."""
    return df if status is None else join_lookup(df, status, "bene_id", "left")


def count_violations(
    df: DataFrame,
    rules: Mapping[str, Rule],
    status: DataFrame | None = None,
    status_bytes: int | None = None,
) -> DataFrame:
    """Return ``check_name``, ``n_flagged`` and ``n_records`` for each named rule.

    Rules that need no person data are counted during the scan. If the other rules can only flag a
    subset of people, only their rows are joined. Passing ``status_bytes``, the size of the
    materialized ``status``, also keeps the remaining rows out of the shuffle. If ``status`` is
    small enough to broadcast, all row rules share a single scan.
    """
    rule_aggs = [
        (rule, f"{rule.total} as _{i}") for i, rule in enumerate(rules.values())
    ]
    status_aggs = [agg for rule, agg in rule_aggs if rule.concerns]
    scan_aggs = [
        "count(*) as n_records",
        *[agg for rule, agg in rule_aggs if not rule.concerns],
    ]
    totals = df.selectExpr(*scan_aggs)
    if status_aggs:
        joined, can_share_scan = _select_candidate_rows(df, rules, status, status_bytes)
        if can_share_scan:
            totals = joined.selectExpr(*scan_aggs, *status_aggs)
        else:
            combined = union_by_name([totals, joined.selectExpr(*status_aggs)])
            totals = combined.agg(
                *[F.max(name).alias(name) for name in combined.columns]
            )
    records = (
        {"check_name": name, "n_flagged": col(f"_{i}")} for i, name in enumerate(rules)
    )
    return totals.select(explode_records(records), "n_records")


def count_violations_by(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, RowRule],
    status: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_records``, a violation count per rule and total ``n_flagged`` rows per group."""
    return (
        with_status(df, status)
        .groupBy(*keys)
        .agg(
            expr("count(*) as n_records"),
            *[expr(f"{rule.total} as {name}") for name, rule in rules.items()],
            expr(f"count_if({_any_violation_sql(rules)}) as n_flagged"),
        )
    )


def list_violations(
    df: DataFrame, rules: Mapping[str, RowRule], status: DataFrame | None = None
) -> DataFrame:
    """Return each flagged row once per violation, tagged with the rule's ``check_name``."""
    records = (
        {"check_name": name, "_hits": expr(rule.hits)} for name, rule in rules.items()
    )
    per_rule = (
        with_status(df, status)
        .filter(_any_violation_sql(rules))
        .select(explode_records(records), *df.columns)
    )
    return explode_range(per_rule, "_hits", "_hit").drop("_hits", "_hit")


def _select_candidate_rows(
    df: DataFrame,
    rules: Mapping[str, Rule],
    status: DataFrame,
    status_bytes: int | None,
) -> tuple[DataFrame, bool]:
    """Return the joined rows for status-dependent rules, and whether other rules can reuse them."""
    conditions = [rule.suspects for rule in rules.values() if rule.concerns]
    if None in conditions:
        return with_status(df, status), False
    candidates = status.filter(" or ".join(conditions))
    if status_bytes is None:
        return join_lookup(df, candidates, "bene_id"), False
    if status_bytes <= BROADCASTABLE_BYTES:
        # A key rule groups by its key, so sharing the scan would buffer all other totals per key.
        can_share_scan = all(isinstance(rule, RowRule) for rule in rules.values())
        how = "left" if can_share_scan else "inner"
        return df.join(broadcast(candidates), "bene_id", how), can_share_scan
    prefiltered = build_person_bloom_filter(candidates, status_bytes // 64)(df)
    return join_lookup(prefiltered, candidates, "bene_id"), False


def _any_violation_sql(rules: Mapping[str, RowRule]) -> str:
    return " or ".join(f"{rule.hits} > 0" for rule in rules.values())


def _flag_if(
    condition: str, concerns: str | None = None, status_filter: str | None = None
) -> RowRule:
    return RowRule(f"if({condition}, 1L, 0L)", concerns, status_filter)
