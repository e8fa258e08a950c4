"""Diagnosis code sets and prefix matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from claimloom.functions.charlson import (
    CONDITION_BITS,
    CONDITIONS,
    DEPRESSION,
    SEVERE_FORMS,
    Condition,
)
from claimloom.functions.codes import DEPRESSION_PREFIXES, starts_with_any
from claimloom.operators.skew import explode_range, join_lookup
from claimloom.sources.frames import create_constant_table

MAX_BROADCAST_PREFIXES = 200_000

# Joining on the three-character category alone is fastest, as long as a category has no more than
# about _PREFIXES_PER_CATEGORY prefixes.
_CATEGORY_LENGTH = 3
_PREFIXES_PER_CATEGORY = 16

_TAIL_DIGITS = 18


@dataclass(frozen=True)
class CodeSet:
    """A lookup table with a ``prefix`` column, plus the metadata needed to join codes to it.

    Attributes:
        prefixes: one row per prefix and the value it maps to.
        stem_lengths: lengths of the leading substrings (stems) used as join keys. Every prefix
            must be at least as long as the shortest of these.
        small: whether the table is known to be small enough to broadcast.
    """

    prefixes: DataFrame
    stem_lengths: tuple[int, ...]
    small: bool

    @classmethod
    def from_table(cls, prefixes: DataFrame) -> CodeSet:
        """Build a code set from a prefix table of unknown size; runs one job to profile it."""
        n_rows, n_categories, lengths = prefixes.selectExpr(
            "count(*)",
            f"approx_count_distinct(left(prefix, {_CATEGORY_LENGTH}), 0.1)",
            "collect_set(length(prefix))",
        ).first()
        if n_rows <= _PREFIXES_PER_CATEGORY * n_categories:
            lengths = {min(length, _CATEGORY_LENGTH) for length in lengths} or {
                _CATEGORY_LENGTH
            }
        return cls(prefixes, tuple(sorted(lengths)), n_rows <= MAX_BROADCAST_PREFIXES)


def expand_code_ranges(ranges: DataFrame) -> DataFrame:
    """Expand code ranges into distinct prefixes per ``condition_name``.

    ``n_ranges`` counts the ranges that produce each prefix. Equal ``code_lo`` and ``code_hi`` yield
    a single prefix of any format. Bounds made of ASCII digits yield every integer in the inclusive
    range, zero-padded to the width of the lower bound. Inverted and other ranges yield no rows.
    Very wide ranges are expanded across multiple tasks.
    """
    is_numeric = r"code_lo rlike r'^[0-9]+\z' and code_hi rlike r'^[0-9]+\z'"
    # Split arbitrary-length bounds into a string head and a tail that fits in a bigint. A range
    # small enough to enumerate carries into the head at most once.
    width = f"greatest(length(code_lo), length(code_hi), {_TAIL_DIGITS})"
    head_lo, head_hi = (
        f"left({bound}, {width} - {_TAIL_DIGITS})" for bound in ("_lo", "_hi")
    )
    tail_lo, tail_hi = (
        f"bigint(right({bound}, {_TAIL_DIGITS}))" for bound in ("_lo", "_hi")
    )
    trimmed_head = f"trim(trailing '9' from {head_lo})"
    carry = f"{10**_TAIL_DIGITS}L"
    incremented_head = f"left({trimmed_head}, length({trimmed_head}) - 1) || char(ascii(right({trimmed_head}, 1)) + 1)"
    ranges_with_size = ranges.selectExpr(
        "*",
        f"lpad(code_lo, {width}, '0') as _lo",
        f"lpad(code_hi, {width}, '0') as _hi",
    ).selectExpr(
        "*",
        f"case when code_lo = code_hi then 1 when ({is_numeric} and _lo <= _hi) is not true then 0"
        f" when {head_lo} = {head_hi} then {tail_hi} - {tail_lo} + 1"
        f" when {incremented_head} = trim(trailing '0' from {head_hi})"
        f" then {carry} + {tail_hi} - {tail_lo} + 1"
        " else raise_error('too many codes from ' || code_lo || ' to ' || code_hi) end as _size",
    )
    tail = f"({tail_lo} + _offset)"
    digits = (
        f"trim(leading '0' from if({tail} < {carry}, {head_lo}, {head_hi})"
        f" || lpad(string({tail} % {carry}), {_TAIL_DIGITS}, '0'))"
    )
    padded = f"lpad({digits}, greatest(length(code_lo), length({digits})), '0')"
    return (
        explode_range(ranges_with_size, "_size", "_offset", spread=True)
        .groupBy(
            "condition_name",
            expr(f"if(code_lo = code_hi, code_lo, {padded}) as prefix"),
        )
        .agg(count("*").alias("n_ranges"))
    )


def condition_code_set(spark: SparkSession, with_depression: bool = False) -> CodeSet:
    """Build the Charlson code set with each prefix's ``condition``, ``weight`` and mask ``bit``."""
    conditions = list(CONDITIONS)
    if with_depression:
        conditions.append(Condition(DEPRESSION, 0, " ".join(DEPRESSION_PREFIXES)))
    prefixes = create_constant_table(
        spark,
        [
            (c.name, c.weight, CONDITION_BITS[c.name], prefix)
            for c in conditions
            for prefix in c.prefixes
        ],
        "condition string, weight bigint, bit int, prefix string",
    )
    return CodeSet(prefixes, (_CATEGORY_LENGTH,), small=True)


def charlson_codes(spark: SparkSession) -> DataFrame:
    """Return one row per Charlson condition and prefix, with the condition's weight."""
    return condition_code_set(spark).prefixes.select("condition", "weight", "prefix")


def charlson_hierarchy(spark: SparkSession) -> DataFrame:
    """Return each ``milder`` condition paired with the ``severe`` one that supersedes it."""
    return create_constant_table(
        spark, SEVERE_FORMS.items(), "milder string, severe string"
    )


def match_code_prefixes(
    events: DataFrame, code_set: CodeSet, code_col: str = "icd9"
) -> DataFrame:
    """Join each event to every code set row whose prefix matches the event's code.

    Joining on ``startswith`` alone would compare every event with every prefix. Truncating both
    sides to a stem provides an equi-join key, so the full check only runs on prefixes of that stem.
    """
    lengths = sorted(code_set.stem_lengths, reverse=True)
    stem_cases = " ".join(
        f"when length(prefix) >= {n} then left(prefix, {n})" for n in lengths
    )
    lookup = code_set.prefixes.selectExpr("*", f"case {stem_cases} end as _stem")
    stem_expr = ", ".join(f"left({code_col}, {n})" for n in lengths)
    if len(lengths) > 1:
        stem_expr = f"explode(array_distinct(array({stem_expr})))"
    keyed_events = events.selectExpr("*", f"{stem_expr} as _stem")
    if code_set.small:
        joined = keyed_events.join(broadcast(lookup), "_stem")
    else:
        joined = join_lookup(keyed_events, lookup.hint("merge"), "_stem")
    return joined.filter(f"startswith({code_col}, prefix)").drop("_stem")


def filter_diagnoses_by_prefix(
    diagnoses: DataFrame, prefixes: Sequence[str] = DEPRESSION_PREFIXES
) -> DataFrame:
    """Keep diagnoses with a non-null date whose code matches any of a short list of prefixes."""
    return diagnoses.filter(starts_with_any("icd9", prefixes)).filter(
        "dx_dt is not null"
    )


def find_diagnosis_days(
    diagnoses: DataFrame, prefixes: Sequence[str] = DEPRESSION_PREFIXES
) -> DataFrame:
    """Return the distinct ``bene_id`` and ``dx_dt`` pairs of diagnoses matching the prefixes."""
    return (
        filter_diagnoses_by_prefix(diagnoses, prefixes)
        .select("bene_id", "dx_dt")
        .distinct()
    )


def count_diagnoses_by_prefix(diagnoses: DataFrame, code_set: CodeSet) -> DataFrame:
    """Return each code set row with ``n_diagnoses``, the count of diagnoses matching its prefix."""
    prefix_only_set = replace(
        code_set, prefixes=code_set.prefixes.select("prefix").distinct()
    )
    matched = match_code_prefixes(diagnoses.select("icd9"), prefix_only_set)
    counts = matched.groupBy("prefix").agg(count("*").alias("n_diagnoses"))
    return code_set.prefixes.join(counts, "prefix", "left").fillna(0, "n_diagnoses")
