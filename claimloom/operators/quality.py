"""Standard data quality checks on staged claims, reported as counts, row lists and breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, lit, when, xxhash64

from claimloom.functions.formatting import percent_of
from claimloom.operators.rules import (
    RowRule,
    Rule,
    count_violations,
    covered,
    date_order,
    in_range,
    known_person,
    list_violations,
    not_after_death,
    not_null,
    person_status,
    unique_key,
)
from claimloom.operators.skew import join_lookup
from claimloom.operators.staging import StagedClaims
from claimloom.operators.utilization import union_services
from claimloom.session import run_concurrently
from claimloom.sources.frames import union_by_name, union_tagged
from claimloom.sources.scratch import materialize, materialize_with_size

MAX_DAYS_SUPPLY = 365

HAS_START = not_null("from_dt")
ENDS_AFTER_START = date_order("from_dt", "thru_dt")
STARTS_BEFORE_DEATH = not_after_death("from_dt")
HAS_FILL_DATE = not_null("fill_dt")
VALID_SUPPLY = in_range(["days_supply"], 1, MAX_DAYS_SUPPLY, required=True)
FILLED_BEFORE_DEATH = not_after_death("fill_dt")
FILL_COVERED = covered("fill_dt", "D")

# The standard rules for each staged table, keyed by report label and listed in report order.
_STANDARD_RULES: dict[str, dict[str, Rule]] = {
    "stg_bene": {
        "bene: duplicate beneficiary-year rows": unique_key("bene_id", "year"),
        "bene: unparseable or missing birth date": not_null("birth_dt"),
        "bene: implausible age (<0 or >110 on Jan 1 of file year)": in_range(
            ["year - year(birth_dt)"], 0, 110
        ),
        "bene: coverage months outside 0-12": in_range(
            ["part_a_months", "part_d_months"], 0, 12
        ),
        "bene: record in a year after death": not_after_death("make_date(year, 1, 1)"),
    },
    "stg_inpatient": {
        "inpatient: duplicate claim id + segment": unique_key("clm_id", "segment"),
        "inpatient: missing or unparseable claim start date": HAS_START,
        "inpatient: claim end before start": ENDS_AFTER_START,
        "inpatient: claim after beneficiary death": STARTS_BEFORE_DEATH,
        "inpatient: beneficiary missing from summary file": known_person(),
        "inpatient: claim year without Part A coverage": covered("from_dt", "A"),
    },
    "stg_outpatient": {
        "outpatient: missing or unparseable claim start date": HAS_START,
        "outpatient: claim end before start": ENDS_AFTER_START,
    },
    "stg_pde": {
        "pde: missing or unparseable fill date": HAS_FILL_DATE,
        "pde: days supply missing, zero, or > 365": VALID_SUPPLY,
        "pde: fill after beneficiary death": FILLED_BEFORE_DEATH,
        "pde: fill in a year without Part D coverage": FILL_COVERED,
    },
}

CARRIER_RULES = {
    "duplicate_claim": unique_key("clm_id"),
    "missing_start": HAS_START,
    "end_before_start": ENDS_AFTER_START,
    "bad_payment": in_range(["payment"], 0, required=True),
    "after_death": STARTS_BEFORE_DEATH,
    "orphan": known_person(),
    "uncovered": covered("from_dt", "B"),
}

PROVIDER_RULES = {
    "n_no_start": HAS_START,
    "n_end_before_start": ENDS_AFTER_START,
    "n_after_death": STARTS_BEFORE_DEATH,
    "n_orphan": known_person(),
}

# Maps each uniqueness check's label to its staged table and expected primary key.
TABLE_KEYS = {
    "bene: duplicate beneficiary-year rows": ("stg_bene", ("bene_id", "year")),
    "inpatient: duplicate claim id + segment": ("stg_inpatient", ("clm_id", "segment")),
    "outpatient: duplicate claim id + segment": (
        "stg_outpatient",
        ("clm_id", "segment"),
    ),
    "pde: duplicate fill id": ("stg_pde", ("pde_id",)),
}

# Maps each row count in the table profile to the staged table it comes from.
_PROFILED_TABLES = {
    "person_years": "stg_bene",
    "inpatient": "stg_inpatient",
    "outpatient": "stg_outpatient",
    "fills": "stg_pde",
}


class Check(NamedTuple):
    """A numbered, named rule on one staged table."""

    number: int
    table: str
    name: str
    rule: Rule


class MaterializedStatus(NamedTuple):
    """A materialized ``person_status`` and its size; both are None if no check needs it."""

    people: DataFrame | None = None
    n_bytes: int | None = None


def _build_numbered_checks(
    rules: Mapping[str, Mapping[str, Rule]],
) -> tuple[Check, ...]:
    entries = [
        (table, *item) for table, by_name in rules.items() for item in by_name.items()
    ]
    return tuple(Check(number, *entry) for number, entry in enumerate(entries, start=1))


STANDARD_CHECKS = _build_numbered_checks(_STANDARD_RULES)


def materialize_status(
    beneficiaries: DataFrame,
    checks: Sequence[Check] = STANDARD_CHECKS,
    years: Sequence[int] | None = None,
) -> MaterializedStatus:
    """Materialize the per-person lookup table required by ``checks``; see ``person_status``."""
    status = person_status(
        beneficiaries, {check.name: check.rule for check in checks}, years
    )
    materialized = (
        () if status is None else materialize_with_size(status, "person-status")
    )
    return MaterializedStatus(*materialized)


def quality_counts(
    staged: StagedClaims,
    checks: Sequence[Check] = STANDARD_CHECKS,
    status: MaterializedStatus | None = None,
) -> DataFrame:
    """Return ``rule_no``, ``check_name``, ``n_flagged`` and ``n_records`` for each check.

    Person status is computed once and reused for all tables. Calls on the same beneficiary
    summaries can share a ``status`` that was materialized for all of their checks.
    """
    status = status or materialize_status(staged.beneficiaries, checks)
    counts = union_by_name(
        count_violations(staged.table(table), rules, *status)
        for table, rules in _group_rules_by_table(checks).items()
    )
    return counts.select(_rule_number(checks), "*")


def get_profile_counts_from_checks(
    counts: DataFrame, status: MaterializedStatus
) -> list[DataFrame]:
    """Derive table profile counts from the results of the standard checks.

    Each check already counts its table's rows, and the ``known_person`` rule ensures that
    ``status`` includes every person.
    """
    checks = _group_rules_by_table(STANDARD_CHECKS)
    row_counts = [
        F.max(when(col("check_name").isin(*checks[table]), col("n_records"))).alias(
            name
        )
        for name, table in _PROFILED_TABLES.items()
    ]
    person_counts = [
        "count(bene_id) as people",
        "count(if(_died is null, null, bene_id)) as deaths",
    ]
    return [counts.agg(*row_counts), status.people.selectExpr(*person_counts)]


def with_percent_flagged(counts: DataFrame) -> DataFrame:
    """Add ``pct_flagged`` to quality counts and sort them by rule number."""
    return counts.withColumn(
        "pct_flagged", percent_of("n_flagged", "n_records")
    ).orderBy("rule_no")


def quality_report(
    staged: StagedClaims, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return violation counts and percentages for ``checks`` (by default, all 17 standard ones)."""
    return with_percent_flagged(quality_counts(staged, checks))


def find_violations(
    staged: StagedClaims, tables: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``tables`` that violate a standard row rule, identified by ``columns``."""
    checks = [
        c for c in STANDARD_CHECKS if c.table in tables and isinstance(c.rule, RowRule)
    ]
    violations = union_by_name(
        list_violations(
            staged.table(table), rules, person_status(staged.beneficiaries, rules)
        )
        for table, rules in _group_rules_by_table(checks).items()
    )
    return violations.select(_rule_number(checks), "check_name", *columns)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys, counting extra rows (``n_surplus``) and distinct rows (``n_versions``).

    Duplicates are rare, so the first pass shuffles only a hash of each key. Full rows are compared
    only for duplicate hashes, which also eliminates false matches from hash collisions.
    """
    hashed = df.withColumn("_key", xxhash64(*key))
    candidates = materialize(
        hashed.groupBy("_key").count().filter("count > 1"), "repeated-keys"
    )
    return (
        join_lookup(hashed, candidates, "_key", "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key)
        .agg(expr("sum(_copies) - 1 as n_surplus"), expr("count(*) as n_versions"))
        .filter("n_surplus > 0")
    )


def find_duplicate_keys(staged: StagedClaims) -> DataFrame:
    """Find duplicate keys in all staged tables, returning each key as up to two string columns."""

    def find_in_table(table: str, key: Sequence[str]) -> DataFrame:
        first, second, *_ = (*key, "null")
        return repeated_keys(staged.table(table), key).selectExpr(
            f"string({first}) as key_1",
            f"string({second}) as key_2",
            "n_surplus",
            "n_versions",
        )

    jobs = [partial(find_in_table, table, key) for table, key in TABLE_KEYS.values()]
    duplicates = dict(
        zip(TABLE_KEYS, run_concurrently(staged.beneficiaries.sparkSession, *jobs))
    )
    return union_tagged(duplicates, "check_name").select(
        "check_name", "key_1", "key_2", "n_surplus", "n_versions"
    )


def find_orphan_ids(staged: StagedClaims) -> DataFrame:
    """Find ids that have claims or fills but no summary row, with row counts and date ranges."""
    services_by_person = union_services(staged).groupBy("bene_id")
    return services_by_person.agg(
        expr("count_if(source = 'inpatient') as n_inpatient"),
        expr("count_if(source = 'outpatient') as n_outpatient"),
        expr("count_if(source = 'pde') as n_fills"),
        expr("min(service_dt) as first_dt"),
        expr("max(service_dt) as last_dt"),
    ).join(staged.beneficiaries.select("bene_id").distinct(), "bene_id", "left_anti")


def _group_rules_by_table(checks: Sequence[Check]) -> dict[str, dict[str, Rule]]:
    grouped: dict[str, dict[str, Rule]] = {}
    for check in checks:
        grouped.setdefault(check.table, {})[check.name] = check.rule
    return grouped


def _rule_number(checks: Sequence[Check]) -> Column:
    number_by_name = create_map(
        *[lit(item) for c in checks for item in (c.name, c.number)]
    )
    return number_by_name[col("check_name")].alias("rule_no")
