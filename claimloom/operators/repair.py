"""Repair malformed values in raw claims and fills, logging every change.

A value is replaced only if the result is valid: a known person id or drug code, a valid date, or a
well-formed diagnosis code. Repairs are idempotent and never add or drop rows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
    when,
)

from claimloom.functions.parsing import quoted
from claimloom.functions.rows import explode_records, explode_values
from claimloom.operators.skew import join_lookup
from claimloom.operators.staging import ANY_DIAGNOSIS_PATTERN
from claimloom.sources.frames import union_tagged
from claimloom.sources.scratch import (
    BROADCASTABLE_BYTES,
    materialize,
    materialize_with_size,
)


class RepairResult(NamedTuple):
    """A repaired raw table and its change log, grouped by column and old value."""

    table: DataFrame
    log: DataFrame


def repair(raw: DataFrame, people: DataFrame, drugs: DataFrame) -> RepairResult:
    """Repair a raw table using single-column reference tables of person ids and drug codes.

    A single pass counts the malformed values. The log and the replacements for ids and drug codes
    are both derived from those counts, so only the repaired table rescans the input.
    """
    df = raw.select(struct("*").alias("old"))
    fixes = {}
    old = {name: col("old")[name] for name in raw.columns}
    for name, value in old.items():
        lower_name = name.lower()
        if lower_name == "desynpuf_id":
            fixes[name] = "person", _trim_and_uppercase(value)
        elif lower_name == "prod_srvc_id":
            fixes[name] = "drug", _pad_drug_code(value)
        elif lower_name.endswith("_dt"):
            fixes[name] = "date", _normalize_date(value)
        elif re.fullmatch(ANY_DIAGNOSIS_PATTERN, lower_name):
            fixes[name] = "diagnosis", _normalize_diagnosis_code(value)
    unpivoted = explode_records(
        {"column_name": name, "old_value": old[name], "new_value": expr, "rule": rule}
        for name, (rule, expr) in fixes.items()
    )
    changes = df.select(unpivoted).filter("old_value != new_value and new_value != ''")
    change_counts = changes.groupBy(*map(quoted, changes.columns)).agg(
        count("*").alias("n_rows")
    )
    proposed = materialize(change_counts, "misformed")

    lookups = {"person": people, "drug": drugs}
    validated, n_bytes = materialize_with_size(
        _validate_proposed_changes(proposed, lookups), "repairs"
    )
    lookup_exprs = {
        name: expr for name, (rule, expr) in fixes.items() if rule in lookups
    }
    new = {
        name: col(name) if name in lookup_exprs else expr
        for name, (_, expr) in fixes.items()
    }
    output_columns = old | {
        name: coalesce(value, old[name]) for name, value in new.items()
    }
    joined = _with_validated_values(df, lookup_exprs, validated, n_bytes)
    return RepairResult(
        joined.select(*[value.alias(name) for name, value in output_columns.items()]),
        proposed.filter(~col("rule").isin(*lookups)).unionByName(validated),
    )


def _validate_proposed_changes(
    proposed: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep changes whose new value is in the rule's reference table and whose old value is not.

    An inner join lets Spark broadcast the few changes instead of shuffling the large reference
    tables.
    """
    known = union_tagged(
        {rule: values.toDF("_value") for rule, values in lookups.items()}, "rule"
    )
    return (
        proposed.withColumn(
            "_value", explode_values([col("old_value"), col("new_value")])
        )
        .join(known, ["rule", "_value"])
        .groupBy(*proposed.columns)
        .agg(F.expr("bool_or(_value = old_value) as _listed_already"))
        .filter("not _listed_already")
        .drop("_listed_already")
    )


def _with_validated_values(
    df: DataFrame,
    normalized_exprs: Mapping[str, Column],
    validated: DataFrame,
    n_bytes: int,
) -> DataFrame:
    """Add the ``validated`` replacement for each column in ``normalized_exprs``, under its name.

    If the changes are too large to broadcast, only rows with a malformed value are joined, which
    avoids shuffling the rest.
    """

    def join_replacements(rows: DataFrame, changes: DataFrame) -> DataFrame:
        for name in normalized_exprs:
            mapping = changes.filter(col("column_name") == name).select(
                "old_value", "new_value"
            )
            keyed = rows.withColumn("_value", col("old")[name])
            rows = join_lookup(
                keyed, mapping.toDF("_value", name), "_value", "left"
            ).drop("_value")
        return rows

    if n_bytes <= BROADCASTABLE_BYTES:
        return join_replacements(df, broadcast(validated))
    mismatches = [expr != col("old")[name] for name, expr in normalized_exprs.items()]
    is_malformed = reduce(or_, mismatches, lit(False)).eqNullSafe(True)
    joined = join_replacements(df.filter(is_malformed), validated)
    return df.filter(~is_malformed).unionByName(joined, allowMissingColumns=True)


def _trim_and_uppercase(text: Column) -> Column:
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def _pad_drug_code(text: Column) -> Column:
    return when(text.rlike(r"^[0-9]{1,10}\z"), lpad(text, 11, "0"))


def _normalize_diagnosis_code(text: Column) -> Column:
    code = replace(_trim_and_uppercase(text), lit("."))
    return when(code.rlike(r"^(?:[0-9]{3,5}|V[0-9]{2,4}|E[0-9]{3,4})\z"), code)


def _normalize_date(text: Column) -> Column:
    iso = regexp_replace(trim(text), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    is_date = (
        iso.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & iso.try_cast("date").isNotNull()
    )
    return when((octet_length(text) >= 10) & is_date, replace(iso, lit("-")))
