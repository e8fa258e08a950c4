"""De-identify a cohort for external release: generalization, pseudonyms and date shifting."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from claimloom.operators.skew import join_lookup

QUASI_IDENTIFIERS = ("female", "age_band", "state_cd")
# Level n masks the last n quasi-identifiers. Members who need all of them masked are suppressed.
SUPPRESSED_LEVEL = len(QUASI_IDENTIFIERS)

_SHA256_BLOCK_SIZE = 64


def generalize_quasi_identifiers(
    cohort: DataFrame,
    beneficiaries: DataFrame,
    year: int = 2009,
    min_group_size: int = 11,
) -> DataFrame:
    """Add each member's generalization ``level`` and mask ``QUASI_IDENTIFIERS`` accordingly.

    A member is assigned the lowest level at which at least ``min_group_size`` still-unassigned
    members share their unmasked values. Levels are computed from the count of each quasi-identifier
    combination rather than from member rows.
    """
    in_year = beneficiaries.filter(f"year = {year}")
    states = in_year.groupBy("bene_id").agg(F.min("state_cd").alias("state_cd"))
    enriched = (
        cohort.join(states, "bene_id", "left")
        .withColumn("age_band", expr("int(least(floor(age_at_index / 5) * 5, 90))"))
        .withColumn("_traits", struct(*QUASI_IDENTIFIERS))
    )
    groups = enriched.groupBy("_traits").count().withColumn("level", lit(0))
    for level in range(SUPPRESSED_LEVEL):
        unmasked = ", ".join(
            f"_traits.{c}" for c in QUASI_IDENTIFIERS[: SUPPRESSED_LEVEL - level]
        )
        too_few = f"sum(count) over (partition by level, {unmasked}) < {min_group_size}"
        groups = groups.withColumn(
            "level", expr(f"level + int(level = {level} and {too_few})")
        )
    masked = {
        c: expr(f"if(level < {SUPPRESSED_LEVEL - i}, {c}, null)")
        for i, c in enumerate(QUASI_IDENTIFIERS)
    }
    return (
        join_lookup(enriched, groups.drop("count"), "_traits")
        .withColumns(masked)
        .drop("_traits")
    )


def pseudonymize(members: DataFrame, secret: str) -> DataFrame:
    """Add a deterministic ``pseudonym`` and ``shift_days`` (1 to 365) from the id and secret."""
    shift_hash = conv(
        substring(hmac_sha256(secret, "shift", "bene_id"), 1, 12), 16, 10
    ).cast("long")
    return members.withColumns(
        {
            "pseudonym": hmac_sha256(secret, "pseudonym", "bene_id"),
            "shift_days": (shift_hash % 365 + 1).cast("int"),
        }
    )


def build_member_extract(pseudonymized: DataFrame) -> DataFrame:
    """Select the member columns for external release, shifting the index date."""
    return pseudonymized.selectExpr(
        "pseudonym",
        "level",
        *QUASI_IDENTIFIERS,
        "index_dt - shift_days as index_dt",
        "charlson_index",
        "days_followed",
        "outcome",
    )


def build_diagnosis_extract(
    pseudonymized: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return the members' dated diagnoses, with shifted dates and no person or claim ids."""
    member_diagnoses = join_lookup(
        diagnoses.filter("dx_dt is not null"), pseudonymized, "bene_id"
    )
    return member_diagnoses.selectExpr(
        "pseudonym", "setting", "dx_dt - shift_days as dx_dt", "dx_position", "icd9"
    )


def find_k_anonymity_violations(
    released: DataFrame, min_group_size: int = 11
) -> DataFrame:
    """Find level and quasi-identifier combinations with fewer than ``min_group_size`` members."""
    return (
        released.groupBy("level", *QUASI_IDENTIFIERS)
        .count()
        .filter(f"count < {min_group_size}")
    )


def hmac_sha256(secret: str, purpose: str, column: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``<purpose>:<value>``."""
    key = secret.encode()
    key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_SIZE else key
    ).ljust(_SHA256_BLOCK_SIZE, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = concat(lit(f"{purpose}:"), col(column)).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)
