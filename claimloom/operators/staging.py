"""Parse raw string tables into typed tables. All rows are kept; malformed values become null."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from claimloom.functions.parsing import (
    parse_count,
    parse_date,
    parse_flag,
    parse_number,
    parse_service_date,
    parse_sex,
    parse_text,
)
from claimloom.sources.frames import union_tagged


class Field(NamedTuple):
    """A staged column's name, raw source column and parser."""

    name: str
    source: str
    parse: Callable[[str], Column] = parse_text


PERSON = Field("bene_id", "desynpuf_id")
PROVIDER = Field("prvdr_num", "prvdr_num")
_CLAIM = Field("clm_id", "clm_id")
_SEGMENT = Field("segment", "segment")
_FROM = Field("from_dt", "clm_from_dt", parse_service_date)
_THRU = Field("thru_dt", "clm_thru_dt", parse_date)
_PAYMENT = Field("payment", "clm_pmt_amt", parse_number)

BENEFICIARY_FIELDS = (
    PERSON,
    Field("year", "file_year", col),
    Field("birth_dt", "bene_birth_dt", parse_date),
    Field("death_dt", "bene_death_dt", parse_date),
    Field("sex", "bene_sex_ident_cd", parse_sex),
    Field("race_cd", "bene_race_cd"),
    Field("state_cd", "sp_state_code"),
    Field("part_a_months", "bene_hi_cvrage_tot_mons", parse_count),
    Field("part_b_months", "bene_smi_cvrage_tot_mons", parse_count),
    Field("hmo_months", "bene_hmo_cvrage_tot_mons", parse_count),
    Field("part_d_months", "plan_cvrg_mos_num", parse_count),
    Field("cc_depression", "sp_depressn", parse_flag),
    Field("cc_diabetes", "sp_diabetes", parse_flag),
    Field("cc_chf", "sp_chf", parse_flag),
    Field("cc_copd", "sp_copd", parse_flag),
    Field("cc_alzheimers", "sp_alzhdmta", parse_flag),
)
INPATIENT_FIELDS = (
    PERSON,
    _CLAIM,
    _SEGMENT,
    _FROM,
    _THRU,
    Field("admit_dt", "clm_admsn_dt", parse_date),
    Field("discharge_dt", "nch_bene_dschrg_dt", parse_date),
    _PAYMENT,
    Field("drg", "clm_drg_cd"),
)
OUTPATIENT_FIELDS = (PERSON, _CLAIM, _SEGMENT, _FROM, _THRU, _PAYMENT)
FACILITY_FIELDS = (*OUTPATIENT_FIELDS, PROVIDER)
CARRIER_FIELDS = (PERSON, _CLAIM, _FROM, _THRU, _PAYMENT)
FILL_FIELDS = (
    PERSON,
    Field("pde_id", "pde_id"),
    Field("fill_dt", "srvc_dt", parse_service_date),
    Field("ndc", "prod_srvc_id"),
    Field("quantity", "qty_dspnsd_num", parse_number),
    Field("days_supply", "days_suply_num", parse_count),
    Field("total_cost", "tot_rx_cst_amt", parse_number),
)

CHRONIC_FLAGS = tuple(
    field.name for field in BENEFICIARY_FIELDS if field.parse is parse_flag
)

# Match numbered diagnosis columns and capture the position. The admitting diagnosis is excluded.
ANY_DIAGNOSIS_PATTERN = r"icd9_dgns_cd_([0-9]+)"
PRINCIPAL_DIAGNOSIS_PATTERN = r"icd9_dgns_cd_(0*1)"


def stage(
    raw_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw string columns into typed fields, passing the ``keep`` columns through.

    Missing columns are filled with null. A missing beneficiary ID column raises ``ValueError``
    instead, since it indicates the wrong input file.
    """
    raw_columns = {name.lower() for name in raw_df.columns}
    missing_columns = [
        field.source for field in fields if field.source not in raw_columns
    ]
    if PERSON.source in missing_columns:
        raise ValueError(f"no {PERSON.source} among the columns {raw_df.columns}")
    if missing_columns:
        raw_df = raw_df.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("string"))
        )
    return raw_df.select(
        *[field.parse(field.source).alias(field.name) for field in fields], *keep
    )


def stage_beneficiaries(raw_df: DataFrame) -> DataFrame:
    """Stage the unioned yearly beneficiary summaries as typed person-year rows."""
    return stage(raw_df, BENEFICIARY_FIELDS)


def stage_inpatient(raw_df: DataFrame) -> DataFrame:
    """Stage inpatient claim segments."""
    return stage(raw_df, INPATIENT_FIELDS)


def stage_outpatient(raw_df: DataFrame) -> DataFrame:
    """Stage outpatient claim segments."""
    return stage(raw_df, OUTPATIENT_FIELDS)


def stage_carrier(raw_df: DataFrame) -> DataFrame:
    """Stage carrier (physician) claims."""
    return stage(raw_df, CARRIER_FIELDS)


def stage_drug_events(raw_df: DataFrame) -> DataFrame:
    """Stage prescription fills."""
    return stage(raw_df, FILL_FIELDS)


def unpivot_codes(
    raw_df: DataFrame, id_fields: Sequence[Field], pattern: str = ANY_DIAGNOSIS_PATTERN
) -> DataFrame:
    """Unpivot columns matching ``pattern`` to rows of ``id_fields``, ``dx_position`` and ``icd9``.

    Null and empty codes are dropped. The ID fields are parsed once per claim, before the unpivot.
    """
    matches = [re.fullmatch(pattern, name, re.IGNORECASE) for name in raw_df.columns]
    code_fields = [Field(match[1], match[0].lower(), col) for match in matches if match]
    code_fields = code_fields or [Field("0", "no_diagnosis")]
    return (
        stage(raw_df, [*id_fields, *code_fields])
        .unpivot([field.name for field in id_fields], None, "dx_position", "icd9")
        .filter("icd9 != ''")
        .withColumn("dx_position", expr("int(dx_position)"))
    )


def claim_diagnoses(
    raw_claims: Mapping[str, DataFrame], pattern: str = ANY_DIAGNOSIS_PATTERN
) -> DataFrame:
    """Union the diagnoses from raw claim tables keyed by care setting, dated by claim start."""
    id_fields = (PERSON, _CLAIM, _FROM._replace(name="dx_dt"))
    by_setting = {
        setting: unpivot_codes(df, id_fields, pattern)
        for setting, df in raw_claims.items()
    }
    return union_tagged(by_setting, "setting").select(
        "bene_id", "clm_id", "setting", "dx_dt", "dx_position", "icd9"
    )


_STAGING_FUNCTIONS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "stg_bene": lambda load_raw: stage_beneficiaries(load_raw("raw_bene")),
    "stg_inpatient": lambda load_raw: stage_inpatient(load_raw("raw_inpatient")),
    "stg_outpatient": lambda load_raw: stage_outpatient(load_raw("raw_outpatient")),
    "stg_pde": lambda load_raw: stage_drug_events(load_raw("raw_pde")),
    "stg_claim_dx": lambda load_raw: claim_diagnoses(
        {
            "inpatient": load_raw("raw_inpatient"),
            "outpatient": load_raw("raw_outpatient"),
        }
    ),
}
STAGED_TABLES = tuple(_STAGING_FUNCTIONS)

# Additional tables that the core study does not require.
_STAGING_FUNCTIONS |= {
    "stg_inpatient_facility": lambda load_raw: stage(
        load_raw("raw_inpatient"), FACILITY_FIELDS
    ),
    "stg_outpatient_facility": lambda load_raw: stage(
        load_raw("raw_outpatient"), FACILITY_FIELDS
    ),
    "stg_carrier": lambda load_raw: stage_carrier(load_raw("raw_carrier")),
    "stg_carrier_dx": lambda load_raw: claim_diagnoses(
        {"carrier": load_raw("raw_carrier")}
    ),
}


class StagedClaims:
    """Staged tables, lazily loaded by name through a loader function.

    Pass ``DataFolder.staged`` to read stored staging tables, or use ``from_raw`` to stage raw
    tables on the fly.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def from_raw(cls, load_raw: Callable[[str], DataFrame]) -> StagedClaims:
        """Stage the raw tables that ``load_raw`` returns by name."""
        cached_loader = cache(load_raw)
        return cls(lambda name: _STAGING_FUNCTIONS[name](cached_loader))

    def with_tables(self, **overrides: DataFrame) -> StagedClaims:
        """Return a copy with the named tables overridden."""
        return StagedClaims(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    @property
    def beneficiaries(self) -> DataFrame:
        return self.table("stg_bene")

    @property
    def inpatient(self) -> DataFrame:
        return self.table("stg_inpatient")

    @property
    def outpatient(self) -> DataFrame:
        return self.table("stg_outpatient")

    @property
    def fills(self) -> DataFrame:
        return self.table("stg_pde")

    @property
    def diagnoses(self) -> DataFrame:
        return self.table("stg_claim_dx")
