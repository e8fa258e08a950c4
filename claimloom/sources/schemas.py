"""Schemas for the source files and the analysts' lookup tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

SUMMARY_YEARS = (2008, 2009, 2010)
DATA_END = date(SUMMARY_YEARS[-1], 12, 31)

LOOKUP_TABLES = (
    "drug_products",
    "condition_weights",
    "condition_ranges",
    "study_definitions",
)

# Column names of the source files, in file order.
SUMMARY_COLUMNS = (
    "desynpuf_id",
    "bene_birth_dt",
    "bene_death_dt",
    "bene_sex_ident_cd",
    "bene_race_cd",
    "bene_esrd_ind",
    "sp_state_code",
    "bene_county_cd",
    "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons",
    "bene_hmo_cvrage_tot_mons",
    "plan_cvrg_mos_num",
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)
_COMMON_CLAIM_COLUMNS = (
    "desynpuf_id",
    "clm_id",
    "segment",
    "clm_from_dt",
    "clm_thru_dt",
    "prvdr_num",
    "clm_pmt_amt",
)
_DIAGNOSIS_COLUMNS = (
    "admtng_icd9_dgns_cd",
    *(f"icd9_dgns_cd_{position}" for position in range(1, 11)),
)
INPATIENT_COLUMNS = (
    *_COMMON_CLAIM_COLUMNS,
    "clm_admsn_dt",
    "nch_bene_dschrg_dt",
    "clm_drg_cd",
    *_DIAGNOSIS_COLUMNS,
)
OUTPATIENT_COLUMNS = (*_COMMON_CLAIM_COLUMNS, *_DIAGNOSIS_COLUMNS)
FILL_COLUMNS = (
    "desynpuf_id",
    "pde_id",
    "srvc_dt",
    "prod_srvc_id",
    "qty_dspnsd_num",
    "days_suply_num",
    "ptnt_pay_amt",
    "tot_rx_cst_amt",
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


SUMMARY_SCHEMA = build_string_schema(SUMMARY_COLUMNS)

# Schemas of the other tables in a data folder, keyed by table name.
SCHEMAS = {
    "inpatient_claims": build_string_schema(INPATIENT_COLUMNS),
    "outpatient_claims": build_string_schema(OUTPATIENT_COLUMNS),
    "drug_events": build_string_schema(FILL_COLUMNS),
    "claim_adjustments": (
        f"adj_id bigint, received_ts timestamp, adj_action string, {build_string_schema(OUTPATIENT_COLUMNS)}"
    ),
    "drug_products": "ndc string, ingredient string, drug_class string, strength_mg double",
    "condition_weights": "condition_name string, weight int, severe_form string",
    "condition_ranges": "range_id bigint, condition_name string, code_lo string, code_hi string",
    "study_definitions": (
        "study_id bigint, condition_name string, index_year int, min_age int, washout_days int,"
        " followup_days int, needs_drug_cover boolean"
    ),
}
