"""Storage layout for staged tables, organized by year so a study reads only the years it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from claimloom.sources.store import TableStore

# Date column used to filter each claims table. Fills are omitted because exposure needs all years.
_SERVICE_DATE_COLUMNS = {
    "stg_inpatient": "from_dt",
    "stg_outpatient": "from_dt",
    "stg_inpatient_facility": "from_dt",
    "stg_outpatient_facility": "from_dt",
    "stg_carrier": "from_dt",
    "stg_claim_dx": "dx_dt",
    "stg_carrier_dx": "dx_dt",
}

# Parquet dictionary encoding, min/max statistics and size histograms add write overhead per value.
# Disable them for raw text, which is always fully scanned, and IDs, which no job filters by range.
_DICTIONARY_AND_STATS_KEYS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)
_ID_COLUMN_OPTION_KEYS = [
    f"{option}#{name}"
    for option in _DICTIONARY_AND_STATS_KEYS
    for name in ("bene_id", "clm_id", "pde_id")
]
_SIZE_STATS_KEY = "parquet.size.statistics.enabled"
_RAW_OPTIONS = dict.fromkeys([*_DICTIONARY_AND_STATS_KEYS, _SIZE_STATS_KEY], "false")
_STAGED_OPTIONS = dict.fromkeys([*_ID_COLUMN_OPTION_KEYS, _SIZE_STATS_KEY], "false")


def save_raw(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a raw text table and read it back."""
    return store.save(name, df, **_RAW_OPTIONS)


def save_staged(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a staged table and read it back.

    Beneficiary summaries are partitioned by year. Claims are sorted by year within each file, which
    needs no shuffle or extra column and lets date filters skip other years via Parquet statistics.
    """
    if name == "stg_bene":
        return store.save(name, df, partition_by=["year"], **_STAGED_OPTIONS)
    if name in _SERVICE_DATE_COLUMNS:
        df = df.sortWithinPartitions(year(_SERVICE_DATE_COLUMNS[name]))
    return store.save(name, df, **_STAGED_OPTIONS)


def load_staged(store: TableStore, name: str) -> DataFrame:
    """Load a staged table with its original column order."""
    df = store.load(name)
    if name != "stg_bene":
        return df
    # An empty table has no partition directories from which to infer the year column.
    year_expr = "year" if "year" in df.columns else "int(null) as year"
    return df.selectExpr("bene_id", year_expr, *df.drop("bene_id", "year").columns)
