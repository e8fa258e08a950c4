"""Builders for raw test records and data directories. All people, claims and drugs are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.sources.delivery import PUBLIC_USE_LAYOUT
from claimloom.sources.schemas import (
    SCHEMAS,
    SUMMARY_SCHEMA,
    SUMMARY_YEARS,
    build_string_schema,
)

INDEX_DATE = date(2009, 6, 15)

_CARRIER_COLUMNS = [
    "desynpuf_id",
    "clm_id",
    "clm_from_dt",
    "clm_thru_dt",
    "clm_pmt_amt",
]
_TABLE_SCHEMAS = {
    **{f"bene_summary_{year}": SUMMARY_SCHEMA for year in SUMMARY_YEARS},
    "carrier_claims": build_string_schema(
        _CARRIER_COLUMNS + [f"icd9_dgns_cd_{n}" for n in range(1, 9)]
    ),
    **SCHEMAS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def index_date_plus(offset: int) -> date:
    """Return the date ``offset`` days after ``INDEX_DATE``."""
    return INDEX_DATE + timedelta(offset)


def day(offset: int | str | None) -> str | None:
    """Format a day offset from ``INDEX_DATE`` as YYYYMMDD; strings and None pass through."""
    return f"{index_date_plus(offset):%Y%m%d}" if isinstance(offset, int) else offset


def summary(
    person, year, born="19300704", died=None, months="12 12 12 0", **columns
) -> dict:
    """Build a summary row; ``months`` lists Part A, B, D and HMO coverage, ``-`` if missing."""
    part_a, part_b, part_d, hmo = (
        None if value == "-" else value for value in months.split()
    )
    return {
        "year": year,
        "desynpuf_id": person,
        "bene_birth_dt": born,
        "bene_death_dt": day(died),
        "bene_sex_ident_cd": "2",
        "bene_hi_cvrage_tot_mons": part_a,
        "bene_smi_cvrage_tot_mons": part_b,
        "plan_cvrg_mos_num": part_d,
        "bene_hmo_cvrage_tot_mons": hmo,
        **columns,
    }


def make_summary_rows(
    person, overrides: dict[int, dict] | None = None, **columns
) -> list[dict]:
    """Build one summary row per year, applying any per-year ``overrides``."""
    overrides = overrides or {}
    return [
        summary(person, year, **columns, **overrides.get(year, {}))
        for year in SUMMARY_YEARS
    ]


def claim(person, start, *codes, end=..., **columns) -> dict:
    """Build a claim that starts, and by default ends, ``start`` days after ``INDEX_DATE``."""
    return {
        "desynpuf_id": person,
        "clm_id": f"{person}/{start}",
        "segment": "1",
        "clm_from_dt": day(start),
        "clm_thru_dt": day(start if end is ... else end),
        **{
            f"icd9_dgns_cd_{position}": code
            for position, code in enumerate(codes, start=1)
        },
        **columns,
    }


def fill(person, start, ndc="001", supply="30", **columns) -> dict:
    """Build a prescription fill row."""
    return {
        "desynpuf_id": person,
        "pde_id": f"{person}/{start}/{ndc}",
        "srvc_dt": day(start),
        "prod_srvc_id": ndc,
        "days_suply_num": supply,
        **columns,
    }


def write_folder(
    folder: Path, part: int = 0, summaries: Iterable[dict] = (), **tables
) -> str:
    """Write a directory of Parquet tables, or append a ``part`` file. Omitted tables are empty."""
    for name, rows in _collect_table_rows(summaries, tables).items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if rows or part == 0:
            schema = _get_arrow_schema(name)
            icd9_cols = {
                column for row in rows for column in row if column.startswith("icd9")
            }
            extra_fields = [
                pa.field(col, pa.string())
                for col in sorted(icd9_cols - set(schema.names))
            ]
            table = pa.Table.from_pylist(rows, pa.schema([*schema, *extra_fields]))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def write_delivery(folder: Path, summaries: Iterable[dict] = (), **tables) -> str:
    """Write the six CSV files of a delivery, using the public-use file names."""
    layout = PUBLIC_USE_LAYOUT
    patterns = {
        f"bene_summary_{year}": layout.summary.format(year=year)
        for year in layout.years
    }
    patterns |= {
        "inpatient_claims": layout.inpatient,
        "outpatient_claims": layout.outpatient,
        "drug_events": layout.fills,
    }
    rows_by_table = _collect_table_rows(summaries, tables)
    for name, pattern in patterns.items():
        write_csv(folder / pattern.replace("*", "1"), name, rows_by_table[name])
    return str(folder)


def write_csv(
    path: Path, table: str, rows: Iterable[dict], line_terminator: str = "\r\n"
) -> str:
    """Write a table's rows as a CSV file with an upper-case header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = _get_arrow_schema(table).names
    lines = [map(str.upper, columns), *(map(row.get, columns) for row in rows)]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(lines)
    return str(path)


def _collect_table_rows(
    summaries: Iterable[dict], tables: dict
) -> dict[str, list[dict]]:
    rows_by_table = {name: list(tables.get(name, ())) for name in _TABLE_SCHEMAS}
    for row in summaries:
        rows_by_table[f"bene_summary_{row['year']}"].append(row)
    return rows_by_table


def _get_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in _TABLE_SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
