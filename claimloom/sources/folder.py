"""Read a data folder, which stores each source table and lookup table as ``<name>.parquet``.

The output of a study run is also a data folder, and additionally contains the staged tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources.files import join_path, is_file, list_names, read_text
from claimloom.sources.frames import union_tagged
from claimloom.sources.schemas import SCHEMAS, SUMMARY_SCHEMA
from claimloom.sources.staged import load_staged
from claimloom.sources.store import TableStore

# Marker file written by a study run. Contains "complete" while all tables come from that run.
STATUS_FILE = "status.txt"

# These tables have a variable number of diagnosis columns, so schemas are merged across files.
_VARIABLE_SCHEMA_TABLES = (
    "inpatient_claims",
    "outpatient_claims",
    "carrier_claims",
    "claim_adjustments",
)

_RAW_TABLES = {
    "raw_inpatient": "inpatient_claims",
    "raw_outpatient": "outpatient_claims",
    "raw_carrier": "carrier_claims",
    "raw_pde": "drug_events",
}
_RAW_TABLE_BY_SOURCE = {source: raw for raw, source in _RAW_TABLES.items()}

# Cap the micro-batch size to limit the work lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3


class DataFolder:
    """Reader for the tables in a data folder. Each table is a Parquet file or a folder of them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def is_staged(self) -> bool:
        """Whether this is the output of a study run. Raises ``ValueError`` if it is incomplete."""
        status = read_text(self.spark, join_path(self.path, STATUS_FILE))
        if status == "incomplete":
            raise ValueError(
                f"{self.path} holds an unfinished run, whose tables may not agree"
            )
        return status == "complete"

    @cached_property
    def years(self) -> range:
        """The range from the first summary year to the last; a missing year fails on read."""
        if self.is_staged:
            names = list_names(self.spark, join_path(self.path, "stg_bene"), "year=*")
        else:
            names = list_names(
                self.spark, self.path, f"{get_summary_table_name('[0-9]' * 4)}.parquet"
            )
        available_years = [int(name.removesuffix(".parquet")[-4:]) for name in names]
        if not available_years:
            raise FileNotFoundError(
                f"no {get_summary_table_name('<year>')}.parquet in {self.path}"
            )
        return range(min(available_years), max(available_years) + 1)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, inferring it if variable or undeclared."""
        return self._read(
            name, None if name in _VARIABLE_SCHEMA_TABLES else SCHEMAS.get(name)
        )

    def summaries(self) -> dict[str, DataFrame]:
        """Return the raw yearly summaries, keyed by table name."""
        if not self.is_staged:
            return {
                get_summary_table_name(year): self.table(get_summary_table_name(year))
                for year in self.years
            }
        raw_bene = self.raw("raw_bene")
        dfs_by_year = {
            year: raw_bene.filter(f"file_year = {year}") for year in self.years
        }
        return {
            get_summary_table_name(year): df.drop("file_year")
            for year, df in dfs_by_year.items()
        }

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, equivalent to the one loaded from a CSV delivery."""
        if name != "raw_bene":
            return self.table(_RAW_TABLES[name])
        if self.is_staged:
            return self.spark.read.parquet(join_path(self.path, name))
        dfs_by_year = {
            year: self._read(get_summary_table_name(year), SUMMARY_SCHEMA)
            for year in self.years
        }
        return union_tagged(dfs_by_year, "file_year")

    def staged(self, name: str) -> DataFrame:
        """Read a staged table. Requires ``is_staged`` to be true."""
        return load_staged(TableStore(self.spark, self.path), name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source.

        Uses the declared schema plus any extra columns in the files present when the stream is
        opened. Restart a running query before delivering files that add new columns.
        """
        path = self._location(name)
        schema = StructType.fromDDL(SCHEMAS[name])
        is_single_file = is_file(self.spark, path)
        if name in _VARIABLE_SCHEMA_TABLES and (
            is_single_file or list_names(self.spark, path, "[!._]*")
        ):
            extra_fields = self.table(name).drop(*schema.names).schema
            schema = StructType([*schema, *extra_fields])
        if is_single_file:
            # The file source requires a folder or a glob, so use braces to make the name a glob.
            path = join_path(self.path, f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)

    def _read(self, name: str, schema: str | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            self._location(name), mergeSchema=name in _VARIABLE_SCHEMA_TABLES
        )

    def _location(self, name: str) -> str:
        use_raw_table = name in _RAW_TABLE_BY_SOURCE and self.is_staged
        return join_path(
            self.path,
            _RAW_TABLE_BY_SOURCE[name] if use_raw_table else f"{name}.parquet",
        )


def get_summary_table_name(year: int | str) -> str:
    """Return the table name of a year's beneficiary summary in a data folder."""
    return f"bene_summary_{year}"
