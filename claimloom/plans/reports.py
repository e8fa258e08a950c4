"""Definitions of a study's four CSV reports, with a standalone job for each."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators import quality, summaries
from claimloom.operators.staging import StagedClaims
from claimloom.plans.inputs import open_staged, open_study
from claimloom.sources.csv_files import read_report_csv, write_report_csv
from claimloom.sources.folder import DataFolder
from claimloom.sources.store import TableStore
from claimloom.study import Study


class Report(NamedTuple):
    """Definition of a CSV report.

    Attributes:
        name: report name; the file is written to ``<name>.csv`` in the output location.
        order_by: column to sort the rows by.
        columns: file schema, as a mapping of column name to data type.
        combined: mapping of column names to their names in the combined report.
    """

    name: str
    order_by: str
    columns: dict[str, str]
    combined: dict[str, str]

    def write(self, store: TableStore, report_df: DataFrame) -> DataFrame:
        """Write the report to CSV and read it back with a ``line_no`` column."""
        path = store.path(f"{self.name}.csv")
        write_report_csv(report_df, path, self.order_by, list(self.columns))
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())
        return read_report_csv(store.spark, path, schema)

    def listed(self, report_df: DataFrame) -> DataFrame:
        """Rename columns to the combined report schema and tag rows with the report name."""
        return report_df.withColumnsRenamed(self.combined).withColumn(
            "report", lit(self.name)
        )


PROFILE = Report(
    "table_profile", "line_no", {"item": "string", "n": "bigint"}, {"item": "label"}
)
QUALITY = Report(
    "data_quality",
    "rule_no",
    {
        "check_name": "string",
        "n_flagged": "bigint",
        "n_records": "bigint",
        "pct_flagged": "double",
    },
    {"check_name": "label", "n_flagged": "n", "n_records": "n_other"},
)
ATTRITION = Report(
    "attrition",
    "step",
    {
        "step": "int",
        "criterion": "string",
        "n_remaining": "bigint",
        "excluded": "bigint",
    },
    {"criterion": "label", "n_remaining": "n", "excluded": "n_other"},
)
TABLE_ONE = Report(
    "table1",
    "line_no",
    {"characteristic": "string", "value": "string"},
    {"characteristic": "label"},
)


def check_quality(
    staged: StagedClaims,
    store: TableStore,
    status: quality.MaterializedStatus | None = None,
) -> DataFrame:
    """Save the standard check results as ``dq_checks``, then write and return their report."""
    counts = store.save("dq_checks", quality.quality_counts(staged, status=status))
    return QUALITY.write(store, quality.with_percent_flagged(counts))


def table_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute seven size metrics for the staged data, and write ``table_profile.csv``."""
    folder = DataFolder(spark, data_dir)
    staged = open_staged(spark, data_dir)
    if not folder.is_staged:
        # Staging preserves row counts, so use the raw tables, which can be counted from file footers.
        sources = ("inpatient", "outpatient", "pde")
        staged = staged.with_tables(
            **{f"stg_{s}": folder.raw(f"raw_{s}") for s in sources}
        )
    return PROFILE.write(TableStore(spark, out_dir), summaries.profile_tables(staged))


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each of the 17 quality rules, and write ``data_quality.csv``."""
    report_df = check_quality(open_staged(spark, data_dir), TableStore(spark, out_dir))
    return report_df.withColumnRenamed("line_no", "rule_no")


def attrition_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
) -> DataFrame:
    """Count remaining and excluded summary rows per selection step, and write ``attrition.csv``."""
    attrition = open_study(spark, data_dir, design).attrition
    return ATTRITION.write(TableStore(spark, out_dir), attrition).drop("line_no")


def table_one(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
    study: Study | None = None,
) -> DataFrame:
    """Write a 14-row summary of cohort baseline characteristics and outcomes to ``table1.csv``."""
    study = study or open_study(spark, data_dir, design)
    report_df = summaries.table_one(
        study.counted_cohort, study.design.index_year, "copies"
    )
    return TABLE_ONE.write(TableStore(spark, out_dir), report_df)
