"""Load a delivery: three yearly beneficiary summaries, two claim files and a prescription file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import run_concurrently
from claimloom.sources.csv_files import read_text_csv, read_yearly_files
from claimloom.sources.files import join_path
from claimloom.sources.frames import union_tagged
from claimloom.sources.schemas import SUMMARY_YEARS


@dataclass(frozen=True)
class DeliveryLayout:
    """File name patterns for a data delivery.

    Each name may be a file, a folder of part files or a glob. The defaults match any sample of the
    CMS public-use files. ``multiline`` is passed to ``read_text_csv``.
    """

    summary: str = "DE1_0_{year}_Beneficiary_Summary_File_Sample_*.csv"
    inpatient: str = "DE1_0_2008_to_2010_Inpatient_Claims_Sample_*.csv"
    outpatient: str = "DE1_0_2008_to_2010_Outpatient_Claims_Sample_*.csv"
    fills: str = "DE1_0_2008_to_2010_Prescription_Drug_Events_Sample_*.csv"
    carrier: str = "DE1_0_2008_to_2010_Carrier_Claims_Sample_*.csv"
    years: tuple[int, ...] = SUMMARY_YEARS
    multiline: bool | None = None


PUBLIC_USE_LAYOUT = DeliveryLayout()


def load_raw(
    spark: SparkSession, raw_dir: str, layout: DeliveryLayout = PUBLIC_USE_LAYOUT
) -> dict[str, DataFrame]:
    """Load a delivery's four raw tables, keyed by table name."""
    summary_paths = {
        year: join_path(raw_dir, layout.summary.format(year=year))
        for year in layout.years
    }

    def read_csv(pattern: str) -> DataFrame:
        return read_text_csv(spark, join_path(raw_dir, pattern), layout.multiline)

    readers = {
        "raw_bene": lambda: read_yearly_files(spark, summary_paths, layout.multiline),
        "raw_inpatient": lambda: read_csv(layout.inpatient),
        "raw_outpatient": lambda: read_csv(layout.outpatient),
        "raw_pde": lambda: read_csv(layout.fills),
    }
    return dict(zip(readers, run_concurrently(spark, *readers.values())))


def compute_delivery_fingerprint(
    spark: SparkSession, raw_dir: str, layout: DeliveryLayout = PUBLIC_USE_LAYOUT
) -> str:
    """Compute a fingerprint of the layout and each file's path, size and modification time."""
    summary_names = [layout.summary.format(year=year) for year in layout.years]
    names = (*summary_names, layout.inpatient, layout.outpatient, layout.fills)
    files = {
        name: spark.read.format("binaryFile").load(join_path(raw_dir, name))
        for name in names
    }
    hash_expr = "bit_xor(xxhash64(name, path, length, modificationTime))"
    n_files, metadata_hash = (
        union_tagged(files, "name").selectExpr("count(*)", hash_expr).first()
    )
    return f"{layout} {n_files} {metadata_hash}"
