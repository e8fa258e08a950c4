"""Read source CSV files and write CSV reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, min_by, nullif, regexp_replace

from claimloom.functions.parsing import quoted
from claimloom.session import run_concurrently
from claimloom.sources.files import join_path, copy_file, list_names
from claimloom.sources.frames import union_tagged
from claimloom.sources.scratch import make_scratch_path

# RFC 4180: a quote is escaped by doubling it, and backslashes and spaces are ordinary characters.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FILE_PATH_COLUMN = "_metadata.file_path"

# Match complete fields, then an unclosed quoted field. Only a leading quote opens a quoted field.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def read_text_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file, folder or glob with headers, keeping every column as a raw string.

    Column names are lowercased and empty fields are null. A missing file fails immediately. A row
    with the wrong field count, or a part file with a different header, fails the first job that
    reads every column.

    Spark can split a file across tasks only if no value contains a line break. A quick scan detects
    files with multiline values, and only those are read unsplit. Set ``multiline`` to skip
    detection and use one mode for all files.
    """
    if multiline is False:
        return _read(spark, path)
    lines = spark.read.text(path)
    if multiline is None:
        lines = lines.filter(
            col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        )
    multiline_files = [
        file for (file,) in lines.select(_FILE_PATH_COLUMN).distinct().collect()
    ]
    if not multiline_files:
        return _read(spark, path)
    dfs = [_read(spark, path, skip=multiline_files)]
    for crlf, files in _group_by_line_ending(spark, multiline_files).items():
        dfs.append(
            _read_crlf_csv(spark, files)
            if crlf
            else _read(spark, files, multiLine=True)
        )
    return reduce(DataFrame.unionByName, dfs)


def read_yearly_files(
    spark: SparkSession, paths: Mapping[int, str], multiline: bool | None = None
) -> DataFrame:
    """Union the yearly files by column name, adding the year as ``file_year``.

    Each year is read separately, because a multi-file read aligns columns by position.
    """
    readers = [
        partial(read_text_csv, spark, path, multiline) for path in paths.values()
    ]
    return union_tagged(
        dict(zip(paths, run_concurrently(spark, *readers))), "file_year"
    )


def write_report_csv(
    report: DataFrame, path: str, order_by: str, columns: Sequence[str] | None = None
) -> None:
    """Write a small report as one sorted CSV file with a header, overwriting any existing file."""
    spark = report.sparkSession
    scratch_dir = make_scratch_path(spark, path.rsplit("/", 1)[-1])
    sorted_df = (
        report.repartition(1).sortWithinPartitions(order_by).select(*(columns or ["*"]))
    )
    sorted_df.write.options(**CSV_DIALECT).csv(scratch_dir)
    (part_file,) = list_names(spark, scratch_dir, "part-*")
    copy_file(spark, join_path(scratch_dir, part_file), path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report, adding a 1-based row number as ``line_no``."""
    report = spark.read.options(**CSV_DIALECT).csv(
        path, schema, mode="FAILFAST", multiLine=True
    )
    return report.selectExpr("int(monotonically_increasing_id() + 1) as line_no", "*")


def _read(
    spark: SparkSession,
    paths: str | list[str],
    skip: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    # Reading the header in multiline mode would treat a file name with brackets as a glob.
    schema = (
        spark.read.options(**CSV_DIALECT, **options).csv(paths, multiLine=False).schema
    )
    reader = spark.read.options(**CSV_DIALECT, **options)
    df = reader.csv(paths, schema, mode="FAILFAST", enforceSchema=False)
    if skip:
        df = df.filter(~col(_FILE_PATH_COLUMN).isin(skip))
    return df.toDF(*[name.lower().removesuffix("\r") for name in df.columns])


def _read_crlf_csv(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read CSV files with CRLF line endings and multiline values.

    With CRLF as the line separator, the parser would normalize every CRLF inside a value to LF.
    Use LF as the separator instead and strip the trailing CR from the last column.
    """
    df = _read(spark, files, multiLine=True, lineSep="\n")
    last_col = df.columns[-1]
    return df.withColumn(
        last_col, nullif(regexp_replace(quoted(last_col), r"\r\z", ""), lit(""))
    )


def _group_by_line_ending(
    spark: SparkSession, uris: Sequence[str]
) -> dict[bool, list[str]]:
    """Return glob-escaped file paths, grouped by whether the header ends in CRLF."""
    lines = spark.read.text(
        [_escape_glob(uri) for uri in uris], lineSep="\n"
    ).selectExpr(
        f"{_FILE_PATH_COLUMN} as file",
        "(_metadata.file_block_start, monotonically_increasing_id()) as place",
        r"value rlike r'^[^\r]*\r\z' as crlf",
        r"""value rlike r'\r"\r?\z' as value_ends_in_cr""",
    )
    files = lines.groupBy("file").agg(
        min_by("crlf", "place"), bool_or("value_ends_in_cr")
    )
    groups: dict[bool, list[str]] = {}
    for file, crlf, value_ends_in_cr in files.collect():
        if crlf and value_ends_in_cr:
            raise ValueError(
                f"{file}: a last value that ends in CR cannot be read unchanged"
            )
        groups.setdefault(crlf, []).append(_escape_glob(file))
    return groups


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
