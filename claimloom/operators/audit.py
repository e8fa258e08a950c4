"""Data quality audits: column profiling, parse failure reports and invalid row quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, struct, when

from claimloom.functions.parsing import (
    parse_count,
    parse_date,
    parse_number,
    parse_service_date,
    quoted,
)
from claimloom.operators.rules import RowRule
from claimloom.operators.staging import Field, stage
from claimloom.sources.frames import union_by_name, fill_missing_report_rows

_FALLIBLE_PARSERS = (parse_date, parse_service_date, parse_number, parse_count)

# SQL template for a value's contribution to the control total, by data type.
_CONTROL_TOTAL_EXPRS = {
    "int": "{}",
    "bigint": "{}",
    "boolean": "{}",
    "date": "unix_date({})",
    "string": "length({})",
}


def profile_raw_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, ``n_filled``, ``n_distinct`` and ``n_chars`` per raw string column."""
    columns = [(table, name) for table, df in tables.items() for name in df.columns]

    def unpivot_columns(table: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{columns.index((table, name))}, {quoted(name)}" for name in df.columns
        ]
        return df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (_column, value)"
        )

    metrics = (
        union_by_name(unpivot_columns(table, df) for table, df in tables.items())
        .groupBy("_column")
        .agg(
            expr("count(*) as n_rows"),
            expr("count(value) as n_filled"),
            expr("count(distinct value) as n_distinct"),
            expr("sum(length(value)) as n_chars"),
        )
    )
    return _attach_column_names(metrics, columns)


def profile_typed_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows``, ``n_filled``, ``n_distinct`` and a control ``total`` per typed column.

    Integers and booleans are summed directly, dates as days since the Unix epoch and strings by
    length. The total is null for other types.
    """
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_args = []
        for name, dtype in df.dtypes:
            # Adding zero normalizes -0.0 to 0.0.
            value = f"{quoted(name)} + 0D" if dtype == "double" else quoted(name)
            amount = _CONTROL_TOTAL_EXPRS.get(dtype, "null").format(value)
            stack_args.append(f"{len(columns)}, string({value}), bigint({amount})")
            columns.append((len(columns), table, name, dtype in _CONTROL_TOTAL_EXPRS))
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) as (_column, value, amount)"
        unpivoted_dfs.append(df.selectExpr(stack_expr))
    metrics = (
        union_by_name(unpivoted_dfs)
        .groupBy("_column")
        .agg(
            expr("count(*) as n_rows"),
            expr("count(value) as n_filled"),
            expr("count(distinct value) as n_distinct"),
            expr("sum(amount) as total"),
        )
    )
    schema = "_column int, table_name string, column_name string, _summed boolean"
    report = fill_missing_report_rows(metrics, columns, schema).fillna(0)
    return report.withColumn("total", expr("if(_summed, total, null)")).drop(
        "_column", "_summed"
    )


def summarize_parse_failures(
    tables: Mapping[str, tuple[DataFrame, Sequence[Field]]],
) -> DataFrame:
    """Summarize parse results for raw tables, each paired with its field definitions.

    Returns one row per date or numeric column with ``n_missing``, ``n_malformed``, ``n_parsed`` and
    the most frequent malformed value, ``top_malformed``. Only malformed values are shuffled.
    """
    columns: list[tuple[str, str]] = []
    unpivoted_dfs = []
    for table, (raw_df, fields) in tables.items():
        fallible_fields = [f for f in fields if f.parse in _FALLIBLE_PARSERS]
        stack_args = [
            f"{len(columns) + i}, {f.name} is not null, nullif({f.source}, '')"
            for i, f in enumerate(fallible_fields)
        ]
        columns += [(table, f.name) for f in fallible_fields]
        unpivoted_dfs.append(
            stage(
                raw_df, fallible_fields, keep=[f.source for f in fallible_fields]
            ).selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) as (_column, parsed, text)"
            )
        )
    metrics = (
        union_by_name(unpivoted_dfs)
        .groupBy("_column", "parsed", expr("if(parsed, null, text) as malformed"))
        .agg(count("*").alias("n"))
        .groupBy("_column")
        .agg(
            expr("sum(if(not parsed and malformed is null, n, 0)) as n_missing"),
            expr("sum(if(malformed is not null, n, 0)) as n_malformed"),
            expr("sum(if(parsed, n, 0)) as n_parsed"),
            expr(
                "min_by(malformed, if(malformed is null, null, (-n, malformed))) as top_malformed"
            ),
        )
    )
    return _attach_column_names(metrics, columns)


def split_invalid_rows(
    raw_df: DataFrame, fields: Sequence[Field], rules: Mapping[str, RowRule]
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid typed rows and quarantined raw rows.

    A quarantined row's ``disposition`` is the key of the first rule in ``rules`` that it violates.
    """
    with_raw_struct = raw_df.withColumn("_raw", struct("*"))
    first_reason = coalesce(
        *[when(expr(f"{rule.hits} > 0"), reason) for reason, rule in rules.items()]
    )
    classified_df = stage(with_raw_struct, fields, keep=["_raw"]).withColumn(
        "disposition", first_reason
    )
    valid_df = classified_df.filter("disposition is null").drop("_raw", "disposition")
    return valid_df, classified_df.filter("disposition is not null").select(
        "_raw.*", "disposition"
    )


def _attach_column_names(
    metrics: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace column indexes with names, adding zero counts for the columns of empty tables."""
    name_rows = [(index, *name) for index, name in enumerate(columns)]
    report = fill_missing_report_rows(
        metrics, name_rows, "_column int, table_name string, column_name string"
    )
    return report.drop("_column").fillna(0)
