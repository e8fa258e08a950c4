"""Descriptive statistics. Each table is one distributed aggregation; no cohort is collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, format_number, lit, when

from claimloom.functions.charlson import SCORE_BANDS
from claimloom.functions.formatting import format_mean_sd, format_percent
from claimloom.functions.rows import explode_records
from claimloom.operators.staging import StagedClaims
from claimloom.sources.frames import union_by_name

# Labels for the race codes in the beneficiary summary files.
RACE_LABELS = {"1": "White", "2": "Black", "3": "Other", "5": "Hispanic"}

# Metric names and display labels for the table profile.
PROFILE_LINES = {
    "person_years": "beneficiary-years",
    "people": "unique beneficiaries",
    "inpatient": "inpatient claims",
    "outpatient": "outpatient claims",
    "fills": "drug events (Part D fills)",
    "diagnoses": "diagnosis codes (long format)",
    "deaths": "beneficiaries who died 2008-2010",
}

Variables = dict[str, Column]


def stack_metrics(
    metric_dfs: Sequence[DataFrame], labels: Mapping[str, str]
) -> DataFrame:
    """Unpivot single-row DataFrames into rows of ``line_no``, ``item`` and ``n``.

    ``labels`` maps each column name to its ``item`` label and defines the output order.
    """
    line_numbers = {name: number for number, name in enumerate(labels, start=1)}

    def unpivot_metrics(df: DataFrame) -> DataFrame:
        return df.select(
            explode_records(
                {"line_no": line_numbers[name], "item": labels[name], "n": col(name)}
                for name in df.columns
            )
        )

    return union_by_name(map(unpivot_metrics, metric_dfs)).orderBy("line_no")


def profile_tables(staged: StagedClaims, known: Sequence[DataFrame] = ()) -> DataFrame:
    """Compute the seven ``PROFILE_LINES`` counts for the staged tables.

    ``known`` holds single-row DataFrames of precomputed counts, named as in ``PROFILE_LINES``,
    which are reused to avoid rescanning.
    """
    count_dfs = [
        staged.beneficiaries.groupBy("bene_id")
        .agg(count("*").alias("n_rows"), count("death_dt").alias("n_deaths"))
        .selectExpr(
            "coalesce(sum(n_rows), 0) as person_years",
            "count(bene_id) as people",
            "count(if(n_deaths > 0, bene_id, null)) as deaths",
        ),
        staged.inpatient.selectExpr("count(*) as inpatient"),
        staged.outpatient.selectExpr("count(*) as outpatient"),
        staged.fills.selectExpr("count(*) as fills"),
        staged.diagnoses.selectExpr("count(*) as diagnoses"),
    ]
    precomputed_columns = [name for df in known for name in df.columns]
    remaining_dfs = [df.drop(*precomputed_columns) for df in count_dfs]
    return stack_metrics(
        [df for df in (*known, *remaining_dfs) if df.columns], PROFILE_LINES
    )


def build_flag_indicators(labels: Mapping[str, str]) -> Variables:
    """Build 0/1 indicators for boolean columns, keyed by label; null is treated as false."""
    return {label: _indicator(col(column)) for column, label in labels.items()}


def build_category_indicators(column: str, labels: Mapping[str, str]) -> Variables:
    """Build one indicator per listed value; null and unlisted values match none."""
    return {label: _indicator(col(column) == value) for value, label in labels.items()}


def bands(column: str, bounds: Mapping[str, tuple[int, int | None]]) -> Variables:
    """Build one indicator per inclusive range; an upper bound of None is open-ended."""
    return {
        label: _indicator(
            expr(f"{column} between {low} and {column if high is None else high}")
        )
        for label, (low, high) in bounds.items()
    }


def summarize(
    df: DataFrame,
    variables: Variables,
    strata: Mapping[str, Column] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``total``, ``mean`` and sample ``sd`` per ``stratum`` and ``variable``.

    ``strata`` are named predicates, which may overlap; the default is a single stratum, ``all``.
    Empty strata are included. ``position`` is the variable's 1-based index. The mean of an
    indicator is a proportion of all rows in the stratum. ``copies`` optionally names a frequency
    weight column.
    """
    row_weight = col(copies) if copies else lit(1)
    weights = {
        name: when(condition, row_weight)
        for name, condition in (strata or {"all": lit(True)}).items()
    }
    projected = df.select(
        *[weight.alias(f"w{n}") for n, weight in enumerate(weights.values())],
        *[value.alias(f"x{n}") for n, value in enumerate(variables.values(), start=1)],
    )
    records = (
        {
            "stratum": stratum,
            "position": n,
            "variable": label,
            **_build_summary_aggregates(f"x{n}", f"w{s}"),
        }
        for s, stratum in enumerate(weights)
        for n, label in enumerate(variables, start=1)
    )
    return projected.select(explode_records(records))


def summarize_continuous(
    df: DataFrame, columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the mean and sample standard deviation of numeric columns."""
    variables = {name: col(name) for name in columns}
    return summarize(df, variables, copies=copies).select("variable", "mean", "sd")


def summarize_shares(
    df: DataFrame, indicators: Variables, copies: str | None = None
) -> DataFrame:
    """Compute the count ``n`` and proportion ``share`` of all rows where each indicator is 1."""
    summary = summarize(df, indicators, copies=copies)
    return summary.selectExpr("variable", "total as n", "mean as share")


def summarize_categories(
    df: DataFrame, column: str, labels: Mapping[str, str], copies: str | None = None
) -> DataFrame:
    """Compute the proportion of all rows with each listed value."""
    return summarize_shares(df, build_category_indicators(column, labels), copies)


def summarize_bands(
    df: DataFrame,
    column: str,
    bounds: Mapping[str, tuple[int, int | None]],
    copies: str | None = None,
) -> DataFrame:
    """Compute the proportion of all rows in each inclusive range."""
    return summarize_shares(df, bands(column, bounds), copies)


def summarize_flags(
    df: DataFrame, columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the proportion of all rows where each flag is true."""
    return summarize_shares(
        df, build_flag_indicators({name: name for name in columns}), copies
    )


def table_one(
    cohort: DataFrame, year: int = 2009, copies: str | None = None
) -> DataFrame:
    """Build Table 1: cohort size, baseline characteristics and outcomes in 14 formatted rows."""
    size_label = "Beneficiaries"
    age_label = "Age at index, mean (SD)"
    score_label = "Charlson index, mean (SD)"
    variables = {
        size_label: lit(1),
        age_label: col("age_at_index"),
        **build_category_indicators("sex", {"F": "Female"}),
        **build_category_indicators(
            "race_cd", {code: f"Race: {race}" for code, race in RACE_LABELS.items()}
        ),
        score_label: col("charlson_index"),
        **bands(
            "charlson_index",
            {f"Charlson index {band}": bounds for band, bounds in SCORE_BANDS.items()},
        ),
        **build_flag_indicators(
            {
                f"cms_depression_flag_{year}": f"CMS chronic-condition depression flag ({year})",
                "hospitalized_1y": "Hospitalized within 1 year",
                "died_1y": "Died within 1 year",
            }
        ),
    }
    variable = col("variable")
    mean = col("mean")
    sd = col("sd")
    formatted_value = (
        when(variable == size_label, format_number("n_rows", 0))
        .when(variable == age_label, format_mean_sd(mean, sd, decimals=1))
        .when(variable == score_label, format_mean_sd(mean, sd, decimals=2))
        .otherwise(format_percent(mean))
    )
    summary = summarize(cohort, variables, copies=copies).select(
        "position", variable, formatted_value
    )
    return summary.toDF("line_no", "characteristic", "value").orderBy("line_no")


def summarize_by_outcome(
    cohort: DataFrame, year: int = 2009, copies: str | None = None
) -> DataFrame:
    """Compute unformatted ``table_one`` statistics, overall and stratified by hospitalization."""
    band_names = ("charlson_0", "charlson_1_2", "charlson_3_plus")
    variables = {
        "age_at_index": col("age_at_index"),
        "charlson_index": col("charlson_index"),
        **build_category_indicators("sex", {"F": "female"}),
        **build_category_indicators(
            "race_cd",
            {code: f"race_{race.lower()}" for code, race in RACE_LABELS.items()},
        ),
        **bands(
            "charlson_index", dict(zip(band_names, SCORE_BANDS.values(), strict=True))
        ),
        **build_flag_indicators(
            {f"cms_depression_flag_{year}": "depression_flag", "died_1y": "died_1y"}
        ),
    }
    is_hospitalized = col("hospitalized_1y")
    strata = {
        "all": lit(True),
        "hospitalized": is_hospitalized,
        "not_hospitalized": ~is_hospitalized,
    }
    return summarize(cohort, variables, strata, copies).drop("position")


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _build_summary_aggregates(value: str, weight: str) -> Variables:
    n_non_null = f"sum(if({value} is null, null, {weight}))"
    total = f"sum({weight} * 1L * {value})"
    sum_squares = f"sum(double({weight}) * {value} * {value}) - double({total}) * {total} / {n_non_null}"
    return {
        "n_rows": expr(f"coalesce(sum({weight}), 0)"),
        "total": expr(f"coalesce({total}, 0)"),
        "mean": expr(f"{total} / {n_non_null}"),
        "sd": expr(
            f"if({n_non_null} > 1, sqrt(greatest({sum_squares}, 0) / ({n_non_null} - 1)), null)"
        ),
    }
