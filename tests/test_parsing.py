"""Tests for raw text parsing and number formatting. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr, lit

from claimloom.functions import formatting, parsing
from claimloom.sources.frames import create_constant_table
from tests.compare import rows


def parse_values(spark, parse, raw_values) -> dict:
    df = create_constant_table(
        spark, [(text,) for text in raw_values], "`odd name` string"
    )
    return dict(rows(df.select("*", parse("odd name").alias("value"))))


@pytest.mark.parametrize("parse", [parsing.parse_date, parsing.parse_service_date])
def test_parses_only_valid_calendar_dates(spark, parse):
    expected = {}
    for year in (0, 1, 1582, 1900, 2000, 2008, 2009, 9999):
        for month in range(14):
            for day in range(33):
                try:
                    expected[f"{year:04}{month:02}{day:02}"] = date(year, month, day)
                except ValueError:
                    expected[f"{year:04}{month:02}{day:02}"] = None
    assert parse_values(spark, parse, expected) == expected


def test_parse_date_accepts_only_space_padding(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    malformed = ["", None, "2009061", "200906150", "2009-06-15", "+2009061", "2009 615"]
    malformed += ["20090615\n", "\t20090615", "２００９０６１５", "2010??14"]
    expected = {"  20090615 ": date(2009, 6, 15), **dict.fromkeys(malformed)}
    assert parse_values(spark, parsing.parse_date, expected) == expected


def test_parse_number_handles_valid_and_malformed_values(spark):
    expected = {
        "007": 7,
        " -7.25 ": -7.25,
        "+.5": 0.5,
        "5.": 5,
        "1.2E3": 1200,
        "1e-2": 0.01,
    }
    malformed = [
        "",
        None,
        ".",
        "-",
        "1e",
        "e1",
        "1,250.00",
        "$4",
        "(3)",
        "NaN",
        "Infinity",
        "1.5d",
    ]
    expected |= dict.fromkeys([*malformed, "0x10", "1_0", "1 0", "1\n", "١٢"])
    assert parse_values(spark, parsing.parse_number, expected) == expected


def test_parse_count_rounds_half_away_from_zero_within_int32_range(spark):
    expected = {
        "030": 30,
        "6.5": 7,
        "7.5": 8,
        "-6.5": -7,
        "0.49999999999999994": 0,
        "1e1": 10,
    }
    expected |= {"2147483647": 2**31 - 1, "-2147483648.4": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "2147483647.5", "1e999", "30 D", ""])
    assert parse_values(spark, parsing.parse_count, expected) == expected


def test_codes_are_compared_untrimmed(spark):
    raw_values = ["1", "2", " 1", "", None]
    sexes = parse_values(spark, parsing.parse_sex, raw_values)
    assert list(map(sexes.get, raw_values)) == ["M", "F", None, None, None]
    flags = parse_values(spark, parsing.parse_flag, raw_values)
    assert list(map(flags.get, raw_values)) == [True, False, False, None, None]


def test_number_formatting_matches_python(spark):
    fractions_df = spark.range(1, 401).selectExpr(
        "id as n", "explode(sequence(0, id)) as k"
    )
    ratio = expr("k / n")
    formatted_df = fractions_df.select(
        "*",
        formatting.format_percent(ratio).alias("pct"),
        formatting.format_fixed(ratio, 2).alias("two"),
    )
    for n, k, percent, two_decimals in rows(formatted_df):
        assert (percent, two_decimals) == (f"{100 * (k / n):.1f}%", f"{k / n:.2f}")


def test_formats_large_mean_and_null_sd(spark):
    formatted_col = formatting.format_mean_sd(lit(1234.56), lit(None).cast("double"), 1)
    assert spark.range(1).select(formatted_col).first()[0] == "1234.6 (nan)"


def test_percentages_use_exact_half_up_rounding(spark):
    percentages_df = spark.range(8001).select(
        "id", formatting.percent_of("id", "8000").alias("pct")
    )
    for numerator, percent in rows(percentages_df):
        assert percent == float(
            (Decimal(numerator) / 80).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )
    assert spark.range(1).select(formatting.percent_of("id", "id")).first()[0] is None
