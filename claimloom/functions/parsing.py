"""Parse raw strings into typed values. Malformed input becomes null and never fails a job.

Each function takes the name of a string column. Spark's casts accept more than the source format
allows (``NaN``, ``1.5d``, tabs as padding), so values are validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

_EIGHT_DIGITS = r"r'^ *(?!0000)[0-9]{8} *\z'"
_DECIMAL = r"r'^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
_SMALL_INTEGER = r"r'^[0-9]{1,9}\z'"


def quoted(name: str) -> str:
    """Quote and escape a column name for SQL, since file headers may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def parse_text(name: str) -> Column:
    """Return the raw string untrimmed, converting empty strings to null."""
    return expr(f"nullif({quoted(name)}, '')")


def parse_date(name: str) -> Column:
    """Parse a valid ``yyyyMMdd`` date, optionally padded with spaces.

    Building the date from its digits is faster than a format parser, and does not depend on the
    session's time zone or parser policy.
    """
    column = quoted(name)
    date_int = f"int({column})"
    date_parts = (
        f"int({date_int} div 10000), int({date_int} div 100 % 100), {date_int} % 100"
    )
    date_expr = f"date(try_make_timestamp_ntz({date_parts}, 0, 0, 0))"
    return expr(f"case when {column} rlike {_EIGHT_DIGITS} then {date_expr} end")


def parse_service_date(name: str) -> Column:
    """Apply ``parse_date`` behind a pushdown barrier, for a table's most often filtered date.

    Catalyst inlines an expression into every filter pushed past it, so a date range filter would
    parse the string four times. Exploding a single-element array blocks that predicate pushdown.
    """
    return explode(array(parse_date(name)))


def parse_number(name: str) -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent as a double."""
    column = quoted(name)
    # Adding zero normalizes -0.0 to 0.0, so that equal amounts also match as streaming keys.
    return expr(
        f"case when {column} rlike {_DECIMAL} then try_cast({column} as double) + 0D end"
    )


def parse_count(name: str) -> Column:
    """Parse a number as an integer, rounding half away from zero; null on 32-bit overflow."""
    column = quoted(name)
    return expr(
        f"case when {column} rlike {_SMALL_INTEGER} then int({column})"
        f" when {column} rlike {_DECIMAL} then try_cast(round(try_cast({column} as double)) as int) end"
    )


def parse_flag(name: str) -> Column:
    """Return true for exactly ``1``, null for a null or empty string, and false otherwise."""
    return expr(f"nullif({quoted(name)}, '') = '1'")


def parse_sex(name: str) -> Column:
    """Map code 1 to ``M``, code 2 to ``F`` and anything else to null."""
    return expr(f"case {quoted(name)} when '1' then 'M' when '2' then 'F' end")
