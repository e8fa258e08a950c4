"""Expressions over diagnosis codes, which are always compared without normalization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring

# ICD-9-CM prefixes for depression: single and recurrent major episodes, dysthymia, unspecified.
DEPRESSION_PREFIXES = ("2962", "2963", "3004", "311")


def starts_with_any(code_col: str, prefixes: Sequence[str]) -> Column:
    """Check whether a code starts with any of the prefixes. Intended for short prefix lists."""
    code = col(code_col)
    return reduce(or_, (code.startswith(prefix) for prefix in prefixes), lit(False))


def code_category(code_col: str) -> Column:
    """Return the disease category of a code (its first three characters)."""
    return substring(code_col, 1, 3)
