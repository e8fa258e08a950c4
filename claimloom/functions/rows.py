"""Expressions that explode one row into a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_values(values: Iterable[Any]) -> Column:
    """Generate one row per value, where each value is a literal or a column."""
    return explode(array(*[lit(value) for value in values]))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per record, with the record's keys as column names."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
