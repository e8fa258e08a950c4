"""Reference implementations of the jobs in DuckDB SQL over the tables of a data folder.

Each ``<name>.sql`` file is one query, written for clarity rather than performance. It may select
from any other file by name. ``as_date(x)``, ``as_number(x)`` and ``as_count(x)`` are macros that
parse raw strings as dates, doubles and integers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_PARSE_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({0}, ' '),"
    r" '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN TRY_CAST(trim({0}, ' ') AS DOUBLE) END"
)
_SQL_PARSERS = {
    "date": (
        "CASE WHEN regexp_full_match(trim({0}, ' '), '[0-9]{{8}}') AND trim({0}, ' ') >= '0001'"
        r" THEN TRY_CAST(regexp_replace({0}, ' *(....)(..)(..) *', '\1-\2-\3') AS DATE) END"
    ),
    "number": _PARSE_NUMBER_SQL,
    "count": f"TRY_CAST(round({_PARSE_NUMBER_SQL}) AS INTEGER)",
}


class SqlStatements(Mapping[str, str]):
    """Mapping of query name to self-contained SQL, loaded from this folder and ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        folders = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*.sql")
        }

    def __getitem__(self, name: str) -> str:
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        definitions = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
        )
        return re.sub(
            r"\bas_(date|number|count)\((\w+)\)",
            lambda match: _SQL_PARSERS[match[1]].format(match[2]),
            f"WITH {definitions}\nSELECT * FROM {name}",
        )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._files))

    def __len__(self) -> int:
        return len(self._files)

    def _gather(self, name: str, parts: dict[str, str]) -> None:
        """Add a query and its dependencies to ``parts`` in topological order."""
        sql = self._files[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in self._files and dependency not in parts:
                self._gather(dependency, parts)
        parts[name] = sql
