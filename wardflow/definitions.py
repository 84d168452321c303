"""Plain-SQL definitions of the jobs' results, used to cross-check them with DuckDB.

Each definition is a file ``<package>/sql/<name>.sql``. A ``-- uses: a, b`` line declares the other
definitions it reads as tables, and the ``read_time(column)`` macro expands to timestamp-parsing SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PARSE_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
    "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)? *') AND trim({text}) NOT LIKE '0000%' "
    "THEN try_cast(trim({text}) || CASE WHEN length(trim({text})) = 10 THEN ' 00:00:00Z' "
    "WHEN regexp_matches({text}, '(Z|[+-]..:..) *$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END"
)


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def sql_definition(name: str) -> str:
    """Return a self-contained DuckDB statement that computes ``name`` from the raw tables."""
    return expand_sql(f"-- uses: {name}\nSELECT * FROM {name}\n")


def expand_sql(query: str) -> str:
    """Inline the query's dependencies as CTEs and expand the ``read_time`` macro."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(query, dependencies)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"result": query}).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM result"
    return re.sub(
        r"read_time\((\w+)\)",
        lambda match: _PARSE_TIMESTAMP_SQL.format(text=match[1]),
        statement,
    )


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", query, flags=re.MULTILINE):
        for name in line.split(", "):
            sql = _find_sql_files()[name].read_text(encoding="utf-8")
            _collect_dependencies(sql, dependencies)
            dependencies[name] = sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
