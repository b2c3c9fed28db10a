"""Reference SQL queries for validating job results against another engine.

The ``sql`` directories contain one query per file, written in the DuckDB dialect and not tuned for performance.
A query can reference another by file name, declaring its dependencies on the first line as ``-- uses: name, name``.
A ``table=name`` entry substitutes that query's result for the table in all subsequent entries.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _collect_dependencies(entry: str, ctes: dict[str, str]) -> None:
    name, _, source = entry.partition("=")
    sql = _find_sql_files()[source or name].read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        directive, _, sql = sql.partition("\n")
        for dependency in (
            directive.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            if dependency not in ctes:
                _collect_dependencies(dependency, ctes)
    ctes[name] = sql


def build_statement(name: str) -> str:
    """Build one statement over a data directory's tables from ``<name>.sql``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
