"""Helpers for quoting, aliasing and combining SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str) -> str:
    """Quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_literals(values: Iterable[str]) -> str:
    """Quote Python strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column or table name, which may contain spaces, dots or dashes."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names as a comma-separated SQL list."""
    return ", ".join(map(quoted, names))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to aliased select expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``groupBy`` and ``agg``."""
    return [expr(aliased_expr) for aliased_expr in alias_expressions(expressions)]


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Empty input evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )
