"""Data quality checks for database-style constraints.

Each check returns ``(rule, offenders)`` rows, where ``offenders`` is the violation count. :func:`enforce_checks` runs
any number of checks as a single query.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation

from tillfare.errors import DataQualityError, MissingColumnsError
from tillfare.functions.sql import columns, literal
from tillfare.operators.dedupe import count_duplicates
from tillfare.sources.catalog import Table


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing its missing columns. Extra columns are allowed."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def count_violations(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute ``{rule: aggregate}`` counts in one pass, returning one ``(rule, offenders)`` row per rule."""
    map_entries = ", ".join(
        f"{literal(rule)}, coalesce({agg_expr}, 0L)"
        for rule, agg_expr in agg_exprs.items()
    )
    return df.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (rule, offenders)"
    )


def check_row_rules(
    df: DataFrame, violation_conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows that violate each rule, given ``{rule: condition}`` where the condition matches invalid rows."""
    return count_violations(
        df,
        {
            rule: f"count_if({condition})"
            for rule, condition in violation_conditions.items()
        },
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the keys that occur more than once."""
    return check_row_rules(
        count_duplicates(df, keys), {f"repeated {', '.join(keys)}": "copies > 1"}
    )


def check_unique_integers(df: DataFrame, column: str) -> DataFrame:
    """Count duplicates in an integer column. Each range of 64 values is shuffled as a single 64-bit bitmap."""
    agg_exprs = {
        "repeats": f"count({column}) - bit_count(bit_or(shiftleft(1L, int({column} & 63))))"
    }
    buckets_df = df.groupBy(*columns({"word": f"shiftright({column}, 6)"})).agg(
        *columns(agg_exprs)
    )
    return count_violations(buckets_df, {f"repeated {column}": "sum(repeats)"})


def _column_violation_conditions(table: Table) -> dict[str, str]:
    null_conditions = {
        f"null {field.name}": f"{field.name} IS NULL"
        for field in table.fields
        if not field.nullable
    }
    length_conditions = {
        f"overlong {name}": f"length({name}) > {max_length}"
        for name, max_length in table.max_lengths.items()
    }
    return null_conditions | length_conditions


def check_column_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of the table's not-null and maximum length constraints."""
    return check_row_rules(df, _column_violation_conditions(table))


def key_cardinality(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count ``parent_rows`` and ``child_rows`` for every key on either side, treating null as a key.

    Uses a single aggregation instead of a join, so duplicate parent keys and hot keys cannot cause fan-out or skew.
    """
    union_df = parent_df.selectExpr(key, "true AS is_parent").union(
        child_df.selectExpr(key, "false")
    )
    agg_exprs = {
        "parent_rows": "count_if(is_parent)",
        "child_rows": "count_if(NOT is_parent)",
    }
    return union_df.groupBy(key).agg(*columns(agg_exprs))


def check_many_to_one(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count duplicate parent keys and orphaned child rows."""
    agg_exprs = {
        f"repeated {key}": "count_if(parent_rows > 1)",
        f"unknown {key}": "sum(child_rows) FILTER (WHERE parent_rows = 0)",
    }
    return count_violations(key_cardinality(child_df, parent_df, key), agg_exprs)


def _raise_on_violations(check_results: Iterable[tuple[str, int]]) -> None:
    violations = {rule: count for rule, count in check_results if count}
    if violations:
        raise DataQualityError(violations)


def enforce_checks(*checks: DataFrame) -> None:
    """Run the checks and, if any fail, raise ``DataQualityError`` listing every violated rule."""
    _raise_on_violations(reduce(DataFrame.unionByName, checks).collect())


def write_with_validation[T](
    df: DataFrame, table: Table, write: Callable[[DataFrame], T]
) -> T:
    """Return ``write(df)``, or raise after the write if the table's not-null or length constraints are violated.

    Violations are counted with an ``Observation`` during the write, which avoids a second scan. ``write`` must consume
    all rows in a single action and must not publish its output.
    """
    metrics = columns(
        {
            rule: f"count_if({condition})"
            for rule, condition in _column_violation_conditions(table).items()
        }
    )
    if not metrics:
        return write(df)
    observation = Observation()
    result = write(df.observe(observation, *metrics))
    _raise_on_violations(observation.get.items())
    return result
