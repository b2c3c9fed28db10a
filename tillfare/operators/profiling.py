"""Data profiling: shape, nulls, duplicates, value counts, type inference and exact summary statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import NumericType

from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import parse_measure, weighted_mean
from tillfare.functions.sql import (
    any_of,
    columns,
    literal,
    quote_literals,
    alias_expressions,
    quoted,
)
from tillfare.operators.dedupe import count_duplicates
from tillfare.operators.quantiles import (
    bucket_by_range,
    quantile_expr,
    with_cumulative_positions,
)

# Strings that exports use to represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def _unpivot_expr(col_exprs: Mapping[str, str], value_col: str) -> str:
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in col_exprs.items())
    return f"stack({len(col_exprs)}, {pairs}) AS (column_name, {value_col})"


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    counts = [
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and row, null and blank (empty or spaces only) counts in one scan."""
    entries = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        is_blank = f"trim({quoted(name)}) = ''" if data_type == "string" else "false"
        entries.append(
            f"struct({position} AS position, {literal(name)} AS column_name, {literal(data_type)} AS data_type,"
            f" count(*) AS total_rows, count_if({quoted(name)} IS NULL) AS null_count,"
            f" count_if({is_blank}) AS blank_count)"
        )
    return df.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for each value of the string columns, including null."""
    unpivoted_df = df.selectExpr(
        _unpivot_expr({name: quoted(name) for name in cols}, "value")
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.expr("count(*) AS row_count")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys by descending ``occurrences``, with their number of distinct rows as ``versions``."""
    aggs = {"occurrences": "sum(copies)", "versions": "count(*)"}
    key_counts = count_duplicates(df).groupBy(*keys).agg(*columns(aggs))
    return key_counts.filter("occurrences > 1").orderBy(desc("occurrences"))


def _count_column_values(df: DataFrame, col_exprs: Mapping[str, str]) -> DataFrame:
    """Count each column's values: ``copies`` in total, of which ``repeats`` come from duplicate rows."""
    unpivoted_df = count_duplicates(df).selectExpr(
        _unpivot_expr(col_exprs, "cell"), "copies"
    )
    aggs = {"copies": "sum(copies)", "repeats": "sum(copies - 1)"}
    return unpivoted_df.groupBy("column_name", "cell").agg(*columns(aggs))


def _summarize_columns(
    counts: DataFrame, cols: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Aggregate value counts, which need a numeric ``value``, to one row per column, even for empty input."""
    counts = bucket_by_range(counts, ["column_name"])
    column_names_df = counts.sparkSession.sql(
        f"SELECT explode(array({quote_literals(cols)})) AS column_name"
    )
    base_aggs = {
        "total_rows": "coalesce(sum(copies), 0)",
        "duplicate_rows": "coalesce(sum(repeats), 0)",
        "null_count": "coalesce(sum(copies) FILTER (WHERE cell IS NULL), 0)",
        "mean": weighted_mean("value", "IF(value IS NULL, 0, copies)"),
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    padded_df = counts.unionByName(column_names_df, allowMissingColumns=True)
    column_stats = padded_df.groupBy("column_name").agg(
        *columns({**base_aggs, **extra_aggs})
    )

    positions = with_cumulative_positions(counts, ["column_name"])
    dispersion_aggs = {
        "std": "sqrt(try_divide(sum(copies * pow(value - mean, 2)), sum(copies) - 1))"
    }
    dispersion_aggs |= {
        name: quantile_expr(probability) for name, probability in QUARTILES.items()
    }
    # Both broadcast tables have only one row per column.
    with_mean = positions.join(
        broadcast(column_stats.select("column_name", "mean")), "column_name"
    )
    dispersion_stats = with_mean.groupBy("column_name").agg(*columns(dispersion_aggs))
    return column_stats.join(broadcast(dispersion_stats), "column_name", "left")


def profile_typed(df: DataFrame) -> DataFrame:
    """Return each column's row, duplicate row, null and non-null counts, plus exact statistics if it is numeric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    col_exprs = {name: f"IF({quoted(name)} IS NULL, NULL, 0D)" for name in df.columns}
    col_exprs |= {name: f"CAST({quoted(name)} AS double)" for name in numeric_cols}
    is_numeric = any_of(f"column_name = {literal(name)}" for name in numeric_cols)
    counts = _count_column_values(df, col_exprs).selectExpr(
        "*", f"IF({is_numeric}, cell, NULL) AS value"
    )
    return _summarize_columns(counts, df.columns, {}).selectExpr(
        "column_name",
        "total_rows",
        "duplicate_rows",
        "null_count",
        "total_rows - null_count AS value_count",
        *STATISTICS,
    )


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    markers = quote_literals(MISSING_MARKERS)
    col_exprs = {name: quoted(name) for name in df.columns}
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    col_exprs |= {
        name: f"IF({col_exprs[name]} IN ({markers}), NULL, {col_exprs[name]})"
        for name in string_cols
    }
    return df.selectExpr(*alias_expressions(col_exprs))


def _inferred_type(raw_value: str, parsed_value: str, is_missing: str) -> str:
    """Return a SQL aggregate that infers a column's narrowest type. Integers with missing values become doubles."""
    rules = {
        "string": f"any({raw_value} IS NOT NULL AND {parsed_value} IS NULL)",
        "double": f"any({is_missing} OR {raw_value} RLIKE '[.eE]')",
    }
    return first_matching_label(rules, "integer")


def profile_text(df: DataFrame) -> DataFrame:
    """Profile an all-string DataFrame: each column's inferred type, missing count and, if numeric, statistics.

    Values are counted before they are parsed, so each distinct string is parsed only once.
    """
    counts = _count_column_values(
        _nullify_missing_markers(df), {name: quoted(name) for name in df.columns}
    )
    parsed_df = counts.selectExpr("*", f"{parse_measure('cell')} AS value")
    type_expr = _inferred_type("cell", "value", "(cell IS NULL AND copies > 0)")
    return _summarize_columns(
        parsed_df, df.columns, {"inferred_type": type_expr}
    ).selectExpr(
        "column_name",
        "inferred_type",
        "total_rows",
        "duplicate_rows",
        "null_count AS missing_cells",
        *alias_expressions(
            {name: f"IF(inferred_type = 'string', NULL, {name})" for name in STATISTICS}
        ),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types that :func:`profile_text` reports, replacing missing markers with null."""
    cleaned_df = _nullify_missing_markers(df)
    cols = {name: quoted(name) for name, dtype in df.dtypes if dtype == "string"}
    inferred = cleaned_df.selectExpr(
        *[_inferred_type(c, parse_measure(c), f"{c} IS NULL") for c in cols.values()]
    ).first()
    dtypes = ["bigint" if dtype == "integer" else dtype for dtype in inferred]
    return cleaned_df.withColumns(
        {name: col(cols[name]).try_cast(dtype) for name, dtype in zip(cols, dtypes)}
    )
