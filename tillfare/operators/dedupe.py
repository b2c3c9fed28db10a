"""Skew-resistant deduplication of rows and keys. No single task receives all copies of a heavily duplicated row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.sql import (
    all_of,
    columns,
    quote_identifiers,
    alias_expressions,
    quoted,
)
from tillfare.operators.joins import TASK_COLUMN, Placement, has_hot_key, hot_keys
from tillfare.operators.sizing import repartition_for_fanout

_DUPLICATES_PER_CHUNK = 100_000
_FIELD_SEPARATOR = "chr(31)"


def count_duplicates(
    df: DataFrame,
    column_names: Sequence[str] | None = None,
    placement: Placement | None = None,
) -> DataFrame:
    """Return each distinct combination of the columns (default: all) with its count in ``copies``. Nulls compare equal.

    For string columns with mostly distinct rows, pass a ``placement``; see :func:`aggregate_duplicates`.
    """
    column_names = column_names or df.columns
    if placement:
        unit_counts_df = df.selectExpr(*map(quoted, column_names), "1L AS copies")
        return aggregate_duplicates(
            unit_counts_df, column_names, {"copies": "sum(copies)"}, placement
        )
    return df.groupBy(*map(quoted, column_names)).agg(expr("count(*) AS copies"))


def aggregate_duplicates(
    df: DataFrame,
    column_names: Sequence[str],
    agg_exprs: Mapping[str, str],
    placement: Placement,
) -> DataFrame:
    """Group by the string columns and apply ``agg_exprs``, partitioned by the placement's ``TASK_COLUMN``.

    Each expression aggregates the column it is named after and must be associative, as it may be applied in stages.
    Only hot keys are pre-aggregated before the shuffle. Pre-aggregating all rows would make every map task hold its
    entire input in memory for little benefit.
    """
    df = df.select(*map(quoted, [*column_names, *agg_exprs]))
    if placement.hot and (
        hot_key_values := hot_keys(df, list(map(quoted, column_names)))
    ):
        is_hot_key = has_hot_key(quote_identifiers(column_names), hot_key_values)
        preaggregated_df = (
            df.filter(is_hot_key)
            .groupBy(*map(quoted, column_names))
            .agg(*columns(agg_exprs))
        )
        df = df.filter(f"NOT {is_hot_key}").unionByName(preaggregated_df)
    shuffled_df = placement.send(_pack_columns(placement.label(df), column_names))
    return _unpack_columns(
        shuffled_df.groupBy("_text", "_cells", TASK_COLUMN).agg(*columns(agg_exprs)),
        column_names,
    )


def _pack_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Concatenate string columns to reduce shuffle size. Rows that would not round-trip use an array instead."""
    concat_expr = f"concat_ws({_FIELD_SEPARATOR}, {quote_identifiers(column_names)})"
    array_expr = f"array({quote_identifiers(column_names)})"
    can_concat = all_of(
        f"NOT contains({column}, {_FIELD_SEPARATOR}) AND is_valid_utf8({column})"
        for column in map(quoted, column_names)
    )
    concatenated_df = df.selectExpr(
        "*", f"IF({can_concat}, {concat_expr}, NULL) AS _text"
    )
    return concatenated_df.selectExpr(
        "*", f"IF(_text IS NULL, {array_expr}, NULL) AS _cells"
    ).drop(*column_names)


def _unpack_columns(packed_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    # Wrap the split in a generator so it runs once per row, not again for every column that a downstream filter uses.
    row_expr = f"explode_outer(array(coalesce(_cells, split(_text, {_FIELD_SEPARATOR})))) AS _row"
    column_exprs = alias_expressions(
        {name: f"_row[{index}]" for index, name in enumerate(column_names)}
    )
    return packed_df.selectExpr("*", row_expr).selectExpr(
        *column_exprs, "* EXCEPT (_text, _cells, _row)"
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, reversing :func:`count_duplicates`. Large counts are spread across tasks."""
    chunk_start_expr = (
        f"explode(sequence(0L, copies - 1, {_DUPLICATES_PER_CHUNK}L)) AS _first"
    )
    quoted_columns = [quoted(name) for name in df.columns if name != "copies"]
    chunks_df = repartition_for_fanout(
        df.filter("copies > 0").selectExpr("*", chunk_start_expr),
        *quoted_columns,
        "_first",
    )
    chunk_size_expr = f"CAST(least(copies - _first, {_DUPLICATES_PER_CHUNK}) AS int)"
    return chunks_df.selectExpr(
        *quoted_columns, f"explode(array_repeat(true, {chunk_size_expr})) AS _copy"
    ).drop("_copy")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, a list of SQL sort expressions.

    Spark also applies the limit before the shuffle, so each task shuffles at most one row per key.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_and_drop_conflicts(
    df: DataFrame, keys: Sequence[str], among: str = "true"
) -> DataFrame:
    """Deduplicate the rows matching the predicate ``among`` by key, dropping keys whose rows have conflicting values.

    This takes a single shuffle. The predicate is used as a grouping key instead of a filter, because Spark would
    push a filter down into the upstream expressions and evaluate them twice.
    """
    value_columns = {name: quoted(name) for name in df.columns if name not in keys}
    equality_checks = [
        f"min({column}) <=> max({column}) AND count({column}) IN (0, count(*))"
        for column in value_columns.values()
    ]
    agg_exprs = {name: f"min({column})" for name, column in value_columns.items()} | {
        "_kept": all_of(["every(_met)", *equality_checks])
    }
    aggregated_df = (
        df.selectExpr("*", f"{among} AS _met")
        .groupBy(*keys, "_met")
        .agg(*columns(agg_exprs))
    )
    return aggregated_df.filter("_kept").selectExpr(*map(quoted, df.columns))
