"""Time series operators. Inputs have at most one row per key and calendar period, so keys cannot be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.numbers import median_where, percent
from tillfare.functions.sql import quote_identifiers, alias_expressions
from tillfare.operators.dedupe import count_duplicates
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.quantiles import (
    bucket_by_range,
    quantile_expr,
    with_cumulative_positions,
)
from tillfare.sources.scratch import checkpoint


def latest_n_per_key(
    df: DataFrame, keys: Sequence[str], period_col: str, n: int
) -> DataFrame:
    """Return the latest ``n`` rows per key with their recency rank as ``age``, where 1 is the latest."""
    age_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {period_col} DESC) AS age"
    return df.selectExpr("*", age_expr).filter(f"age <= {n}")


def with_growth(
    totals: DataFrame, period_col: str, value_col: str, previous: str, growth: str
) -> DataFrame:
    """Add the lagged decimal value as ``previous`` and the percent change as ``growth``. Expects one row per period."""
    lagged_df = totals.selectExpr(
        "*", f"lag({value_col}) OVER (ORDER BY {period_col}) AS {previous}"
    )
    return lagged_df.selectExpr(
        "*", f"{percent(f'{value_col} - {previous}', previous)} AS {growth}"
    )


def densify(
    df: DataFrame, keys: Sequence[str], period_col: str, start: int, end: int
) -> DataFrame:
    """Return one row per key and period from ``start`` to ``end`` inclusive, filling gaps with nulls.

    Uses an aggregation instead of a join, so input already partitioned by any of the keys is not shuffled.
    """
    value_cols = quote_identifiers(
        name for name in df.columns if name not in (*keys, period_col)
    )
    period_map = expr(
        f"map_from_entries(collect_list(struct({period_col}, struct({value_cols})))) AS _by_period"
    )
    spine_df = (
        df.groupBy(*keys)
        .agg(period_map)
        .selectExpr("*", f"explode(sequence({start}, {end})) AS {period_col}")
    )
    return spine_df.selectExpr(
        "*", f"try_element_at(_by_period, {period_col}) AS _found"
    ).select(*keys, period_col, "_found.*")


def _with_large_group_median(
    df: DataFrame, col_name: str, keys: Sequence[str]
) -> DataFrame:
    positive_df = df.selectExpr(*keys, f"{col_name} AS value").filter("value > 0")
    positions = with_cumulative_positions(
        bucket_by_range(count_duplicates(positive_df), keys), keys
    )
    return join_many_to_one(
        df,
        positions.groupBy(*keys).agg(
            expr(f"{quantile_expr(0.5)} AS _median_{col_name}")
        ),
        keys,
        "left",
    )


def impute_group_median(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Fill nulls in ``cols`` with the median of the group's positive values, or 0 if there are none.

    Set ``small_groups`` only if every group fits in a single task. It saves several shuffles.
    """
    if small_groups:
        window = f"OVER (PARTITION BY {quote_identifiers(keys)})"
        median_exprs = {
            f"_median_{name}": f"{median_where(name, f'{name} > 0')} {window}"
            for name in cols
        }
        with_medians = df.selectExpr("*", *alias_expressions(median_exprs))
    else:
        with_medians = checkpoint(df)
        for name in cols:
            with_medians = _with_large_group_median(with_medians, name, keys)
    imputed_cols = {
        name: expr(f"coalesce({name}, _median_{name}, 0D)") for name in cols
    }
    return with_medians.withColumns(imputed_cols).select(df.columns)


def ratio_to_group_mean(value: str, keys: Sequence[str]) -> str:
    """Return a window expression for ``value`` divided by its group mean, or 1 if the mean is 0."""
    return f"coalesce(try_divide({value}, avg({value}) OVER (PARTITION BY {quote_identifiers(keys)})), 1D)"
