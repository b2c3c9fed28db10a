"""Approximate retail metrics, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.dates import year_month
from tillfare.functions.numbers import MONEY_TYPE
from tillfare.functions.sql import columns
from tillfare.operators.sketches import (
    QUANTILE_ACCURACY,
    limit_sketch_partitions,
    frequent_values,
    sketch_merge_key,
)
from tillfare.plans.retail.schema import Staging

MONTHLY_SKETCHES = "monthly_sketches"
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)

# An HLL sketch with 2**14 registers takes 16 KB and is typically within 1% of the exact count.
_SKETCH_BITS = 14


def monthly_sketches(order_totals: DataFrame) -> DataFrame:
    """Return each month's exact line count and HyperLogLog sketches of its customers and orders."""
    partial_aggs = {
        "line_count": "sum(line_count)",
        "customers": f"hll_sketch_agg(customer_name, {_SKETCH_BITS})",
        "orders": f"hll_sketch_agg(order_id, {_SKETCH_BITS})",
    }
    month_col = expr(f"{year_month('order_date')} AS year_month")
    merge_aggs = partial_aggs | {
        name: f"hll_union_agg({name})" for name in ("customers", "orders")
    }
    partial_df = order_totals.groupBy(month_col, sketch_merge_key()).agg(
        *columns(partial_aggs)
    )
    return partial_df.groupBy("year_month").agg(*columns(merge_aggs))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall, using only the monthly sketches."""
    agg_exprs = {
        "line_count": "sum(line_count)",
        "approx_customers": "hll_sketch_estimate(hll_union_agg(customers))",
        "approx_orders": "hll_sketch_estimate(hll_union_agg(orders))",
    }
    periods_df = sketches.selectExpr(
        "*", "explode(array(year_month, left(year_month, 4), 'all')) AS period"
    )
    return periods_df.groupBy("period").agg(*columns(agg_exprs))


def line_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate amount, profit and quantity quantiles per category from persisted lines, without interpolation."""
    probabilities = ", ".join(f"{percent / 100}D" for percent in QUANTILE_PERCENTS)
    quantile_entries = ", ".join(
        f"'{measure}', percentile_approx(CAST({measure} AS double), array({probabilities}), {QUANTILE_ACCURACY})"
        for measure in ("amount", "profit", "quantity")
    )
    agg_exprs = {"value_count": "count(*)", "found": f"map({quantile_entries})"}
    quantiles_df = (
        limit_sketch_partitions(lines).groupBy("category").agg(*columns(agg_exprs))
    )
    return (
        quantiles_df.selectExpr(
            "category", "value_count", "explode(found) AS (measure, quantiles)"
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{QUANTILE_PERCENTS}, quantiles)) AS (quantile_pct, value)",
        )
        .selectExpr(
            "category",
            "measure",
            "quantile_pct",
            "value_count",
            f"CAST(value AS {MONEY_TYPE}) AS approx_value",
        )
    )


def find_heavy_hitters(staging: Staging) -> DataFrame:
    """Return the raw keys and dimension values that occur in about 1% or more of their staging table's rows."""
    line_heavy_hitters_df = frequent_values(
        staging.lines, ["order_id", "sub_category", "payment_mode"]
    )
    return line_heavy_hitters_df.unionByName(
        frequent_values(staging.orders, ["customer_name", "state", "city"])
    )
