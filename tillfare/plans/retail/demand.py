"""Demand, price and cost baselines for each product and calendar month.

Lines are first aggregated by product and month. A sub-category then has at most twelve rows per category, so
at typical category cardinality one additional shuffle, by sub-category, is enough for all later steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.numbers import clip, median_where
from tillfare.functions.sql import columns, quote_literals, alias_expressions
from tillfare.operators.series import densify, ratio_to_group_mean, impute_group_median
from tillfare.operators.sizing import repartition_for_fanout
from tillfare.plans.retail.definitions import PROFIT, SALES, SUBTOTALS
from tillfare.plans.retail.schema import PRODUCT_KEY
from tillfare.sources.scratch import checkpoint, checkpoint_and_aggregate

# Minimum monthly demand, the seasonal index for months without sales, and the index bounds for other months.
MIN_DEMAND_LEVEL = 0.2
NO_SALES_SEASONAL_INDEX = 0.35
SEASONAL_INDEX_RANGE = (0.25, 3.0)

# Above this number of categories, a sub-category might not fit in one task.
FEW_CATEGORIES = 1_000

_PRODUCT_WINDOW = f"PARTITION BY {', '.join(PRODUCT_KEY)}"


def monthly_baseline(order_lines: DataFrame) -> DataFrame:
    """Aggregate lines with an ``order_date`` into twelve monthly rows per product, pooling all years.

    Price and cost for months without sales are imputed with the sub-category's median of positive values.
    """
    agg_exprs = {"quantity": "sum(quantity)", "sales": SALES, "profit": PROFIT}
    totals_df = order_lines.groupBy(
        *PRODUCT_KEY, expr("month(order_date) AS month_of_year")
    ).agg(*columns(agg_exprs))
    observed_df, category_count = checkpoint_and_aggregate(
        totals_df, "approx_count_distinct(category)"
    )
    small_groups = category_count <= FEW_CATEGORIES
    partitioned_df = (
        repartition_for_fanout(observed_df, "sub_category")
        if small_groups
        else repartition_for_fanout(observed_df, *PRODUCT_KEY)
    )
    monthly_df = densify(
        partitioned_df, PRODUCT_KEY, "month_of_year", 1, 12
    ).selectExpr(
        *PRODUCT_KEY,
        "month_of_year",
        *alias_expressions({name: f"coalesce({name}, 0)" for name in agg_exprs}),
        "CAST(sales AS double) / quantity AS asp",
        "CAST(sales - profit AS double) / quantity AS unit_cost",
        "quantity IS NULL AS imputed",
    )
    return impute_group_median(
        monthly_df, ["asp", "unit_cost"], ["sub_category"], small_groups
    )


def _with_expected_units(baseline: DataFrame) -> DataFrame:
    with_level_df = baseline.selectExpr(
        "*",
        f"greatest(avg(quantity) OVER ({_PRODUCT_WINDOW}), {MIN_DEMAND_LEVEL}D) AS level",
    )
    seasonal_index = f"IF(quantity = 0, {NO_SALES_SEASONAL_INDEX}D, {clip('quantity / level', *SEASONAL_INDEX_RANGE)})"
    return with_level_df.selectExpr(
        "*",
        f"{seasonal_index} AS season",
        f"level * {seasonal_index} AS expected_units",
    )


def demand_profile(baseline: DataFrame) -> DataFrame:
    """Return each product's seasonal index and expected units for every calendar month."""
    return _with_expected_units(baseline).select(
        *PRODUCT_KEY, "month_of_year", "season", "expected_units"
    )


def product_plans(baseline: DataFrame) -> DataFrame:
    """Return one row of planning inputs per product. The ``expected_units`` array starts with January."""
    agg_exprs = {
        "level": "max(level)",
        "asp": median_where("asp", "asp > 0"),
        "unit_cost": median_where("unit_cost", "unit_cost >= 0"),
        "mean_unit_cost": "avg(unit_cost)",
        "expected_units": "sort_array(collect_list(struct(month_of_year, expected_units))).expected_units",
    }
    return _with_expected_units(baseline).groupBy(*PRODUCT_KEY).agg(*columns(agg_exprs))


def product_parameters(baseline: DataFrame) -> DataFrame:
    """Return each product's monthly demand level, median price and median cost."""
    return product_plans(baseline).select(*PRODUCT_KEY, "level", "asp", "unit_cost")


def history_factors(order_lines: DataFrame) -> DataFrame:
    """Return demand factors with one run per historical year: monthly units divided by that calendar month's mean."""
    group_keys = {
        "run_id": "CAST(year(order_date) AS bigint)",
        "month_of_year": "month(order_date)",
    }
    monthly_df = order_lines.groupBy(*columns(group_keys)).agg(
        expr("sum(quantity) AS units")
    )
    return monthly_df.selectExpr(
        *group_keys,
        f"{ratio_to_group_mean('units', ['month_of_year'])} AS demand_factor",
    )


def monthly_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate lines by product and month and checkpoint the result, which can be used as ``order_lines`` here."""
    month_col = expr("trunc(order_date, 'month') AS order_date")
    return checkpoint(
        order_lines.groupBy(*PRODUCT_KEY, month_col).agg(*columns(SUBTOTALS))
    )


def sales_histories(order_lines: DataFrame) -> DataFrame:
    """Return one row per product with arrays of actual and expected units for every month with sales.

    ``periods`` holds the months in which any product sold, ``demands`` this product's units in each, and
    ``outlooks`` its expected units for the following month. The baseline pools all years, so ``outlooks``
    and ``level`` are divided by the number of years.
    """
    sales_df = monthly_sales(order_lines)
    months = sorted(
        month_start
        for (month_start,) in sales_df.select("order_date").distinct().collect()
    )
    year_count = max(len({month_start.year for month_start in months}), 1)
    periods_expr = f"CAST(array({quote_literals(map(str, months))}) AS array<date>)"

    units_sold_df = sales_df.groupBy(*PRODUCT_KEY).agg(
        expr("map_from_entries(collect_list(struct(order_date, quantity))) AS sold")
    )
    products_df = product_plans(monthly_baseline(sales_df)).join(
        units_sold_df, list(PRODUCT_KEY)
    )
    return repartition_for_fanout(products_df, *PRODUCT_KEY).selectExpr(
        *PRODUCT_KEY,
        f"level / {year_count} AS level",
        f"{periods_expr} AS periods",
        f"transform({periods_expr}, period -> CAST(coalesce(try_element_at(sold, period), 0) AS double)) AS demands",
        f"transform({periods_expr}, period -> expected_units[month(period) % 12] / {year_count}) AS outlooks",
    )
