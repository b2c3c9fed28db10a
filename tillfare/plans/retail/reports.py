"""Sales reports. ``lines`` are clean lines; ``order_totals`` has one row per order, like the view of the same name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillfare.functions.labels import label_by_group
from tillfare.functions.numbers import MONEY_TOTAL_TYPE
from tillfare.functions.sql import columns, literal, alias_expressions
from tillfare.operators.ranking import (
    DENSE_RANK,
    Ranking,
    top_k,
    with_ranks,
    with_share_of_total,
)
from tillfare.operators.series import with_growth
from tillfare.plans.retail.definitions import (
    HIGH_SALES_THRESHOLD,
    MARGIN,
    MONTH_LABELS,
    ORDER_VALUE,
    OTHER,
    PROFIT,
    SALES,
    SALES_REGIONS,
    SUBTOTALS,
    TOTALS,
    profitability_quadrant,
)
from tillfare.plans.retail.schema import PRODUCT_KEY

_ORDER_COUNT_MEASURE = {"order_count": "count(*)"}
_MARGIN_MEASURE = {"profit_margin_pct": MARGIN}


def headline_kpis(order_totals: DataFrame) -> DataFrame:
    """Return sales, profit, units, orders, average order value and margin in one row."""
    ratios = {"avg_order_value": ORDER_VALUE, "overall_profit_margin_pct": MARGIN}
    return order_totals.selectExpr(
        *alias_expressions({**TOTALS, "total_orders": "count(*)", **ratios})
    )


def sales_by_state(order_totals: DataFrame) -> DataFrame:
    """Report each state's totals, order count and margin, sorted by sales descending."""
    return (
        order_totals.groupBy("state")
        .agg(*columns(TOTALS | _ORDER_COUNT_MEASURE | _MARGIN_MEASURE))
        .orderBy(desc("total_sales"))
    )


def sales_by_region(order_totals: DataFrame) -> DataFrame:
    """Report each state's sales, profit and order count, sorted by region and then by sales descending."""
    state_totals = order_totals.groupBy("state").agg(
        *columns({"total_sales": SALES, "total_profit": PROFIT} | _ORDER_COUNT_MEASURE)
    )
    labelled_df = state_totals.selectExpr(
        f"{label_by_group('state', SALES_REGIONS, OTHER)} AS region", "*"
    )
    return labelled_df.orderBy("region", desc("total_sales"))


def top_cities(order_totals: DataFrame, k: int = 10) -> DataFrame:
    """Report the top ``k`` cities by sales. Cities with the same name in different states are kept separate."""
    city_totals = order_totals.groupBy("city", "state").agg(
        *columns(TOTALS | _ORDER_COUNT_MEASURE)
    )
    return top_k(city_totals, k, "total_sales", ["city", "state"])


def top_customers(order_totals: DataFrame, k: int = 10) -> DataFrame:
    """Report the top ``k`` customers by sales. Only these rows are ranked, as the rest cannot affect their ranks."""
    measures = {
        "total_orders": "count(*)",
        **TOTALS,
        **_MARGIN_MEASURE,
        "avg_order_value": ORDER_VALUE,
    }
    top_df = top_k(
        order_totals.groupBy("customer_name").agg(*columns(measures)),
        k,
        "total_sales",
        ["customer_name"],
    )
    ranked_df = top_df.selectExpr(
        "*", "CAST(rank() OVER (ORDER BY total_sales DESC) AS bigint) AS sales_rank"
    )
    return ranked_df.orderBy(desc("total_sales"), "customer_name")


def monthly_trend(order_totals: DataFrame) -> DataFrame:
    """Report each month's totals and its sales growth over the previous month that had sales."""
    monthly_totals = order_totals.groupBy(
        F.expr("trunc(order_date, 'month') AS month")
    ).agg(*columns(TOTALS))
    labelled_df = monthly_totals.selectExpr(*alias_expressions(MONTH_LABELS), *TOTALS)
    growth_df = with_growth(
        labelled_df,
        "year_month",
        "total_sales",
        previous="prev_month_sales",
        growth="mom_growth_pct",
    )
    return growth_df.orderBy("year_month")


def quarterly_sales(order_totals: DataFrame) -> DataFrame:
    """Report each calendar quarter's totals and order count."""
    group_keys = {
        "order_year": "year(order_date)",
        "order_quarter": "quarter(order_date)",
    }
    quarterly_totals = order_totals.groupBy(*columns(group_keys)).agg(
        *columns(TOTALS | _ORDER_COUNT_MEASURE)
    )
    labelled_df = quarterly_totals.selectExpr(
        *group_keys,
        "concat('Q', order_quarter) AS quarter_label",
        *TOTALS,
        *_ORDER_COUNT_MEASURE,
    )
    return labelled_df.orderBy(*group_keys)


def yearly_summary(order_totals: DataFrame) -> DataFrame:
    """Report each year's totals, order count and distinct customer count."""
    measures = (
        TOTALS
        | _ORDER_COUNT_MEASURE
        | {"unique_customers": "count(DISTINCT customer_name)"}
    )
    yearly_totals = order_totals.groupBy(F.expr("year(order_date) AS order_year")).agg(
        *columns(measures)
    )
    return yearly_totals.orderBy("order_year")


def _aggregate_by_category(lines: DataFrame) -> DataFrame:
    cost_expr = f"CAST({SALES} - {PROFIT} AS {MONEY_TOTAL_TYPE})"
    measures = {
        **TOTALS,
        "total_cost": cost_expr,
        "transaction_count": "count(*)",
        **_MARGIN_MEASURE,
    }
    return lines.groupBy("category").agg(*columns(measures))


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Report each category's totals, implied cost, margin and share of sales, sorted by sales descending."""
    return with_share_of_total(
        _aggregate_by_category(lines), "total_sales", "sales_share_pct"
    ).orderBy(desc("total_sales"))


def profit_by_category(lines: DataFrame) -> DataFrame:
    """Report each category's sales, profit, implied cost and margin, sorted by profit descending."""
    return (
        _aggregate_by_category(lines)
        .drop("total_quantity")
        .orderBy(desc("total_profit"))
    )


def sales_by_payment(lines: DataFrame) -> DataFrame:
    """Report each payment mode's line count, sales, share of sales and margin, sorted by sales descending."""
    volume_measures = {"transaction_count": "count(*)", "total_sales": SALES}
    payment_totals = lines.groupBy("payment_mode").agg(
        *columns(volume_measures | _MARGIN_MEASURE)
    )
    share_df = with_share_of_total(payment_totals, "total_sales", "sales_share_pct")
    return share_df.select(
        "payment_mode", *volume_measures, "sales_share_pct", *_MARGIN_MEASURE
    ).orderBy(desc("total_sales"))


def _aggregate_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEY).agg(*columns(TOTALS | _MARGIN_MEASURE))


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Report each product's totals and margin, with its dense rank by sales."""
    ranked_df = with_ranks(
        _aggregate_by_product(lines), revenue_rank=Ranking("total_sales", DENSE_RANK)
    )
    return ranked_df.orderBy(desc("total_sales"))


def profitability_matrix(
    lines: DataFrame, high_sales_threshold: int = HIGH_SALES_THRESHOLD
) -> DataFrame:
    """Classify each product into a quadrant by sales and profit, sorted by profit descending."""
    quadrant_expr = f"{profitability_quadrant(high_sales_threshold)} AS bcg_quadrant"
    classified_df = _aggregate_by_product(lines).selectExpr(
        "sub_category", "category", *TOTALS, *_MARGIN_MEASURE, quadrant_expr
    )
    return classified_df.orderBy(desc("total_profit"))


def _unpivot_kpis(df: DataFrame, kpi_exprs: Mapping[str, str]) -> DataFrame:
    map_entries = ", ".join(
        f"{literal(kpi)}, CAST({expr} AS string)" for kpi, expr in kpi_exprs.items()
    )
    return df.selectExpr(f"map({map_entries}) AS figures").selectExpr(
        "explode(figures) AS (kpi, value)"
    )


def kpi_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the eight post-load summary KPIs as ``kpi`` and ``value`` string columns."""
    # Separate column-pruned scans are cheaper than three distinct counts in one aggregation, which expands every row.
    product_totals = lines.groupBy(*PRODUCT_KEY).agg(*columns(SUBTOTALS))
    product_kpis = {
        "Total Sales": SALES,
        "Total Profit": PROFIT,
        "Total Quantity": "sum(quantity)",
        "Categories": "count(DISTINCT category)",
        "Sub-Categories": "count(DISTINCT sub_category)",
    }
    order_kpis = {
        "Unique Customers": "count(DISTINCT customer_name)",
        "States Covered": "count(DISTINCT state)",
    }
    return (
        _unpivot_kpis(product_totals, product_kpis)
        .union(_unpivot_kpis(lines, {"Total Orders": "count(DISTINCT order_id)"}))
        .union(_unpivot_kpis(orders, order_kpis))
    )
