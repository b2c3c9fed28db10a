"""Dashboard views. Each can be published to the catalog or applied directly to DataFrames."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.dates import day_name, month_name, pad_name, year_month
from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, ratio
from tillfare.functions.sql import columns, quote_identifiers, alias_expressions
from tillfare.operators.dedupe import count_duplicates
from tillfare.operators.joins import HOT_KEY_ROWS, Placement
from tillfare.operators.ranking import PERCENTILE, Ranking, ranked_sql
from tillfare.plans.retail import definitions
from tillfare.plans.retail.definitions import (
    MARGIN,
    MONTH_LABELS,
    ORDER_VALUE,
    PROFIT,
    SALES,
    SUBTOTALS,
    TOTALS,
)
from tillfare.plans.retail.schema import PRODUCT_KEY
from tillfare.sources.catalog import View


def _format_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(alias_expressions(expressions))


# Line-level decimal division retains enough scale for the cast to round exactly.
_LINE_FEATURES = {
    "profit_margin_pct": f"CAST(try_divide(100 * profit, amount) AS {MONEY_TOTAL_TYPE})",
    "profit_flag": first_matching_label(
        {"Profitable": "profit > 0", "Loss": "profit < 0"}, "Break Even"
    ),
    "revenue_per_unit": f"CAST(try_divide(amount, quantity) AS {MONEY_TYPE})",
    "order_day": "day(order_date)",
    "order_month": "month(order_date)",
    "order_month_name": pad_name(month_name("order_date")),
    "order_month_name_trim": month_name("order_date"),
    "order_year": "year(order_date)",
    "order_quarter": "quarter(order_date)",
    "quarter_label": "concat('Q', quarter(order_date))",
    "day_name": pad_name(day_name("order_date")),
    "day_name_trim": day_name("order_date"),
    "day_of_week": "dayofweek(order_date) - 1",
    "week_of_year": "weekofyear(order_date)",
    "category_bucket": definitions.CATEGORY_BUCKET,
    "state_region": definitions.STATE_REGION,
    "payment_type_group": definitions.PAYMENT_GROUP,
    "order_value_segment": definitions.VALUE_SEGMENT,
    "year_month": year_month("order_date"),
}

# A catalog view cannot pick its plan based on the data, so it detects skewed orders inline from a 1% sample of lines.
_IS_SKEWED_ORDER = f"""array_contains((SELECT collect_list(order_id) FROM (
    SELECT order_id, count(*) AS sampled FROM {{lines}} WHERE detail_id % 100 = 0
    GROUP BY order_id HAVING sampled >= {HOT_KEY_ROWS // 100} ORDER BY sampled DESC, order_id LIMIT 100
)), order_id)"""
_NUM_SALT_BUCKETS = 4_096

ORDER_LINES = View(
    "vw_order_lines",
    "Every line with its order; the lines of huge orders are joined in slices",
    f"""
    SELECT * EXCEPT (slice)
    FROM (SELECT * EXCEPT (etl_loaded_at), int(IF({_IS_SKEWED_ORDER}, detail_id % {_NUM_SALT_BUCKETS}, 0)) AS slice FROM {{lines}})
    JOIN (SELECT * EXCEPT (etl_loaded_at), explode_outer(sequence(0, IF({_IS_SKEWED_ORDER}, {_NUM_SALT_BUCKETS - 1}, 0))) AS slice
          FROM {{orders}})
    USING (order_id, slice)
    """,
)

ORDER_ENRICHED = View(
    "vw_order_enriched",
    "Every line with its order, margin, calendar parts, region, payment group and value segment",
    f"""
    SELECT order_id, order_date, customer_name, state, city,
           detail_id, category, sub_category, payment_mode, amount, profit, quantity,
           {_format_select_list(_LINE_FEATURES)}
    FROM {{order_lines}}
    """,
)

# Aggregating before the join reduces each order to one row, so count(*) can replace a distinct count of orders.
ORDER_TOTALS = View(
    "vw_order_totals",
    "Every order that has lines, with their number and their summed amount, profit and quantity",
    """
    SELECT order_id, order_date, customer_name, state, city, line_count, amount, profit, quantity
    FROM (SELECT order_id, count(*) AS line_count,
                 sum(amount) AS amount, sum(profit) AS profit, sum(quantity) AS quantity
          FROM {lines}
          GROUP BY order_id)
    JOIN {orders} USING (order_id)
    """,
)

MONTHLY_KPI = View(
    "vw_monthly_kpi",
    "Sales, profit, units, orders, customers, margin and order value per month",
    f"""
    SELECT {_format_select_list(MONTH_LABELS)}, {_format_select_list(TOTALS)},
           count(*) AS order_count,
           count(DISTINCT customer_name) AS unique_customers,
           {MARGIN} AS profit_margin_pct,
           {ORDER_VALUE} AS avg_order_value
    FROM (SELECT *, trunc(order_date, 'month') AS month FROM {{order_totals}})
    GROUP BY month
    ORDER BY year_month
    """,
)

CUSTOMER_TOTALS = View(
    "vw_customer_totals",
    "Every customer with orders, spend, profit and the dates of the first and last order",
    f"""
    SELECT customer_name, count(*) AS order_count, {SALES} AS total_spend, {PROFIT} AS total_profit,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM {{order_totals}}
    GROUP BY customer_name
    """,
)

_SPEND_PERCENTILE = {
    "spend_percentile": Ranking("total_spend", PERCENTILE, descending=False)
}

CUSTOMER_SEGMENTS = View(
    "vw_customer_segments",
    "Every customer with spend, lifespan, value tier and spend percentile",
    f"""
    SELECT customer_name, order_count, total_spend, total_profit, first_order_date, last_order_date,
           datediff(last_order_date, first_order_date) AS customer_lifespan_days,
           {ratio("total_spend", "order_count")} AS avg_order_value,
           {definitions.CUSTOMER_TIER} AS customer_tier,
           spend_percentile
    FROM ({ranked_sql("{customer_totals}", _SPEND_PERCENTILE)})
    ORDER BY total_spend DESC
    """,
)


def _build_product_totals_view(order_count_expr: str) -> View:
    return View(
        "vw_product_totals",
        "Every product with sales, profit, units, orders, margin and average price",
        f"""
        SELECT category, sub_category, {_format_select_list(TOTALS)},
               {order_count_expr} AS order_count,
               {MARGIN} AS profit_margin_pct,
               {ratio(SALES, "sum(quantity)")} AS avg_selling_price
        FROM {{lines}}
        GROUP BY category, sub_category
        """,
    )


PRODUCT_TOTALS = _build_product_totals_view("count(DISTINCT order_id)")

_SALES_RANKS = {
    "rank_in_category": Ranking("total_sales", within=("category",)),
    "overall_rank": Ranking("total_sales"),
}

PRODUCT_PERFORMANCE = View(
    "vw_product_performance",
    "Every product with its totals and its rank by sales, within its category and overall",
    f"SELECT * FROM ({ranked_sql('{product_totals}', _SALES_RANKS)}) ORDER BY total_sales DESC",
)

DASHBOARD_VIEWS = (ORDER_ENRICHED, MONTHLY_KPI, CUSTOMER_SEGMENTS, PRODUCT_PERFORMANCE)
# Maps each SQL placeholder that is not a table to the view it references.
_BASE_VIEWS = {
    "order_lines": ORDER_LINES,
    "order_totals": ORDER_TOTALS,
    "customer_totals": CUSTOMER_TOTALS,
    "product_totals": PRODUCT_TOTALS,
}


def compute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order that has lines. Lines without a matching order are dropped."""
    return ORDER_TOTALS.over(orders=orders, lines=lines)


def compute_product_totals(materialized_lines: DataFrame) -> DataFrame:
    """Return the rows of ``PRODUCT_TOTALS``, shuffling only order-product keys rather than line-level measures."""
    dedupe_key = ("order_id", *PRODUCT_KEY)
    order_products = count_duplicates(
        materialized_lines,
        dedupe_key,
        Placement.plan(materialized_lines, "order_id", quote_identifiers(dedupe_key)),
    )
    subtotals = materialized_lines.groupBy(*PRODUCT_KEY).agg(*columns(SUBTOTALS))
    combined = subtotals.unionByName(
        order_products.select(*dedupe_key), allowMissingColumns=True
    )
    return _build_product_totals_view("count(order_id)").over(lines=combined)


def publish_views(
    spark: SparkSession,
    schema: str,
    orders_table: str,
    lines_table: str,
    views: Sequence[View] = DASHBOARD_VIEWS,
) -> list[str]:
    """Publish ``views`` and their dependencies to a catalog schema over the two tables; return the view names."""

    @cache
    def publish_view(view: View) -> str:
        dependencies = {
            placeholder: publish_view(base_view)
            for placeholder, base_view in _BASE_VIEWS.items()
            if f"{{{placeholder}}}" in view.select
        }
        return view.publish(
            spark, schema, orders=orders_table, lines=lines_table, **dependencies
        )

    return list(map(publish_view, views))
