"""KPIs and product segments from the shipment facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit, trunc

from tillfare.functions.dates import month_index, year_month
from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import MONEY_TOTAL_TYPE, weighted_mean
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.quantiles import quantile_expr
from tillfare.operators.ranking import positions_sql
from tillfare.sources.scratch import checkpoint

# Additive measures over the fact table, and the rates derived from them.
COUNT_MEASURES = {
    "shipments": "count(*)",
    "open_shipments": "count_if(delivery_status = 'open')",
    "inspected_shipments": "count(defective_units)",
    "timed_shipments": "count(delivery_days)",
    "on_time_shipments": "count_if(delivery_status = 'on_time')",
    "units": "sum(quantity)",
    "inspected_units": "sum(IF(defective_units IS NULL, 0, quantity))",
    "defective_units": "sum(defective_units)",
}
MONEY_MEASURES = {
    name: f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE})"
    for name in ("revenue", "supply_cost", "freight_cost", "profit")
}
RATE_MEASURES = {
    "margin_pct": "try_divide(100 * double(profit), double(revenue))",
    "defect_pct": "try_divide(100D * defective_units, inspected_units)",
    "on_time_pct": "try_divide(100D * on_time_shipments, timed_shipments)",
}

# Upper bounds per class. ABC: revenue share of higher-revenue products. XYZ: coefficient of variation of demand.
ABC_THRESHOLDS = {"A": "0.8", "B": "0.95"}
XYZ_THRESHOLDS = {"X": "0.5", "Y": "1"}

_MEMBER_KEY = ["dimension", "member"]
_UNPIVOT_DIMENSIONS = f"""stack(4, 'overall', 'ALL', 'month', {year_month("month")}, 'product_type', product_type,
    'ship_mode', ship_mode) AS (dimension, member)"""


def _aggregate_by_dimension(
    facts: DataFrame, detail_column: str, measures: dict[str, str]
) -> DataFrame:
    """Aggregate facts by dimension member and ``detail_column``, pre-aggregating before the unpivot fans rows out."""
    grouped = facts.groupBy(
        trunc("order_date", "month").alias("month"),
        "product_type",
        "ship_mode",
        detail_column,
    )
    sums = {name: f"sum({name})" for name in measures}
    return (
        grouped.agg(*columns(measures))
        .selectExpr("*", _UNPIVOT_DIMENSIONS)
        .groupBy(*_MEMBER_KEY, detail_column)
        .agg(*columns(sums))
    )


def compute_kpis(facts: DataFrame) -> DataFrame:
    """Compute volume, financial, quality and delivery KPIs overall and by month, product type and ship mode.

    ``facts`` should be materialized. Distinct counts and the 95th percentile of delivery time are exact.
    """
    # Each member has one row per distinct delivery_days value, so the window partitions are small.
    histogram = _aggregate_by_dimension(
        facts, "delivery_days", COUNT_MEASURES | MONEY_MEASURES
    ).withColumnRenamed("delivery_days", "value")
    position_exprs = {
        "rows_before": "sum(timed_shipments) OVER (PARTITION BY dimension, member ORDER BY value) - timed_shipments",
        "rows_total": "sum(timed_shipments) OVER (PARTITION BY dimension, member)",
    }
    delivery_measures = {
        "avg_delivery_days": weighted_mean("value", "timed_shipments"),
        "p95_delivery_days": quantile_expr(0.95),
    }
    measures = (
        {name: f"sum({name})" for name in COUNT_MEASURES}
        | MONEY_MEASURES
        | delivery_measures
    )
    kpis = (
        histogram.selectExpr("*", *alias_expressions(position_exprs))
        .groupBy(_MEMBER_KEY)
        .agg(*columns(measures))
    )
    for name, key in (("products", "product_id"), ("suppliers", "supplier_id")):
        distinct_counts = (
            _aggregate_by_dimension(facts, key, {"shipments": "count(*)"})
            .groupBy(_MEMBER_KEY)
            .agg(count("*").alias(name))
        )
        kpis = kpis.join(distinct_counts, _MEMBER_KEY)
    volume_columns = [
        "shipments",
        "open_shipments",
        "inspected_shipments",
        "timed_shipments",
        "products",
        "suppliers",
        "units",
    ]
    return kpis.selectExpr(
        *_MEMBER_KEY,
        *volume_columns,
        *MONEY_MEASURES,
        *alias_expressions(RATE_MEASURES),
        *delivery_measures,
    ).orderBy(_MEMBER_KEY)


def _compute_product_demand(facts: DataFrame, products: DataFrame) -> DataFrame:
    money_measures = {name: MONEY_MEASURES[name] for name in ("revenue", "profit")}
    month = expr(f"{month_index('order_date')} AS month")
    monthly_sales = facts.groupBy("product_id", month).agg(
        *columns({"units": "sum(quantity)", **money_measures})
    )
    variance_inputs = {
        "squares": "sum(CAST(units AS decimal(18)) * units)",
        "first_month": "min(month)",
        "last_month": "max(month)",
    }
    product_sales = monthly_sales.groupBy("product_id").agg(
        *columns({"units": "sum(units)", **money_measures, **variance_inputs})
    )
    all_products = checkpoint(
        products.select("product_id")
        .join(product_sales, "product_id", "left")
        .fillna(0, ["units", *money_measures])
    )
    latest_month = all_products.selectExpr("max(last_month)").scalar()
    return all_products.withColumn(
        "months", coalesce(latest_month - all_products.first_month + 1, lit(0))
    )


def product_segments(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each product by revenue contribution (A, B, C) and monthly demand variability (X, Y, Z).

    Demand is measured from a product's first month to the latest month in the data. Classes use exact arithmetic.
    """
    demand = _compute_product_demand(facts, products)
    # Using revenue as the ``copies`` weight makes ``rows_before`` the total revenue of all higher-revenue products.
    revenues = demand.groupBy("revenue").agg(
        expr(f"{MONEY_MEASURES['revenue']} AS copies")
    )
    cumulative_revenue = facts.sparkSession.sql(
        positions_sql("{revenues}", "revenue", descending=True), revenues=revenues
    )
    value_class = first_matching_label(
        {
            name: f"rows_before < {share} * rows_total"
            for name, share in ABC_THRESHOLDS.items()
        },
        "C",
    )
    classified = join_many_to_one(
        demand,
        cumulative_revenue.selectExpr("revenue", f"{value_class} AS value_class"),
        ["revenue"],
    )

    total_squared = "(CAST(units AS decimal(15)) * CAST(units AS decimal(15)))"
    scaled_variance = f"(months * squares - {total_squared})"
    xyz_conditions = {
        name: f"{scaled_variance} <= {max_cv} * {max_cv} * {total_squared}"
        for name, max_cv in XYZ_THRESHOLDS.items()
    }
    return classified.selectExpr(
        "product_id",
        "units",
        "revenue",
        "profit",
        "value_class",
        "months",
        f"IF(months > 1, sqrt(double({scaled_variance})) / units, NULL) AS demand_cv",
        f"IF(months > 1, {first_matching_label(xyz_conditions, 'Z')}, NULL) AS demand_class",
    )
