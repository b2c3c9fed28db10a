"""Inventory scenario simulation: stock, sales, returns and profit for every product and policy.

Each month's stock depends on the previous month's, a recurrence that window functions cannot express. It is
computed with ``aggregate`` over per-row arrays bounded by the horizon, which are then exploded. Rows stay
partitioned by product throughout, so only the final aggregation needs a shuffle.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.dates import year_month
from tillfare.functions.numbers import divide_by_at_least_one
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators import scenarios
from tillfare.operators.constraints import (
    check_many_to_one,
    enforce_checks,
    require_columns,
)
from tillfare.operators.joins import cross_join_cases, join_many_to_one
from tillfare.plans.retail import demand
from tillfare.plans.retail.schema import LINE_COLUMNS, ORDER_COLUMNS, PRODUCT_KEY
from tillfare.sources.scratch import checkpoint, materialize
from tillfare.sources.store import Store

# Policy parameter names, and the standard policies with their values in the same order.
LEVERS = (
    "demand_change",
    "inventory_cover",
    "price_change",
    "return_rate",
    "replenishment_multiplier",
)
STANDARD_POLICIES = {
    "baseline": (0.0, 1.10, 0.0, 0.05, 1.00),
    "growth": (0.15, 1.15, -0.05, 0.06, 1.10),
    "margin_guard": (-0.04, 1.08, 0.03, 0.04, 0.98),
    "inventory_optimized": (0.05, 1.25, -0.02, 0.04, 1.12),
    "stress": (0.25, 0.90, -0.03, 0.08, 0.90),
}
FACTORS = ("demand_factor",)
# Handling cost per returned unit, as a fraction of its price.
RETURN_HANDLING_RATE = 0.08

STATE_KEYS = ("scenario", "run_id", *PRODUCT_KEY, "month")
STOCK_COLUMNS = (
    "demand_units",
    "gross_units_sold",
    "lost_units",
    "ending_inventory",
    "replenishment_order",
)
PROFIT_COLUMNS = (
    "returned_units",
    "net_units",
    "revenue",
    "cogs",
    "return_handling_cost",
    "profit",
)

# Absorbs floating-point error that would leave a value just below an integer or a target threshold.
_FLOAT_TOLERANCE = 1e-9


def standard_policies(spark: SparkSession) -> DataFrame:
    """Return the standard policies as a DataFrame."""
    return scenarios.build_policy_table(spark, LEVERS, STANDARD_POLICIES)


def _ending_inventory(available_units: str, demand_units: str) -> str:
    return f"greatest({available_units} - {demand_units}, 0D)"


def _reorder_quantity(ending_stock: str, target_stock: str) -> str:
    return f"greatest(({target_stock} - {ending_stock}) * replenishment_multiplier, 0D)"


def _simulate_periods(cases_df: DataFrame) -> DataFrame:
    """Simulate inventory from ``opening`` stock and the ``demands`` and ``targets`` arrays, one row per period."""
    remaining_stock = _ending_inventory(
        "element_at(stock, -1)", "demands[size(stock) - 1]"
    )
    next_stock = f"{remaining_stock} + {_reorder_quantity(remaining_stock, 'target')}"
    stock_levels = f"aggregate(targets, array(opening), (stock, target) -> array_append(stock, {next_stock}))"
    # Use posexplode_outer so Spark does not evaluate the arrays a second time for an inferred non-empty filter.
    explode_expr = "posexplode_outer(demands) AS (period, demand_units)"
    periods_df = cases_df.selectExpr("*", f"{stock_levels} AS stocks").selectExpr(
        "*", explode_expr
    )
    ending_stock = _ending_inventory("stocks[period]", "demand_units")
    stock_exprs = {
        "gross_units_sold": "least(stocks[period], demand_units)",
        "lost_units": "demand_units - least(stocks[period], demand_units)",
        "ending_inventory": ending_stock,
        "replenishment_order": _reorder_quantity(ending_stock, "targets[period]"),
    }
    return periods_df.selectExpr("*", *alias_expressions(stock_exprs))


def monthly_state(
    plans: DataFrame, policies: DataFrame, run_factors: DataFrame, months: int = 12
) -> DataFrame:
    """Return stock and profit for every policy, run, product and month, from ``demand.product_plans``.

    Month 1 is January. The model assumes a one-month lead time, no backorders, no restocking of returns
    and no price elasticity of demand.
    """
    scenarios.validate_horizon(months)
    steps_expr = f"sequence(0, {months - 1})"
    stock_targets_df = cross_join_cases(
        plans, scenarios.select_policies(policies, LEVERS)
    ).selectExpr(
        "*",
        "level * inventory_cover AS opening",
        f"transform({steps_expr}, step -> expected_units[(step + 1) % 12] * inventory_cover) AS targets",
    )
    demand_expr = "greatest(expected_units[step % 12] * (1 + demand_change) * demand_factors[step % 12], 0D)"
    cases_df = cross_join_cases(
        stock_targets_df, scenarios.collect_monthly_factors(run_factors, FACTORS)
    )
    periods_df = _simulate_periods(
        cases_df.selectExpr(
            "*", f"transform({steps_expr}, step -> {demand_expr}) AS demands"
        )
    )
    profit_exprs = {
        "month": "period + 1",
        "price": "asp * (1 + price_change)",
        "returned_units": f"floor(gross_units_sold + {_FLOAT_TOLERANCE}) * return_rate",
        "net_units": "gross_units_sold - returned_units",
        "revenue": "net_units * price",
        "cogs": "gross_units_sold * unit_cost",
        "return_handling_cost": f"{RETURN_HANDLING_RATE}D * returned_units * price",
        "profit": "revenue - cogs - return_handling_cost",
    }
    state_df = periods_df.selectExpr("*", *alias_expressions(profit_exprs))
    return state_df.selectExpr(
        *STATE_KEYS, *STOCK_COLUMNS, *PROFIT_COLUMNS, "mean_unit_cost"
    )


def first_run_state(
    plans: DataFrame, policies: DataFrame, run_factors: DataFrame, months: int = 12
) -> DataFrame:
    """Return the monthly state of each policy's first run, without computing the other runs."""
    return monthly_state(
        plans, policies, scenarios.get_first_run_factors(run_factors), months
    ).drop("mean_unit_cost")


def run_metrics(state: DataFrame) -> DataFrame:
    """Aggregate the monthly state into eight revenue, service-level and inventory metrics per policy and run."""
    # Every product has the same row count, so the mean of per-product mean costs equals the overall baseline mean.
    inventory_value = "avg(ending_inventory) * avg(mean_unit_cost)"
    metrics = {
        "revenue": "coalesce(sum(revenue), 0D)",
        "profit": "coalesce(sum(profit), 0D)",
        "units_sold": "sum(gross_units_sold)",
        "lost_units": "sum(lost_units)",
        "fill_rate_pct": divide_by_at_least_one(
            "100 * sum(gross_units_sold)", "sum(demand_units)"
        ),
        "return_rate_pct": divide_by_at_least_one(
            "100 * sum(returned_units)", "sum(gross_units_sold)"
        ),
        "avg_inventory": "avg(ending_inventory)",
        "inventory_turns": divide_by_at_least_one(
            "coalesce(sum(cogs), 0D)", inventory_value
        ),
    }
    return state.groupBy("scenario", "run_id").agg(*columns(metrics))


def policy_comparison(state: DataFrame) -> DataFrame:
    """Compare policies per product by expected and worst-case profit, lost units, and change from the baseline."""
    per_run_aggs = {"profit": "sum(profit)", "lost_units": "sum(lost_units)"}
    cross_run_aggs = {
        "expected_profit": "avg(profit)",
        "worst_run_profit": "min(profit)",
        "expected_lost_units": "avg(lost_units)",
    }
    run_totals_df = state.groupBy("scenario", *PRODUCT_KEY, "run_id").agg(
        *columns(per_run_aggs)
    )
    summary_df = run_totals_df.groupBy("scenario", *PRODUCT_KEY).agg(
        *columns(cross_run_aggs)
    )
    return summary_df.selectExpr(
        "scenario",
        *PRODUCT_KEY,
        "expected_profit",
        "worst_run_profit",
        f"{scenarios.change_from_baseline('expected_profit', PRODUCT_KEY)} AS profit_change",
        "expected_lost_units",
        f"{scenarios.change_from_baseline('expected_lost_units', PRODUCT_KEY)} AS lost_units_change",
    )


def history_stress(
    order_lines: DataFrame, policies: DataFrame, months: int = 12
) -> DataFrame:
    """Return run metrics for each policy, treating every historical year as a run with the year as ``run_id``."""
    sales_df = demand.monthly_sales(order_lines)
    plans = demand.product_plans(demand.monthly_baseline(sales_df))
    return run_metrics(
        monthly_state(
            plans, policies, materialize(demand.history_factors(sales_df)), months
        )
    )


def history_replay(histories: DataFrame, policies: DataFrame) -> DataFrame:
    """Backtest each policy against every product's actual monthly sales."""
    cases_df = cross_join_cases(
        histories, scenarios.select_policies(policies, LEVERS)
    ).selectExpr(
        "*",
        "inventory_cover * level AS opening",
        "transform(outlooks, outlook -> inventory_cover * outlook) AS targets",
    )
    year_month_expr = f"{year_month('periods[period]')} AS year_month"
    return _simulate_periods(cases_df).selectExpr(
        "scenario", *PRODUCT_KEY, year_month_expr, *STOCK_COLUMNS
    )


def _backtest_cover_expr(cover: str) -> str:
    """Build SQL for a sales history's ``fill_rate_pct`` and ``avg_inventory`` when replenishing up to ``cover``."""
    ending_stock = _ending_inventory("so_far.stock", "period.demands")
    initial_expr = f"named_struct('stock', {cover} * level, 'sold', 0D, 'held', 0D)"
    merge_expr = f"""named_struct(
        'stock', greatest({ending_stock}, {cover} * period.outlooks),
        'sold', so_far.sold + least(so_far.stock, period.demands),
        'held', so_far.held + {ending_stock})"""
    finish_expr = "named_struct('fill_rate_pct', 100 * total.sold / demanded, 'avg_inventory', total.held / size(history))"
    return f"aggregate(history, {initial_expr}, (so_far, period) -> {merge_expr}, total -> {finish_expr})"


def find_min_stock_cover(
    histories: DataFrame,
    fill_rate_pct: float = 95.0,
    min_cover: Decimal = Decimal("0.50"),
    max_cover: Decimal = Decimal("5.00"),
    step: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Find each product's smallest stock cover that meets the target fill rate, falling back to the largest candidate.

    Fill rate is non-decreasing in cover, so a binary search backtests only 7 of the 91 default candidates.
    """
    max_index = int((max_cover - min_cover) / step)
    fill_rate_threshold = f"{fill_rate_pct}D - {_FLOAT_TOLERANCE}"

    def build_cover_expr(index: str) -> str:
        return f"({100 * min_cover}D + {100 * step}D * ({index})) / 100"

    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_index, 1).bit_length()))
    )
    backtest_expr = _backtest_cover_expr(build_cover_expr("too_small + stride - 1"))
    merge_expr = f"IF(too_small + stride <= {max_index} AND {backtest_expr}.fill_rate_pct < {fill_rate_threshold}, too_small + stride, too_small)"
    best_cover_expr = build_cover_expr(
        f"aggregate(array({strides}), 0, (too_small, stride) -> {merge_expr})"
    )
    return (
        histories.selectExpr(
            "*",
            "arrays_zip(demands, outlooks) AS history",
            "aggregate(demands, 0D, (total, units) -> total + units) AS demanded",
        )
        .selectExpr("*", f"{best_cover_expr} AS cover")
        .selectExpr("*", f"{_backtest_cover_expr('cover')} AS outcome")
        .selectExpr(
            *PRODUCT_KEY,
            f"CAST(cover AS decimal({len(str(int(max_cover))) + 2},2)) AS inventory_cover",
            f"outcome.fill_rate_pct >= {fill_rate_threshold} AS reached",
            "outcome.*",
        )
    )


def run_scenario_job(
    orders: DataFrame,
    lines: DataFrame,
    policies: DataFrame,
    run_factors: DataFrame,
    store: Store,
    months: int = 12,
    scenario_names: Sequence[str] | None = None,
) -> DataFrame:
    """Simulate the selected policies from clean orders and lines, overwrite the results, and return the summary."""
    require_columns(orders, ORDER_COLUMNS, "The orders table")
    require_columns(lines, LINE_COLUMNS, "The lines table")
    scenarios.validate_run_factors(run_factors, FACTORS)
    scenarios.validate_horizon(months)
    policies = scenarios.select_policies(policies, LEVERS, scenario_names)
    enforce_checks(check_many_to_one(lines, orders, "order_id"))

    order_lines = join_many_to_one(
        lines, orders.select("order_id", "order_date"), ["order_id"]
    )
    plans = checkpoint(demand.product_plans(demand.monthly_baseline(order_lines)))
    source_counts_df = lines.selectExpr(
        "count(DISTINCT order_id) AS source_orders", "count(*) AS source_lines"
    )
    with store.update() as draft:
        scenarios.write_results(
            draft,
            run_metrics(monthly_state(plans, policies, run_factors, months)),
            first_run_state(plans, policies, run_factors, months),
            scenarios.build_run_manifest(
                source_counts_df, policies, run_factors, months
            ),
        )
    return store.read(scenarios.SCENARIO_SUMMARY)
