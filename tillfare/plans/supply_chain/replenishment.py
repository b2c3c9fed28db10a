"""Simulate recent demand under inventory policies with different days of safety stock.

Each day, the order placed one lead time earlier arrives and its defective fraction is scrapped. Demand is then filled
from stock on hand, and unmet demand is lost. Finally, a new order raises the inventory position (stock plus open
orders) to cover demand over the lead time plus safety days. Products are independent, so each one is simulated within
a single row using an array ``aggregate``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfare.errors import UnknownScenarioError
from tillfare.functions.labels import first_matching_label
from tillfare.functions.sql import columns, literal, alias_expressions
from tillfare.operators.sizing import repartition_for_fanout
from tillfare.plans.supply_chain.facts import Wholesaler, shipment_facts
from tillfare.plans.supply_chain.reports import COUNT_MEASURES, MONEY_MEASURES
from tillfare.session import run_concurrently
from tillfare.sources.store import Store

PRODUCT_OUTCOMES = "product_outcomes"
DAILY_TOTALS = "daily_totals"
SCENARIO_COMPARISON = "scenario_comparison"
REJECTED_PRODUCTS = "left_out_products"

BASELINE = "baseline"
SAFETY_DAYS = {"lean": 3, BASELINE: 7, "recommended": 14, "resilience": 28}

_REJECT_REASON = first_matching_label(
    {
        "bad_stock": "(stock_units >= 0) IS NOT TRUE",
        "bad_lead_time": "(lead_time_days >= 1) IS NOT TRUE",
    }
)
_DAILY_STATE_FIELDS = (
    "demand",
    "sold",
    "scrapped",
    "stocked",
    "outstanding",
    "ordered",
)


def _build_daily_state_struct(*values: str) -> str:
    return f"struct({', '.join(alias_expressions({name: f'double({value})' for name, value in zip(_DAILY_STATE_FIELDS, values)}))})"


def _build_simulation_sql(days: int) -> str:
    """Build SQL for a product's end-of-day states. The ``past`` accumulator is seeded with the initial state."""
    previous_state = "element_at(past, -1)"
    received = "coalesce(get(past, size(past) - lead_time_days).ordered, 0)"
    on_hand = f"({previous_state}.stocked + {received} * (1 - defect_share))"
    closing_stock = f"greatest({on_hand} - demand, 0)"
    on_order = f"({previous_state}.outstanding - {received})"
    order_quantity = f"greatest((lead_time_days + safety_days) * demand_units / {days} - {closing_stock} - {on_order}, 0)"
    current_state = _build_daily_state_struct(
        "demand",
        f"least({on_hand}, demand)",
        f"{received} * defect_share",
        closing_stock,
        f"{on_order} + {order_quantity}",
        order_quantity,
    )
    daily_demand = f"transform(sequence(1, {days}), day -> coalesce(try_element_at(demand_by_day, day), 0))"
    initial_state = (
        f"array({_build_daily_state_struct('0', '0', '0', 'stock_units', '0', '0')})"
    )
    return f"slice(aggregate({daily_demand}, {initial_state}, (past, demand) -> past || array({current_state})), 2, {days})"


def _aggregate_product_demand(recent_facts: DataFrame) -> DataFrame:
    daily_measures = {
        name: (COUNT_MEASURES | MONEY_MEASURES)[name]
        for name in ("units", "inspected_units", "defective_units", "revenue", "profit")
    }
    product_measures = {
        "demand_by_day": "map_from_entries(collect_list(struct(day, units)))",
        "demand_units": "sum(units)",
        "defect_share": "coalesce(try_divide(sum(defective_units), sum(inspected_units)), 0)",
        "full_revenue": "double(sum(revenue))",
        "full_profit": "double(sum(profit))",
    }
    return (
        recent_facts.groupBy("product_id", "day")
        .agg(*columns(daily_measures))
        .groupBy("product_id")
        .agg(*columns(product_measures))
    )


def _compute_product_outcomes(simulated: DataFrame) -> DataFrame:
    totals = {
        name: f"aggregate(days, 0D, (total, day) -> total + day.{name})"
        for name in ("sold", "scrapped", "stocked")
    }
    return simulated.selectExpr("*", *alias_expressions(totals)).selectExpr(
        "scenario",
        "product_id",
        "demand_units",
        "sold AS sold_units",
        "demand_units - sold AS lost_units",
        "scrapped AS scrapped_units",
        "stocked / size(days) AS avg_inventory",
        "100 * sold / demand_units AS service_level_pct",
        "full_revenue * sold / demand_units AS revenue",
        "full_profit * sold / demand_units - scrapped * unit_cost_cents / 100 AS profit",
    )


def _compute_daily_totals(simulated: DataFrame, start_date: str) -> DataFrame:
    unit_exprs = {
        "demand": "day.demand",
        "sold": "day.sold",
        "lost": "day.demand - day.sold",
    }
    unit_exprs |= {
        name: f"day.{name}" for name in ("scrapped", "stocked", "outstanding")
    }
    daily_states = simulated.selectExpr("scenario", "posexplode(days) AS (number, day)")
    by_date = daily_states.groupBy(
        "scenario", F.expr(f"date_add({start_date}, number) AS date")
    )
    return by_date.agg(
        *columns({f"{name}_units": f"sum({expr})" for name, expr in unit_exprs.items()})
    )


def _compare_scenarios(outcomes: DataFrame) -> DataFrame:
    metrics = {"service_level_pct": "100 * sum(sold_units) / sum(demand_units)"}
    metrics |= {
        name: f"sum({name})" for name in ("lost_units", "avg_inventory", "profit")
    }
    baseline_deltas = {
        f"{name}_vs_baseline": f"{name} - max(IF(scenario = '{BASELINE}', {name}, NULL)) OVER ()"
        for name in metrics
    }
    return (
        outcomes.groupBy("scenario")
        .agg(*columns(metrics))
        .selectExpr("*", *alias_expressions(baseline_deltas))
    )


def run_scenario_job(
    source: Wholesaler,
    store: Store,
    days: int = 90,
    safety_days: Mapping[str, float] = SAFETY_DAYS,
) -> DataFrame:
    """Simulate the last ``days`` days per scenario, replace the four output tables and return per-product outcomes."""
    if BASELINE not in safety_days:
        raise UnknownScenarioError(
            f"The scenarios are compared with {BASELINE}, which is not among them"
        )
    if days < 1:
        raise ValueError("The replay needs at least one day")
    facts = shipment_facts(source)
    (latest_epoch_day,) = facts.selectExpr(
        "coalesce(unix_date(max(order_date)), 0)"
    ).first()
    start_date = f"date_from_unix_date({latest_epoch_day - days + 1})"
    recent_facts = facts.filter(f"order_date >= {start_date}").selectExpr(
        "*", f"datediff(order_date, {start_date}) + 1 AS day"
    )
    products = source.products.selectExpr(
        "product_id",
        "stock_units",
        "lead_time_days",
        "unit_cost_cents",
        f"{_REJECT_REASON} AS reason",
    )
    product_demand = repartition_for_fanout(
        _aggregate_product_demand(recent_facts).join(
            products.filter("reason IS NULL"), "product_id"
        ),
        "product_id",
    )
    scenario_entries = ", ".join(
        f"{literal(name)}, {float(num_days)}D" for name, num_days in safety_days.items()
    )
    product_scenarios = product_demand.selectExpr(
        "*", f"explode(map({scenario_entries})) AS (scenario, safety_days)"
    )

    with store.update() as draft:
        simulated = draft.work.materialize(
            product_scenarios.selectExpr(
                "* EXCEPT (demand_by_day)", f"{_build_simulation_sql(days)} AS days"
            )
        )
        outcomes, _, _ = run_concurrently(
            store.spark,
            lambda: draft.replace(
                PRODUCT_OUTCOMES, _compute_product_outcomes(simulated)
            ),
            lambda: draft.replace(
                DAILY_TOTALS, _compute_daily_totals(simulated, start_date), "csv"
            ),
            lambda: draft.replace(
                REJECTED_PRODUCTS, products.filter("reason IS NOT NULL")
            ),
        )
        draft.replace(SCENARIO_COMPARISON, _compare_scenarios(outcomes), "csv")
    return outcomes
