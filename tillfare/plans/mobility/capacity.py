"""Capacity scenario analysis: how much forecast demand each license class could serve under each policy.

Each row is computed from its class's forecast using only row-level arithmetic. Rows fan out within their class's
partition, so per-class metrics need no further shuffle, and overall metrics shuffle only partial aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillfare.functions.numbers import clip, divide_by_at_least_one
from tillfare.functions.sql import columns, quote_literals, alias_expressions
from tillfare.operators import scenarios
from tillfare.operators.constraints import require_columns
from tillfare.operators.joins import cross_join_cases
from tillfare.operators.sizing import repartition_for_fanout
from tillfare.plans.mobility import cleaning, forecast
from tillfare.plans.mobility.schema import PLANNING_COLUMNS
from tillfare.session import run_concurrently
from tillfare.sources.scratch import checkpoint
from tillfare.sources.store import Draft, Store

SCENARIO_INPUT = "scenario_input"
EXCLUDED_REPORTS = "set_aside"

# Policy levers, all expressed as relative changes. STANDARD_POLICIES lists its values in the same order.
LEVERS = (
    "demand_change",
    "active_vehicle_change",
    "driver_supply_change",
    "trip_time_change",
    "productivity_change",
    "shared_trip_change",
    "emission_factor_change",
)
STANDARD_POLICIES = {
    "baseline": (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    "balanced": (0.03, 0.04, 0.03, -0.05, 0.06, 0.10, -0.08),
    "transit_priority": (0.04, 0.05, 0.03, -0.08, 0.08, 0.08, -0.10),
    "sustainability": (0.02, -0.03, 0.01, -0.03, 0.04, 0.25, -0.22),
    "disruption": (-0.05, -0.15, -0.12, 0.12, -0.05, 0.0, 0.10),
}
FACTORS = tuple(forecast.FACTOR_SOURCES)
# Bounds on the driver supply multiplier for capacity, and the fraction of emissions saved if every trip were shared.
STAFFING_RANGE = (0.45, 1.1)
SHARED_TRIP_SAVING_RATE = 0.25

# Order matters: each expression may reference earlier aliases.
_INTERMEDIATE_EXPRS = {
    "demand": "greatest(base_trips_per_day * (1 + demand_change) * demand_factor, 0D)",
    "vehicles": "greatest(last_vehicles * (1 + active_vehicle_change) * vehicle_factor, 1D)",
    "drivers": "greatest(last_drivers * (1 + driver_supply_change) * driver_factor, 1D)",
    "minutes": "greatest(last_minutes * (1 + trip_time_change) * minutes_factor, 1D)",
    "staffing": clip(
        divide_by_at_least_one("drivers", "last_drivers"), *STAFFING_RANGE
    ),
    "capacity": "vehicles * trips_per_active_vehicle * (last_minutes / minutes) * (1 + productivity_change) * staffing",
    "served": "least(demand, greatest(capacity, 0D))",
    "shared": "least(served, served * shared_fraction * (1 + shared_trip_change))",
}
_OUTCOME_EXPRS = {
    "demand_trips_per_day": "demand",
    "served_trips_per_day": "served",
    "unmet_trips_per_day": "demand - served",
    "service_rate_pct": divide_by_at_least_one("100 * served", "demand"),
    "active_vehicles_per_day": "vehicles",
    "drivers": "drivers",
    "avg_minutes_per_trip": "minutes",
    "capacity_pressure": divide_by_at_least_one("demand", "capacity"),
    "shared_trips_per_day": "shared",
    "farebox_per_day_covered": "served * fare_per_trip",
    "emissions_index": (
        "vehicles * last_hours * (1 + emission_factor_change)"
        f" * (1 - {divide_by_at_least_one(f'{SHARED_TRIP_SAVING_RATE}D * shared', 'served')})"
    ),
}


def standard_policies(spark: SparkSession) -> DataFrame:
    """Return the standard policies as a DataFrame."""
    return scenarios.build_policy_table(spark, LEVERS, STANDARD_POLICIES)


def planning_outlook(reports: DataFrame, months: int = 12) -> DataFrame:
    """Return ``forecast.outlook`` repartitioned by class across all task slots, ahead of the scenario fan-out."""
    return forecast.outlook(repartition_for_fanout(reports, "license_class"), months)


def _compute_outcomes(cases: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the outcome columns for outlook rows that include all lever and factor columns."""
    return cases.selectExpr("*", *alias_expressions(_INTERMEDIATE_EXPRS)).selectExpr(
        *passthrough_cols, *alias_expressions(_OUTCOME_EXPRS)
    )


def simulate_scenarios(
    outlook: DataFrame, policies: DataFrame, run_factors: DataFrame
) -> DataFrame:
    """Simulate trips, capacity pressure, shared trips, fares and emissions per policy, run, class and month."""
    runs = cross_join_cases(
        outlook, scenarios.collect_monthly_factors(run_factors, FACTORS)
    )
    factor_exprs = {
        factor: f"element_at({factor}s, month(month_year))" for factor in FACTORS
    }
    cases = cross_join_cases(
        runs.selectExpr("*", *alias_expressions(factor_exprs)),
        scenarios.select_policies(policies, LEVERS),
    )
    return _compute_outcomes(cases, "scenario", "run_id", "month_year", "license_class")


def run_metrics(state: DataFrame, months: int = 12, run: str = "run_id") -> DataFrame:
    """Aggregate simulation results over a ``months``-month horizon into nine metrics per policy and run."""
    monthly_aggs = {
        "demand": "sum(demand_trips_per_day)",
        "served": "sum(served_trips_per_day)",
        "unmet": "sum(unmet_trips_per_day)",
        "pressure": "sum(capacity_pressure * demand_trips_per_day)",
        "vehicles": "sum(active_vehicles_per_day)",
        "shared": "sum(shared_trips_per_day)",
        "fares": "sum(farebox_per_day_covered)",
        "emissions": "sum(emissions_index)",
        "minutes": "sum(avg_minutes_per_trip * served_trips_per_day)",
    }
    run_aggs = {
        "served_trips_per_day_mean": f"sum(served) / {months}",
        "unmet_trips_per_day_mean": f"sum(unmet) / {months}",
        "service_rate_pct": "try_divide(100 * sum(served), sum(demand))",
        "capacity_pressure_mean": "try_divide(sum(pressure), sum(demand))",
        "active_vehicles_per_day_mean": f"sum(vehicles) / {months}",
        "shared_trips_per_day_mean": f"sum(shared) / {months}",
        "farebox_per_day_covered_mean": "avg(fares)",
        "emissions_index_mean": f"sum(emissions) / {months}",
        "avg_minutes_per_trip_weighted": "try_divide(sum(minutes), sum(served))",
    }
    monthly = state.groupBy("scenario", run, "month_year").agg(*columns(monthly_aggs))
    return monthly.groupBy("scenario", run).agg(*columns(run_aggs))


def shortfall_risk(state: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the probability and size of unmet demand per policy and class, and its change from the baseline."""
    runs = state.groupBy("scenario", "license_class", "run_id").agg(
        expr("avg(unmet_trips_per_day) AS shortfall")
    )
    risk_aggs = {
        "unmet_mean": "avg(shortfall)",
        "unmet_p95": "percentile(shortfall, 0.95)",
        "short_run_share": f"count_if(shortfall > {tolerance}D) / count(*)",
    }
    change_expr = scenarios.change_from_baseline("unmet_mean", ["license_class"])
    return (
        runs.groupBy("scenario", "license_class")
        .agg(*columns(risk_aggs))
        .selectExpr("*", f"{change_expr} AS unmet_change")
    )


def history_stress(
    reports: DataFrame, policies: DataFrame, months: int = 12
) -> DataFrame:
    """Stress-test each policy with one run per historical year, using each class's own historical factors."""
    reports = checkpoint(reports)
    years = sorted(
        year for (year,) in reports.selectExpr("year(month_year)").distinct().collect()
    )
    factors_by_year = f"map_from_entries(collect_list(struct(run_year, struct({', '.join(FACTORS)})))) AS by_year"
    history = (
        forecast.history_factors(reports)
        .groupBy("license_class", "month_of_year")
        .agg(expr(factors_by_year))
    )
    outlook = forecast.outlook(reports, months).selectExpr(
        "*", "month(month_year) AS month_of_year"
    )
    joined = repartition_for_fanout(
        outlook.join(history, ["license_class", "month_of_year"], "left"),
        "license_class",
    )

    runs = joined.selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(str, years))}) AS array<int>)) AS run_year",
    )
    factor_exprs = {
        factor: f"coalesce(try_element_at(by_year, run_year).{factor}, 1D)"
        for factor in FACTORS
    }
    cases = cross_join_cases(
        runs.selectExpr("*", *alias_expressions(factor_exprs)),
        scenarios.select_policies(policies, LEVERS),
    )
    return run_metrics(
        _compute_outcomes(cases, "scenario", "run_year", "month_year"),
        months,
        "run_year",
    ).select(
        "scenario",
        "run_year",
        "served_trips_per_day_mean",
        "unmet_trips_per_day_mean",
        "service_rate_pct",
        "capacity_pressure_mean",
        "emissions_index_mean",
    )


def lever_sensitivity(
    outlook: DataFrame, policies: DataFrame, months: int = 12
) -> DataFrame:
    """Run a one-at-a-time sensitivity analysis of each policy lever's effect on service and emissions."""
    outcome_cols = {
        "served_change": "served_trips_per_day",
        "unmet_change": "unmet_trips_per_day",
        "emissions_change": "emissions_index",
    }
    levers = scenarios.select_policies(policies, LEVERS).selectExpr(
        "*", f"explode(array({quote_literals(LEVERS)})) AS lever"
    )
    single_lever_exprs = {name: f"IF(lever = '{name}', {name}, 0D)" for name in LEVERS}
    single_lever_policies = levers.selectExpr(
        "scenario", "lever", *alias_expressions(single_lever_exprs)
    )

    neutral_inputs = outlook.selectExpr(
        "*",
        *alias_expressions(dict.fromkeys(FACTORS, "1D") | dict.fromkeys(LEVERS, "0D")),
    )
    neutral_cols = {f"neutral_{outcome}": outcome for outcome in outcome_cols.values()}
    input_cols = [*outlook.columns, *FACTORS]
    neutral = _compute_outcomes(neutral_inputs, *input_cols).selectExpr(
        *input_cols, *alias_expressions(neutral_cols)
    )
    state = _compute_outcomes(
        cross_join_cases(neutral, single_lever_policies),
        "scenario",
        "lever",
        *neutral_cols,
    )
    # Subtract per row so that small effects are not lost to floating-point error in two large sums.
    change_aggs = {
        name: f"coalesce(sum({outcome} - neutral_{outcome}), 0D) / {months}"
        for name, outcome in outcome_cols.items()
    }
    with_all_levers = state.unionByName(
        single_lever_policies.select("scenario", "lever"), allowMissingColumns=True
    )
    return with_all_levers.groupBy("scenario", "lever").agg(*columns(change_aggs))


def write_scenario_input(
    draft: Draft, panel: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the valid reports and the excluded reports (with reasons) to the draft, and return the valid ones.

    With ``strict``, a null critical field or duplicate key raises an error instead of excluding the rows.
    """
    panel = draft.work.materialize(
        require_columns(panel, PLANNING_COLUMNS, "The monthly panel")
    )
    if strict:
        cleaning.validate_panel(panel)
    reports, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(SCENARIO_INPUT, cleaning.scenario_input(panel)),
        lambda: draft.replace(EXCLUDED_REPORTS, cleaning.get_excluded_reports(panel)),
    )
    return reports


def run_scenario_job(
    panel: DataFrame,
    policies: DataFrame,
    run_factors: DataFrame,
    store: Store,
    months: int = 12,
    scenario_names: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Simulate the selected policies on the cleaned panel, overwrite the stored results, and return the summary."""
    scenarios.validate_run_factors(run_factors, FACTORS)
    scenarios.validate_horizon(months)
    policies = scenarios.select_policies(policies, LEVERS, scenario_names)
    with store.update() as draft:
        reports = write_scenario_input(draft, panel, strict)
        outlook = checkpoint(planning_outlook(reports, months))
        source_stats = reports.selectExpr(
            "count(*) AS source_rows",
            "min(month_year) AS source_min_month",
            "max(month_year) AS source_max_month",
        )
        scenarios.write_results(
            draft,
            run_metrics(simulate_scenarios(outlook, policies, run_factors), months),
            simulate_scenarios(
                outlook, policies, scenarios.get_first_run_factors(run_factors)
            ),
            scenarios.build_run_manifest(source_stats, policies, run_factors, months),
        )
    return store.read(scenarios.SCENARIO_SUMMARY)
