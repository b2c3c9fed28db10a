"""Mobility job and report entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write to a new store in the cluster's shared directory and publish under ``PREVIEW_SCHEMA``, so running
one never affects a production warehouse. To set the output location, call the underlying job function directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.sql import quote_identifiers, alias_expressions
from tillfare.operators import scenarios
from tillfare.operators.incremental import BACKFILL_RUNS
from tillfare.operators.profiling import column_overview
from tillfare.plans.mobility import capacity, cleaning, forecast, reports, warehouse
from tillfare.plans.mobility.learned_forecast import train_and_evaluate
from tillfare.plans.mobility.schema import MONTHLY_MOBILITY, read_reports
from tillfare.sources.catalog import PREVIEW_SCHEMA, View, read_published
from tillfare.sources.store import Store
from tillfare.sources.tables import read_table


def _load_panel(
    spark: SparkSession, data_dir: str, for_planning: bool = False
) -> DataFrame:
    return cleaning.clean_monthly(read_reports(spark, data_dir, for_planning))


def _load_planning_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.scenario_input(
        cleaning.parse_reports(read_reports(spark, data_dir))
    )


def _load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mobility_policies")


# Data quality and loading


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged reports before cleaning."""
    return warehouse.raw_profile(read_reports(spark, data_dir))


def inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reports with an inferred schema and return each row's values as one array per data type."""
    typed_df = warehouse.load_with_inferred_schema(
        read_reports(spark, data_dir), Store.scratch(spark, "inferred"), PREVIEW_SCHEMA
    )
    array_exprs = {
        f"{label}_cells": f"CAST(array({quote_identifiers(name for name, dtype in typed_df.dtypes if dtype == element_type)}) AS array<{element_type}>)"
        for label, element_type in (
            ("string", "string"),
            ("integer", "bigint"),
            ("double", "double"),
        )
    }
    return typed_df.selectExpr("loaded_date", *alias_expressions(array_exprs))


def clean_monthly(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean the staged reports into the monthly panel, write it as CSV, and return it."""
    with Store.scratch(spark, "clean-monthly").update() as draft:
        return warehouse.write_cleaned_csv(draft, read_reports(spark, data_dir), strict)


def clean_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly panel as CSV, read it back, and return its profile."""
    with Store.scratch(spark, "clean-validation").update() as draft:
        warehouse.write_cleaned_csv(draft, read_reports(spark, data_dir))
        return warehouse.validate_cleaned_csv(draft)


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, null and blank counts for each column of the monthly panel."""
    return column_overview(_load_panel(spark, data_dir))


def key_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (month, licence class) keys that are duplicated or incompletely reported."""
    return cleaning.find_key_violations(_load_panel(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mobility warehouse and return the post-load checks for its table."""
    staged_df = read_reports(spark, data_dir)
    return warehouse.rebuild_warehouse(
        staged_df, Store.scratch(spark, "mobility-warehouse"), PREVIEW_SCHEMA
    )


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches so that revisions replace earlier reports, and return the current reports."""
    store = Store.scratch(spark, "revisions")
    warehouse.upsert_revisions(read_reports(spark, data_dir), store, BACKFILL_RUNS)
    return store.read(warehouse.CURRENT_REPORTS)


# Reports and dashboard views


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs aggregated across all months and licence classes."""
    return reports.overall_kpis(_load_panel(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, total trips, and average trips, drivers and vehicles per report."""
    return reports.coverage_summary(_load_panel(spark, data_dir))


def records_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per licence class."""
    return reports.records_by_class(_load_panel(spark, data_dir))


def trips_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts, trips and drivers by licence class."""
    return reports.trips_by_class(_load_panel(spark, data_dir))


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily trips by month."""
    return reports.monthly_trips(_load_panel(spark, data_dir))


def drivers_vs_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total drivers and vehicles by month."""
    return reports.drivers_vs_vehicles(_load_panel(spark, data_dir))


def _publish_view(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    """Load the warehouse table and publish a view over it. The view also reflects later loads of that table."""
    store = Store.scratch(spark, "mobility-table")
    with store.update() as draft:
        draft.replace(
            MONTHLY_MOBILITY.name,
            MONTHLY_MOBILITY.conform(_load_panel(spark, data_dir)),
        )
    table = MONTHLY_MOBILITY.publish(store.snapshot(), PREVIEW_SCHEMA)
    return read_published(spark, view.publish(spark, PREVIEW_SCHEMA, panel=table))


def productivity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the productivity view, which adds trips per vehicle and per driver to each report."""
    return _publish_view(spark, data_dir, reports.PRODUCTIVITY)


def monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly dashboard view."""
    return _publish_view(spark, data_dir, reports.MONTHLY_DASHBOARD)


# Forecasts


def scenario_input(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the panel for planning, quarantine invalid rows, and return the valid ones."""
    with Store.scratch(spark, "scenario-input").update() as draft:
        return capacity.write_scenario_input(
            draft, _load_panel(spark, data_dir, for_planning=True), strict
        )


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recent monthly growth trend for each licence class."""
    return forecast.trend_fit(_load_planning_reports(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index for each licence class."""
    return forecast.seasonal_index(_load_planning_reports(spark, data_dir))


def latest_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios from the latest report for each licence class."""
    return forecast.latest_ratios(_load_planning_reports(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of demand for each licence class."""
    return forecast.demand_forecast(_load_planning_reports(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last year of data for each licence class."""
    return forecast.backtest(_load_planning_reports(spark, data_dir))


def history_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive scenario factors from each licence class's historical data."""
    return forecast.history_factors(_load_planning_reports(spark, data_dir))


def learned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single model across all licence classes and return its predictions for the last year."""
    return train_and_evaluate(
        _load_planning_reports(spark, data_dir), Store.scratch(spark, "trip-model")
    )


# Capacity planning


def capacity_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate service, fares and emissions for every policy, run, licence class and month."""
    outlook_df = capacity.planning_outlook(_load_planning_reports(spark, data_dir))
    return capacity.simulate_scenarios(
        outlook_df,
        _load_policies(spark, data_dir),
        read_table(spark, data_dir, "run_factors"),
    )


def first_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly results of the first simulation run for each policy."""
    outlook_df = capacity.planning_outlook(_load_planning_reports(spark, data_dir))
    first_run_factors_df = scenarios.get_first_run_factors(
        read_table(spark, data_dir, "run_factors")
    )
    return capacity.simulate_scenarios(
        outlook_df, _load_policies(spark, data_dir), first_run_factors_df
    )


def capacity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the simulation results into nine metrics per policy and run."""
    return capacity.run_metrics(capacity_what_if(spark, data_dir))


def shortfall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk of unmet demand for each licence class and policy."""
    return capacity.shortfall_risk(capacity_what_if(spark, data_dir))


def history_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test each policy against the conditions of every historical year."""
    return capacity.history_stress(
        _load_planning_reports(spark, data_dir), _load_policies(spark, data_dir)
    )


def lever_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-at-a-time sensitivity analysis on each policy's levers."""
    return capacity.lever_sensitivity(
        capacity.planning_outlook(_load_planning_reports(spark, data_dir)),
        _load_policies(spark, data_dir),
    )


def scenario_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capacity scenario job from staging to output files and return the scenario summary."""
    panel_df = _load_panel(spark, data_dir, for_planning=True)
    run_factors_df = read_table(spark, data_dir, "run_factors")
    store = Store.scratch(spark, "mobility-scenarios")
    return capacity.run_scenario_job(
        panel_df, _load_policies(spark, data_dir), run_factors_df, store
    )
