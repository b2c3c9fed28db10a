"""Test forecasts and what-if scenarios: hand-computed cases, invariants and scenario job outputs."""

import csv
import json
import math
from pathlib import Path

import pytest

from tests.awkward import line, order, write_data_dir
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_expected_rows,
    collect_dicts,
    collect_tuples,
)
from tillfare.errors import DataQualityError, MissingColumnsError, UnknownScenarioError
from tillfare.operators import scenarios
from tillfare.plans.mobility import capacity
from tillfare.plans.mobility import queries as mobility
from tillfare.plans.mobility.cleaning import clean_monthly
from tillfare.plans.mobility.schema import read_reports
from tillfare.plans.retail import demand, inventory
from tillfare.plans.retail import queries as retail
from tillfare.plans.retail.cleaning import materialize_clean
from tillfare.plans.retail.schema import Staging
from tillfare.sources.scratch import Workspace
from tillfare.sources.tables import read_table


def list_output_files(store, name, pattern):
    (output_dir,) = store.snapshot().folders(name)
    return sorted(Path(output_dir.removeprefix("file:")).glob(pattern))


def read_csv_records(store, name):
    records = []
    for path in list_output_files(store, name, "*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_manifest(store):
    (path,) = list_output_files(store, scenarios.MANIFEST, "*.json")
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def retail_inputs(spark, awkward_dir):
    planning_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("retail_policies", "run_factors")
    ]
    with Workspace(spark) as workspace:
        yield *materialize_clean(
            Staging.from_folder(spark, awkward_dir), workspace
        ), *planning_dfs


@pytest.fixture(scope="module")
def mobility_inputs(spark, awkward_dir):
    planning_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("mobility_policies", "run_factors")
    ]
    return clean_monthly(read_reports(spark, awkward_dir)), *planning_dfs


def test_trend_slope_is_clamped_for_doubling_series(spark, awkward_dir):
    fits = {
        row.license_class: row
        for row in mobility.trend_fit(spark, awkward_dir).collect()
    }
    assert (fits["Doubling"].raw_slope, fits["Doubling"].slope) == pytest.approx(
        (math.log(2), 0.025)
    )
    assert (fits["Sparse"].points, fits["Sparse"].raw_slope, fits["Sparse"].slope) == (
        2,
        None,
        0,
    )
    assert fits["Seasonal"].points == 36


def test_demand_profile_for_product_sold_in_single_month(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stg_orders=[order("A", "01-03-2023")],
        stg_details=[line("A", quantity="24")],
    )
    units_by_month = dict(
        collect_tuples(
            retail.demand_profile(spark, data_dir), "month_of_year", "expected_units"
        )
    )
    assert units_by_month == {
        month: 2 * (3 if month == 3 else 0.35) for month in range(1, 13)
    }


def test_baseline_is_unchanged_with_high_cardinality_categories(
    spark, small_dir, monkeypatch, no_broadcast
):
    monkeypatch.setattr(demand, "FEW_CATEGORIES", 0)
    assert_matches_sql(
        retail.monthly_baseline(spark, small_dir), small_dir, "monthly_baseline"
    )


def test_stock_rolls_forward_and_wraps_after_december(spark):
    plans_df = spark.sql(
        "SELECT 'Toys' AS category, 'Kites' AS sub_category, 10D AS level, 5D AS asp, 3D AS unit_cost,"
        " 3D AS mean_unit_cost, array_repeat(10D, 12) AS expected_units"
    )
    runs_df = spark.createDataFrame(
        [(1, 1, 1.5), (1, 2, 0.4)],
        "run_id long, month_of_year int, demand_factor double",
    )
    baseline_df = inventory.standard_policies(spark).filter("scenario = 'baseline'")
    state = {
        row.month: row
        for row in inventory.monthly_state(
            plans_df, baseline_df, runs_df, months=14
        ).collect()
    }

    assert [state[1][name] for name in inventory.STOCK_COLUMNS] == pytest.approx(
        [15, 11, 4, 0, 11]
    )
    assert [state[2][name] for name in inventory.STOCK_COLUMNS] == pytest.approx(
        [4, 4, 0, 7, 4]
    )
    assert [state[2][name] for name in inventory.PROFIT_COLUMNS] == pytest.approx(
        [0.2, 3.8, 19, 12, 0.08, 6.92]
    )
    assert [state[month].demand_units for month in (12, 13, 14)] == pytest.approx(
        [10, 15, 4]
    )


def test_history_stress_treats_past_years_as_regular_runs(spark, awkward_dir, tmp_path):
    runs = [
        (*row.values(), None, None, None)
        for row in get_expected_rows(awkward_dir, "yearly_demand_factors")
    ]
    historical_runs_dir = write_data_dir(tmp_path, run_factors=runs)
    assert_matches_sql(
        retail.history_stress(spark, awkward_dir),
        historical_runs_dir,
        "inventory_metrics",
    )


def test_summarize_runs_interpolates_quantiles(spark):
    rows = [
        ("many", run_id, value)
        for run_id, value in enumerate([1.0, 2.0, None, 3.0, 10.0])
    ] + [("one", 1, 7.0)]
    summary_df = scenarios.summarize_runs(
        spark.createDataFrame(rows, "scenario string, run_id long, x double")
    )
    multi_run, single_run = collect_tuples(summary_df)
    assert multi_run == pytest.approx(("many", 4, math.sqrt(50 / 3), 1.15, 8.95))
    assert single_run == ("one", 7, None, 7, 7)


@pytest.mark.parametrize(
    ("table", "module"),
    [("retail_policies", inventory), ("mobility_policies", capacity)],
)
def test_standard_policies_match_planning_tables(spark, small_dir, table, module):
    stored_df = read_table(spark, small_dir, table)
    assert collect_tuples(
        module.standard_policies(spark), *stored_df.columns
    ) == collect_tuples(stored_df)


def test_retail_job_writes_and_overwrites_outputs(retail_inputs, awkward_dir, store):
    inventory.run_scenario_job(*retail_inputs, store, months=3)
    assert {
        record["month"] for record in read_csv_records(store, scenarios.MONTHLY_STATE)
    } == {"1", "2", "3"}

    summary_df = inventory.run_scenario_job(
        *retail_inputs, store, scenario_names=["lean"]
    )
    expected = [
        row
        for row in get_expected_rows(awkward_dir, "inventory_summary")
        if row["scenario"] == "lean"
    ]
    assert_same_rows(collect_dicts(summary_df), expected)
    assert sorted(
        record["run_id"] for record in read_csv_records(store, scenarios.RUN_METRICS)
    ) == ["3", "5", "9"]
    state = read_csv_records(store, scenarios.MONTHLY_STATE)
    assert {(record["scenario"], record["run_id"]) for record in state} == {
        ("lean", "3")
    }
    lines = get_expected_rows(awkward_dir, "clean_lines")
    assert read_manifest(store) == {
        "months": 12,
        "runs": 3,
        "source_orders": len({row["order_id"] for row in lines}),
        "source_lines": len(lines),
        "policies": [
            dict(
                zip(("scenario", *inventory.LEVERS), ("lean", 0.3, 0.6, -0.1, 0.2, 1.4))
            )
        ],
    }


def test_retail_job_rejects_invalid_input(retail_inputs, store):
    orders_df, lines_df, policies_df, runs_df = retail_inputs
    with pytest.raises(UnknownScenarioError, match="Unknown scenarios: bold"):
        inventory.run_scenario_job(
            *retail_inputs, store, scenario_names=["lean", "bold"]
        )
    with pytest.raises(MissingColumnsError, match="return_rate"):
        inventory.run_scenario_job(
            orders_df, lines_df, policies_df.drop("return_rate"), runs_df, store
        )
    with pytest.raises(DataQualityError, match="repeated order_id"):
        inventory.run_scenario_job(
            orders_df.union(orders_df), lines_df, policies_df, runs_df, store
        )
    with pytest.raises(DataQualityError, match="unknown order_id"):
        inventory.run_scenario_job(
            orders_df.filter("order_id <> 'A-2'"), lines_df, policies_df, runs_df, store
        )
    with pytest.raises(ValueError, match="at least one month"):
        inventory.run_scenario_job(*retail_inputs, store, months=0)
    assert store.snapshot().version == 0


def test_mobility_job_writes_outputs(mobility_inputs, awkward_dir, store):
    with pytest.raises(UnknownScenarioError):
        capacity.run_scenario_job(*mobility_inputs, store, scenario_names=["lean"])
    capacity.run_scenario_job(
        *mobility_inputs, store, months=2, scenario_names=["upheaval"]
    )

    reports = get_expected_rows(awkward_dir, "planning_reports")
    state = read_csv_records(store, scenarios.MONTHLY_STATE)
    assert len(state) == 2 * len({row["license_class"] for row in reports})
    first_run = next(
        record
        for record in read_csv_records(store, scenarios.RUN_METRICS)
        if record["run_id"] == "3"
    )
    served_trips = sum(float(record["served_trips_per_day"]) for record in state)
    assert float(first_run["served_trips_per_day_mean"]) == pytest.approx(
        served_trips / 2
    )
    manifest = read_manifest(store)
    assert [policy["scenario"] for policy in manifest.pop("policies")] == ["upheaval"]
    assert manifest == {
        "months": 2,
        "runs": 3,
        "source_rows": len(reports),
        "source_min_month": "2018-01-01",
        "source_max_month": "2023-07-01",
    }


def test_lever_sensitivity_is_zero_without_forecasts(spark, empty_dir):
    effects = collect_tuples(
        mobility.lever_sensitivity(spark, empty_dir),
        "served_change",
        "emissions_change",
    )
    assert effects == [(0, 0)] * 2 * len(capacity.LEVERS)
