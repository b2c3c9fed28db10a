"""Test the CLI end to end, from CSV exports and data directories to output tables."""

import csv

import pytest

from tests import awkward
from tests.comparing import assert_matches_sql
from tillfare.cli import main
from tillfare.operators import scenarios
from tillfare.plans.mobility.schema import COLUMNS
from tillfare.plans.retail.schema import LINE_HEADERS, ORDER_HEADERS


def write_csv(path, header, rows):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerows([header, *[row[:-1] for row in rows]])
    return str(path)


@pytest.fixture
def run(spark, store):
    return lambda *args: main([*args, "--output", store.root], spark)


@pytest.fixture
def retail_csv(tmp_path):
    orders_path = write_csv(
        tmp_path / "orders.csv", ORDER_HEADERS.values(), awkward.ORDERS
    )
    return (
        "--csv",
        orders_path,
        write_csv(tmp_path / "lines.csv", LINE_HEADERS.values(), awkward.LINES),
    )


@pytest.fixture
def mobility_csv(tmp_path):
    header = [
        name.replace("percent", "%").replace("_", " ").title() for name in COLUMNS
    ]
    return "--csv", write_csv(tmp_path / "reports.csv", header, awkward.REPORTS)


def test_rebuilds_retail_warehouse_from_csv_and_applies_changes(
    spark, run, retail_csv, awkward_dir, schema, capsys
):
    run("retail-rebuild", *retail_csv, "--schema", schema)
    assert "Total Sales" in capsys.readouterr().out
    assert_matches_sql(
        spark.table(f"{schema}.quarantine"), awkward_dir, "left_out_rows"
    )

    run("retail-changes", "--data", awkward_dir, "--schema", schema)
    order_ids = {
        row.order_id for row in spark.table(f"{schema}.vw_order_enriched").collect()
    }
    assert "R-1" in order_ids and not order_ids & {"A-1", "A-2"}


def test_rebuilds_mobility_warehouse_from_csv_and_runs_scenarios(
    spark, run, store, mobility_csv, awkward_dir, schema
):
    run("mobility-rebuild", *mobility_csv, "--schema", schema)
    assert_matches_sql(
        spark.table(f"{schema}.monthly_mobility"), awkward_dir, "monthly_panel"
    )

    (cleaned_dir,) = store.snapshot().folders("monthly_cleaned")
    policies_path = f"{awkward_dir}/mobility_policies.parquet"
    run_factors_path = f"{awkward_dir}/run_factors.parquet"
    run(
        "mobility-scenarios",
        "--csv",
        cleaned_dir,
        "--policies",
        policies_path,
        "--run-factors",
        run_factors_path,
    )
    assert_matches_sql(
        store.read(scenarios.SCENARIO_SUMMARY), awkward_dir, "capacity_summary"
    )


@pytest.mark.parametrize(
    ("command", "scenario"),
    [("retail-scenarios", "growth"), ("mobility-scenarios", "balanced")],
)
def test_scenarios_run_with_default_policies(
    run, store, awkward_dir, command, scenario
):
    run(
        command,
        "--data",
        awkward_dir,
        "--months",
        "6",
        "--scenarios",
        "baseline",
        scenario,
    )
    assert {row[:2] for row in store.read(scenarios.RUN_METRICS).collect()} == {
        ("baseline", 1),
        (scenario, 1),
    }


@pytest.mark.parametrize(
    ("command", "table", "sql_name"),
    [
        ("load append-orders", "orders", "first_order_versions"),
        ("stream quality-monitor", "weekly_quality", "weekly_quality"),
    ],
)
def test_incremental_commands_populate_output_tables(
    run, store, awkward_dir, command, table, sql_name
):
    run(*command.split(), "--data", awkward_dir)
    assert_matches_sql(store.read(table), awkward_dir, sql_name)


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("retail-export", "retail_customer_segments"),
        ("retail-layout --schema {schema}", "2018-12"),
        ("inbox-retail --schema {schema}", "'stg_orders': 8"),
        ("inbox-mobility", "Cab, 5"),
    ],
)
def test_export_layout_and_inbox_commands_print_results(
    run, awkward_dir, schema, capsys, command, printed
):
    run(*command.format(schema=schema).split(), "--data", awkward_dir)
    assert printed in capsys.readouterr().out


def test_show_prints_query_result_and_rejects_unknown_queries(
    spark, awkward_dir, capsys
):
    main(["show", "retail.bad_order_dates", "--data", awkward_dir], spark)
    assert "31-02-2023" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["show", "retail.read_table", "--data", awkward_dir], spark)


def test_retail_daily_and_supply_commands_write_expected_tables(
    spark, awkward_dir, store, run, schema
):
    run("retail-daily", "--data", awkward_dir)
    assert_matches_sql(store.read("monthly_kpi"), awkward_dir, "delivered_monthly_kpi")
    run("supply-facts", "--data", awkward_dir, "--schema", schema)
    assert_matches_sql(
        spark.table(f"{schema}.shipment_facts"), awkward_dir, "shipment_facts"
    )
    run(
        "supply-scenarios",
        "--data",
        awkward_dir,
        "--days",
        "30",
        "--safety-days",
        "baseline=2",
        "bold=0.5",
    )
    assert store.read("daily_totals").count() == 2 * 30
