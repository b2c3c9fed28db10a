"""Compare every query that has an exact result with its reference SQL on generated and edge-case datasets."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.comparing import assert_same_rows, get_expected_rows, typed_rows
from tillfare.plans.inbox import queries as inbox
from tillfare.plans.mobility import queries as mobility
from tillfare.plans.retail import queries as retail
from tillfare.plans.supply_chain import queries as supply_chain
from tillfare.streaming import queries as streams


class QueryCase(NamedTuple):
    query: Callable
    sql_name: str
    ordered_by: str = ""


CASES = [
    QueryCase(retail.staging_audit, "staging_audit"),
    QueryCase(
        retail.duplicate_order_ids, "duplicate_order_ids", ordered_by="occurrences"
    ),
    QueryCase(retail.bad_line_numbers, "bad_line_numbers"),
    QueryCase(retail.bad_order_dates, "bad_order_dates"),
    QueryCase(retail.value_domains, "value_domains", ordered_by="column_name value"),
    QueryCase(retail.orphan_lines, "orphan_lines"),
    QueryCase(retail.many_to_one_join, "join_problems"),
    QueryCase(retail.stage_counts, "stage_counts"),
    QueryCase(retail.clean_orders, "clean_orders"),
    QueryCase(retail.clean_lines, "clean_lines"),
    QueryCase(retail.quarantine, "left_out_rows"),
    QueryCase(retail.post_load_validation, "post_load_validation"),
    QueryCase(retail.etl_rebuild, "kpi_summary"),
    QueryCase(retail.dashboard_export, "export_reconciliation"),
    QueryCase(retail.clustered_layout, "rows_per_month"),
    QueryCase(retail.order_enriched, "enriched_lines"),
    QueryCase(retail.monthly_kpi, "monthly_kpi", ordered_by="year_month"),
    QueryCase(retail.customer_segments, "customer_segments", ordered_by="total_spend"),
    QueryCase(
        retail.product_performance, "product_performance", ordered_by="total_sales"
    ),
    QueryCase(retail.headline_kpis, "headline_kpis"),
    QueryCase(retail.sales_by_state, "sales_by_state", ordered_by="total_sales"),
    QueryCase(
        retail.sales_by_region, "sales_by_region", ordered_by="region total_sales"
    ),
    QueryCase(retail.top_cities, "top_cities", ordered_by="city state"),
    QueryCase(retail.top_customers, "top_customers", ordered_by="customer_name"),
    QueryCase(retail.monthly_trend, "monthly_trend", ordered_by="year_month"),
    QueryCase(
        retail.quarterly_sales, "quarterly_sales", ordered_by="order_year order_quarter"
    ),
    QueryCase(retail.yearly_summary, "yearly_summary", ordered_by="order_year"),
    QueryCase(retail.sales_by_category, "sales_by_category", ordered_by="total_sales"),
    QueryCase(
        retail.profit_by_category, "profit_by_category", ordered_by="total_profit"
    ),
    QueryCase(retail.sales_by_product, "sales_by_product", ordered_by="total_sales"),
    QueryCase(retail.sales_by_payment, "sales_by_payment", ordered_by="total_sales"),
    QueryCase(
        retail.profitability_matrix, "profitability_matrix", ordered_by="total_profit"
    ),
    QueryCase(retail.dashboard_slices, "dashboard_slices"),
    QueryCase(retail.append_new_orders, "first_order_versions"),
    QueryCase(retail.upsert_orders, "last_order_versions"),
    QueryCase(retail.append_lines, "received_lines"),
    QueryCase(
        retail.refresh_monthly_kpi, "corrected_monthly_kpi", ordered_by="year_month"
    ),
    QueryCase(retail.load_log, "batch_statistics"),
    QueryCase(retail.cascade_delete, "orders_after_deletes"),
    QueryCase(retail.cascade_rekey, "orders_after_rekeys"),
    QueryCase(retail.rekey_chains, "rekey_chains"),
    QueryCase(retail.monthly_baseline, "monthly_baseline"),
    QueryCase(retail.product_parameters, "product_parameters"),
    QueryCase(retail.demand_profile, "demand_profile"),
    QueryCase(retail.inventory_roll_forward, "stock_roll_forward"),
    QueryCase(retail.returns_and_profit, "returns_and_profit"),
    QueryCase(retail.first_run_state, "first_run_inventory_state"),
    QueryCase(retail.inventory_metrics, "inventory_metrics"),
    QueryCase(retail.policy_comparison, "policy_comparison"),
    QueryCase(retail.history_factors, "yearly_demand_factors"),
    QueryCase(retail.inventory_history_replay, "history_replay"),
    QueryCase(retail.inventory_cover_search, "smallest_covers"),
    QueryCase(retail.scenario_job, "inventory_summary"),
    QueryCase(inbox.header_audit, "header_audit"),
    QueryCase(inbox.retail_staging_load, "staged_records"),
    QueryCase(inbox.mobility_previews, "mobility_previews"),
    QueryCase(mobility.raw_quality_report, "raw_profile"),
    QueryCase(mobility.clean_monthly, "monthly_panel"),
    QueryCase(mobility.clean_validation, "panel_profile"),
    QueryCase(mobility.key_problems, "report_key_problems"),
    QueryCase(mobility.warehouse_load, "panel_load_checks"),
    QueryCase(mobility.upsert_revisions, "current_reports"),
    QueryCase(mobility.overall_kpis, "overall_mobility_kpis"),
    QueryCase(mobility.coverage_summary, "coverage_summary"),
    QueryCase(mobility.records_by_class, "records_by_class", ordered_by="record_count"),
    QueryCase(mobility.trips_by_class, "trips_by_class", ordered_by="total_trips"),
    QueryCase(mobility.monthly_trips, "monthly_trips", ordered_by="month_year"),
    QueryCase(
        mobility.drivers_vs_vehicles, "drivers_vs_vehicles", ordered_by="month_year"
    ),
    QueryCase(mobility.productivity_kpis, "report_productivity"),
    QueryCase(mobility.monthly_dashboard, "monthly_dashboard", ordered_by="month_year"),
    QueryCase(mobility.scenario_input, "planning_reports"),
    QueryCase(mobility.trend_fit, "trend_fit"),
    QueryCase(mobility.seasonal_index, "seasonal_index"),
    QueryCase(mobility.latest_ratios, "latest_ratios"),
    QueryCase(mobility.demand_forecast, "demand_forecast"),
    QueryCase(mobility.forecast_backtest, "forecast_errors"),
    QueryCase(mobility.history_factors, "history_factors"),
    QueryCase(mobility.capacity_what_if, "capacity_what_if"),
    QueryCase(mobility.first_run_state, "first_run_capacity"),
    QueryCase(mobility.capacity_metrics, "capacity_metrics"),
    QueryCase(mobility.shortfall_risk, "shortfall_risk"),
    QueryCase(mobility.history_stress, "history_stress"),
    QueryCase(mobility.lever_sensitivity, "lever_sensitivity"),
    QueryCase(mobility.scenario_job, "capacity_summary"),
    QueryCase(streams.inbox_ingest, "ingested_files"),
    QueryCase(streams.clean_lines, "valid_lines"),
    QueryCase(streams.order_upsert, "newest_valid_orders"),
    QueryCase(streams.orphan_alerts, "overdue_lines"),
    QueryCase(streams.monthly_category_sales, "monthly_category_sales"),
    QueryCase(streams.customer_tiers, "customer_tiers"),
    QueryCase(streams.quality_monitor, "weekly_quality"),
    QueryCase(streams.mobility_totals, "current_monthly_totals"),
    QueryCase(supply_chain.supply_chain_scorecards, "scorecards"),
    QueryCase(supply_chain.shipment_facts, "shipment_facts"),
    QueryCase(supply_chain.shipment_kpis, "shipment_kpis", "dimension member"),
    QueryCase(supply_chain.shipment_scorecards, "shipment_scorecards"),
    QueryCase(supply_chain.product_segments, "product_segments"),
    QueryCase(supply_chain.scenario_job, "stock_policy_outcomes"),
    QueryCase(inbox.retail_daily_load, "delivered_monthly_kpi", "year_month"),
]

# Disable auto-broadcast for the edge-case dataset to exercise the join strategies used on large data.
SPARK_CONF_BY_DATASET = {
    "small_dir": {},
    "awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def outcomes(request, spark):
    """Return the data directory and a future per selected case. The queries are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        spec.params["case"]
        for spec in callspecs
        if spec and spec.params["outcomes"] == request.param
    ]
    for key, value in SPARK_CONF_BY_DATASET[request.param].items():
        spark.conf.set(key, value)
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            case: pool.submit(typed_rows, case.query, spark, data_dir) for case in cases
        }
    for key in SPARK_CONF_BY_DATASET[request.param]:
        spark.conf.unset(key)
    return data_dir, futures


def pop_column(rows, name):
    return [row.pop(name) for row in rows if name in row]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.sql_name)
def test_query_matches_reference_sql(outcomes, case):
    data_dir, futures = outcomes
    actual = futures[case].result()
    expected = get_expected_rows(data_dir, case.sql_name)

    detail_ids = pop_column(actual, "detail_id")
    assert sorted(detail_ids) == list(range(1, len(detail_ids) + 1))
    for name in ("etl_loaded_at", "logged_at"):
        timestamps = set(pop_column(actual, name))
        assert len(timestamps) <= 1 and None not in timestamps

    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])
    for name in case.ordered_by.split():
        assert [row[name] for row in actual] == [row[name] for row in expected]
