"""Entry points for retail jobs and reports: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write to a new store in the cluster's shared directory and publish under ``PREVIEW_SCHEMA``, so running
one never affects a production warehouse. To choose the output location, call the underlying job directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tillfare.operators.incremental import BACKFILL_RUNS
from tillfare.operators.profiling import row_counts
from tillfare.operators.sketches import with_approx_percentile
from tillfare.plans.retail import (
    audits,
    changes,
    cleaning,
    demand,
    estimates,
    export,
    inventory,
    layout,
    loads,
    loss_model,
    reports,
    segments,
    slices,
    validation,
    views,
    warehouse,
)
from tillfare.plans.retail.quarantine import QUARANTINE
from tillfare.plans.retail.schema import (
    CLEANED_DETAILS,
    CLEANED_ORDERS,
    ORDER_COLUMNS,
    STG_DETAILS,
    STG_ORDERS,
    Staging,
    read_lines,
    read_orders,
)
from tillfare.sources.catalog import PREVIEW_SCHEMA, View, read_published
from tillfare.sources.scratch import Workspace, checkpoint, new_scratch_path
from tillfare.sources.store import Store
from tillfare.sources.tables import read_table


def _build_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = Staging.from_folder(spark, data_dir)
    return views.compute_order_totals(
        cleaning.clean_orders(staging.orders), cleaning.valid_lines(staging.lines)
    )


def _build_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.CUSTOMER_TOTALS.over(order_totals=_build_order_totals(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str, *order_columns: str) -> DataFrame:
    return cleaning.order_lines(Staging.from_folder(spark, data_dir), *order_columns)


def _build_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_baseline(_lines(spark, data_dir, "order_date"))


def _read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_policies")


def _build_monthly_inventory_state(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = demand.product_plans(_build_demand_baseline(spark, data_dir))
    return inventory.monthly_state(
        plans,
        _read_policies(spark, data_dir),
        read_table(spark, data_dir, "run_factors"),
    )


def _load_clean_tables_to_scratch(staging: Staging, label: str) -> Store:
    store = Store.scratch(staging.orders.sparkSession, label)
    with store.update() as txn:
        warehouse.write_clean_tables(txn, staging)
    return store


# Audits


def staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue in the two staging tables."""
    return audits.staging_audit(Staging.from_folder(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order ids that were staged more than once, and whether the duplicates conflict."""
    return audits.duplicate_order_ids(read_orders(spark, data_dir))


def bad_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged lines with non-numeric or non-positive values in their numeric columns."""
    return audits.bad_line_numbers(read_lines(spark, data_dir))


def bad_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged orders whose date is malformed or cannot be parsed."""
    return audits.bad_order_dates(read_orders(spark, data_dir))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the dimension columns."""
    return audits.value_domains(Staging.from_folder(spark, data_dir))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged lines that have no matching clean order, with the reason."""
    return audits.orphan_lines(Staging.from_folder(spark, data_dir))


def many_to_one_join(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List raw join keys that would fan out or drop lines; if ``strict``, fail or return the joined rows."""
    return audits.many_to_one_join(Staging.from_folder(spark, data_dir), strict)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, without writing anything."""
    staging = Staging.from_folder(spark, data_dir)
    return row_counts(
        {
            STG_ORDERS: staging.orders,
            CLEANED_ORDERS.name: cleaning.clean_orders(staging.orders),
            STG_DETAILS: staging.lines,
            CLEANED_DETAILS.name: cleaning.order_lines(staging),
        }
    )


# Full loads


def clean_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load, publish and return ``cleaned_orders``."""
    store = Store.scratch(spark, "clean-orders")
    warehouse.load_orders(read_orders(spark, data_dir), store, strict)
    snapshot = store.snapshot()
    CLEANED_ORDERS.publish(snapshot, PREVIEW_SCHEMA)
    return snapshot.read(CLEANED_ORDERS.name)


def clean_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load and publish both clean tables, and return ``cleaned_details``."""
    store = Store.scratch(spark, "clean-lines")
    warehouse.load_clean_tables(Staging.from_folder(spark, data_dir), store, strict)
    snapshot = store.snapshot()
    for table in (CLEANED_ORDERS, CLEANED_DETAILS):
        table.publish(snapshot, PREVIEW_SCHEMA)
    return snapshot.read(CLEANED_DETAILS.name)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, publish and return the staged rows rejected during cleaning."""
    store = Store.scratch(spark, "quarantine")
    warehouse.load_quarantine(Staging.from_folder(spark, data_dir), store)
    snapshot = store.snapshot()
    QUARANTINE.publish(snapshot, PREVIEW_SCHEMA)
    return snapshot.read(QUARANTINE.name)


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables, then validate them and reconcile them with staging."""
    staging = Staging.from_folder(spark, data_dir)
    with Store.scratch(spark, "validation").update() as txn:
        return validation.post_load_validation(
            staging, *warehouse.write_clean_tables(txn, staging)
        )


def etl_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse, and return the post-load summary."""
    staging = Staging.from_folder(spark, data_dir)
    return warehouse.rebuild(staging, Store.scratch(spark, "warehouse"), PREVIEW_SCHEMA)


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's six datasets as one snapshot, and return the reconciliation report."""
    return export.export_dashboard(
        Staging.from_folder(spark, data_dir), Store.scratch(spark, "export")
    )


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables in a layout optimised for filters and joins, and return row counts per month."""
    with Workspace(spark) as workspace:
        orders, lines = warehouse.build_clean_tables(
            Staging.from_folder(spark, data_dir), workspace
        )
        tables = layout.write_clustered_tables(
            orders, lines, new_scratch_path(spark, "clustered"), PREVIEW_SCHEMA
        )
    return layout.rows_per_month(*map(spark.table, tables))


# Dashboard views. Each is a persistent view over the clean tables, so it reflects later loads.


def _publish_and_read_view(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    snapshot = _load_clean_tables_to_scratch(
        Staging.from_folder(spark, data_dir), "clean-tables"
    ).snapshot()
    orders, lines = (
        table.publish(snapshot, PREVIEW_SCHEMA)
        for table in (CLEANED_ORDERS, CLEANED_DETAILS)
    )
    return read_published(
        spark, *views.publish_views(spark, PREVIEW_SCHEMA, orders, lines, [view])
    )


def order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of lines enriched with order columns and derived features."""
    return _publish_and_read_view(spark, data_dir, views.ORDER_ENRICHED)


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly KPI summary."""
    return _publish_and_read_view(spark, data_dir, views.MONTHLY_KPI)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of customers with their spend, lifespan, tier and spend percentile."""
    return _publish_and_read_view(spark, data_dir, views.CUSTOMER_SEGMENTS)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of products with their totals, average price and ranks."""
    return _publish_and_read_view(spark, data_dir, views.PRODUCT_PERFORMANCE)


# Reports


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headline KPIs."""
    return reports.headline_kpis(_build_order_totals(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by state."""
    return reports.sales_by_state(_build_order_totals(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by region and state."""
    return reports.sales_by_region(_build_order_totals(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten cities by sales."""
    return reports.top_cities(_build_order_totals(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by sales."""
    return reports.top_customers(_build_order_totals(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and month-over-month growth."""
    return reports.monthly_trend(_build_order_totals(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by quarter."""
    return reports.quarterly_sales(_build_order_totals(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and customers by year."""
    return reports.yearly_summary(_build_order_totals(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and share of sales by category."""
    return reports.sales_by_category(_lines(spark, data_dir))


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit by category."""
    return reports.profit_by_category(_lines(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every product, ranked by sales."""
    return reports.sales_by_product(_lines(spark, data_dir))


def sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and share of sales by payment mode."""
    return reports.sales_by_payment(_lines(spark, data_dir))


def profitability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product into a quadrant by sales and profit."""
    return reports.profitability_matrix(_lines(spark, data_dir))


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics for every combination of slicer values."""
    staging = Staging.from_folder(spark, data_dir)
    return slices.dashboard_slices(
        cleaning.clean_orders(staging.orders), cleaning.valid_lines(staging.lines)
    )


# Daily loads and order changes


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order batches insert-only, keeping the first version of each order."""
    store = Store.scratch(spark, "append-orders")
    loads.append_new_orders(read_orders(spark, data_dir), store, BACKFILL_RUNS)
    return store.read(loads.ORDERS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all order batches, so that corrections overwrite earlier values."""
    store = Store.scratch(spark, "upsert-orders")
    loads.upsert_orders(read_orders(spark, data_dir), store, BACKFILL_RUNS)
    return store.read(loads.ORDERS)


def append_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all line batches, and return both the loaded and the pending lines."""
    store = Store.scratch(spark, "append-lines")
    loads.append_lines(Staging.from_folder(spark, data_dir), store, BACKFILL_RUNS)
    return loads.received_lines(store.snapshot())


def refresh_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, refreshing the stored monthly KPIs after each run."""
    store = Store.scratch(spark, "monthly-kpi")
    loads.refresh_monthly_kpi(
        Staging.from_folder(spark, data_dir), store, BACKFILL_RUNS
    )
    return store.read(loads.KPI_BY_MONTH).orderBy("year_month")


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the row counts and error rate of every batch."""
    store = Store.scratch(spark, "load-log")
    loads.log_loads(Staging.from_folder(spark, data_dir), store)
    return store.read(loads.LOAD_LOG)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested orders and their lines from the clean tables, and return the remaining orders."""
    store = _load_clean_tables_to_scratch(
        Staging.from_folder(spark, data_dir), "delete"
    )
    changes.cascade_delete(store, read_table(spark, data_dir, "order_changes"))
    snapshot = store.snapshot()
    orders = snapshot.read(CLEANED_ORDERS.name).select(*ORDER_COLUMNS)
    return changes.with_line_totals(orders, snapshot.read(CLEANED_DETAILS.name))


def cascade_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the requested order ids in the clean tables, and return every order with its previous id."""
    store = _load_clean_tables_to_scratch(Staging.from_folder(spark, data_dir), "rekey")
    changes.cascade_rekey(store, read_table(spark, data_dir, "order_changes"))
    snapshot = store.snapshot()
    order_ids = snapshot.read(CLEANED_ORDERS.name).select("order_id")
    orders = order_ids.join(snapshot.read(changes.ACCEPTED_REKEYS), "order_id", "left")
    return changes.with_line_totals(orders, snapshot.read(CLEANED_DETAILS.name))


def rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every changed order id to its final id."""
    return changes.rekey_chains(read_table(spark, data_dir, "order_changes"))


# Inventory planning


def monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, sales, price and cost per product and calendar month."""
    return _build_demand_baseline(spark, data_dir)


def product_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's demand level, typical price and typical cost."""
    return demand.product_parameters(_build_demand_baseline(spark, data_dir))


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's seasonal factors and expected units."""
    return demand.demand_profile(_build_demand_baseline(spark, data_dir))


def inventory_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll stock forward twelve months for every policy, run and product."""
    return _build_monthly_inventory_state(spark, data_dir).select(
        *inventory.STATE_KEYS, *inventory.STOCK_COLUMNS
    )


def returns_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, revenue, cost and profit from the planned unit sales."""
    return _build_monthly_inventory_state(spark, data_dir).select(
        *inventory.STATE_KEYS, *inventory.PROFIT_COLUMNS
    )


def first_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly stock and financial metrics of each policy's first run."""
    plans = demand.product_plans(_build_demand_baseline(spark, data_dir))
    return inventory.first_run_state(
        plans,
        _read_policies(spark, data_dir),
        read_table(spark, data_dir, "run_factors"),
    )


def inventory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate eight metrics per policy and run."""
    return inventory.run_metrics(_build_monthly_inventory_state(spark, data_dir))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inventory policies for each product."""
    return inventory.policy_comparison(_build_monthly_inventory_state(spark, data_dir))


def history_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive scenario run factors from historical years."""
    return demand.history_factors(_build_order_totals(spark, data_dir))


def history_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test each policy, using each historical year's demand as a run."""
    return inventory.history_stress(
        _lines(spark, data_dir, "order_date"), _read_policies(spark, data_dir)
    )


def inventory_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test each policy against every product's actual sales."""
    histories = demand.sales_histories(_lines(spark, data_dir, "order_date"))
    return inventory.history_replay(histories, _read_policies(spark, data_dir))


def inventory_cover_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's minimum stock cover that would have achieved a 95% fill rate."""
    return inventory.find_min_stock_cover(
        demand.sales_histories(_lines(spark, data_dir, "order_date"))
    )


def scenario_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory scenario job from staging to output files, and return the scenario summary."""
    staging = Staging.from_folder(spark, data_dir)
    policies = _read_policies(spark, data_dir)
    run_factors = read_table(spark, data_dir, "run_factors")
    with Workspace(spark) as workspace:
        orders, lines = cleaning.materialize_clean(staging, workspace)
        return inventory.run_scenario_job(
            orders, lines, policies, run_factors, Store.scratch(spark, "inventory")
        )


# Approximate aggregations and ML models


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches, and use them to estimate distinct customers and orders per period."""
    with Store.scratch(spark, "sketches").update() as txn:
        sketches = txn.replace(
            estimates.MONTHLY_SKETCHES,
            estimates.monthly_sketches(_build_order_totals(spark, data_dir)),
        )
    return estimates.estimate_distinct_counts(sketches)


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of amount, profit and quantity per category."""
    line_measures = _lines(spark, data_dir).select(
        "category", "amount", "profit", "quantity"
    )
    return estimates.line_quantiles(checkpoint(line_measures))


def approx_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every customer's spend percentile."""
    customer_spend = checkpoint(
        _build_customer_totals(spark, data_dir).select("customer_name", "total_spend")
    )
    return with_approx_percentile(customer_spend, "total_spend")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in the staging tables' key and dimension columns."""
    return estimates.find_heavy_hitters(Staging.from_folder(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments with k-means."""
    return segments.customer_clusters(
        _build_customer_totals(spark, data_dir), Store.scratch(spark, "customer-model")
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments with k-means."""
    product_totals = views.PRODUCT_TOTALS.over(lines=_lines(spark, data_dir))
    return segments.product_clusters(
        product_totals, Store.scratch(spark, "product-model")
    )


def loss_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for loss-making lines, and return its predictions for the last six months."""
    return loss_model.train_and_test(
        _lines(spark, data_dir, "order_date"), Store.scratch(spark, "loss-model")
    )
