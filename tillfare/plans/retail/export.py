"""Export all dashboard datasets as one consistent snapshot."""

from functools import reduce

from pyspark.sql import DataFrame

from tillfare.functions.numbers import MONEY_TOTAL_TYPE
from tillfare.operators.constraints import check_many_to_one, enforce_checks
from tillfare.plans.retail import views
from tillfare.plans.retail.schema import ORDER_COLUMNS, Staging
from tillfare.plans.retail.warehouse import write_and_join_clean_tables
from tillfare.session import run_concurrently
from tillfare.sources.scratch import checkpoint
from tillfare.sources.store import Draft, Snapshot, Store

ORDERS = "retail_clean_orders"
LINES = "retail_clean_lines"
ENRICHED = "retail_order_enriched"
MONTHS = "retail_monthly_kpi"
CUSTOMERS = "retail_customer_segments"
PRODUCTS = "retail_product_performance"

# Maps each dataset to the column whose sum must reconcile with total sales.
_SALES_COLUMNS = {
    ORDERS: "NULL",
    LINES: "amount",
    ENRICHED: "amount",
    MONTHS: "total_sales",
    CUSTOMERS: "total_spend",
    PRODUCTS: "total_sales",
}


def _write_dashboard_views(
    draft: Draft, orders: DataFrame, lines: DataFrame, order_lines: DataFrame
) -> None:
    # The monthly and customer views share these totals, and neither needs the order ID or location.
    order_totals_df = draft.work.materialize(
        views.compute_order_totals(orders, lines).drop("order_id", "state", "city")
    )

    def write_enriched_orders() -> None:
        draft.replace(ENRICHED, views.ORDER_ENRICHED.over(order_lines=order_lines))

    def write_monthly_kpi() -> None:
        draft.replace(MONTHS, views.MONTHLY_KPI.over(order_totals=order_totals_df))

    def write_customer_segments() -> None:
        customer_totals_df = checkpoint(
            views.CUSTOMER_TOTALS.over(order_totals=order_totals_df)
        )
        draft.replace(
            CUSTOMERS, views.CUSTOMER_SEGMENTS.over(customer_totals=customer_totals_df)
        )

    def write_product_performance() -> None:
        product_totals_df = checkpoint(views.compute_product_totals(lines))
        draft.replace(
            PRODUCTS, views.PRODUCT_PERFORMANCE.over(product_totals=product_totals_df)
        )

    run_concurrently(
        draft.spark,
        write_product_performance,
        write_customer_segments,
        write_enriched_orders,
        write_monthly_kpi,
    )


def reconcile(snapshot: Snapshot) -> DataFrame:
    """Return the row count and total sales of each exported dataset, computed from the written files."""
    summary_dfs = [
        snapshot.read(name).selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"CAST(sum({sales_column}) AS {MONEY_TOTAL_TYPE}) AS total_sales",
        )
        for name, sales_column in _SALES_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def export_dashboard(staging: Staging, store: Store) -> DataFrame:
    """Overwrite the exported clean tables and views from a single load and return the reconciliation report."""
    with store.update() as draft:
        orders, lines, order_lines = write_and_join_clean_tables(
            draft, staging, (ORDERS, LINES), ORDER_COLUMNS[1:]
        )
        run_concurrently(
            store.spark,
            lambda: enforce_checks(check_many_to_one(lines, orders, "order_id")),
            lambda: _write_dashboard_views(draft, orders, lines, order_lines),
        )
    return reconcile(store.snapshot())
