"""Streaming jobs for order lines: cleaning, running totals and data quality monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillfare.functions.dates import week_start, year_month
from tillfare.functions.numbers import MONEY_TOTAL_TYPE, percent
from tillfare.functions.sql import any_of, columns, alias_expressions
from tillfare.functions.text import any_blank
from tillfare.operators.incremental import filter_new_rows
from tillfare.plans.retail.audits import NON_NUMERIC, NON_POSITIVE
from tillfare.plans.retail.cleaning import (
    RAW_LINE_ARRAY,
    LINE_REJECT_REASON,
    CLEAN_LINE_EXPRS,
)
from tillfare.plans.retail.definitions import CUSTOMER_TIER, SALES, TOTALS
from tillfare.plans.retail.loads import ORDER_RANGE_PARTITION, get_order_ranges
from tillfare.plans.retail.schema import LINE_COLUMNS
from tillfare.session import run_concurrently
from tillfare.sources.scratch import Workspace
from tillfare.sources.store import Draft, Store
from tillfare.streaming.job import StreamJob, deduplicate_stream

VALID_LINES = "valid_lines"
QUARANTINE = "quarantine"
CUSTOMERS = "customers"
CUSTOMER_CHANGES = "customer_changes"
CATEGORY_SALES = "monthly_category_sales"
COUNTED_ORDERS = "counted_orders"
WEEKLY_QUALITY = "weekly_quality"

_MAX_CHANGE_FOLDERS = 100


def _stream_distinct_lines(staged_df: DataFrame, *column_names: str) -> DataFrame:
    """Deduplicate and validate lines. Valid ones get the typed columns; invalid ones get ``reason`` and ``cells``."""
    validated_df = deduplicate_stream(staged_df, LINE_COLUMNS).selectExpr(
        "*", f"{LINE_REJECT_REASON} AS reason"
    )
    exprs = {
        name: f"IF(reason IS NULL, {CLEAN_LINE_EXPRS[name]}, NULL)"
        for name in column_names
    }
    return validated_df.selectExpr(
        *alias_expressions(exprs),
        "reason",
        f"IF(reason IS NULL, NULL, {RAW_LINE_ARRAY}) AS cells",
    )


def clean_lines(staged_df: DataFrame, store: Store) -> StreamJob:
    """Deduplicate lines, appending valid ones to ``VALID_LINES`` and invalid ones to ``QUARANTINE``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                VALID_LINES, batch_df.filter("reason IS NULL").select(*LINE_COLUMNS)
            ),
            lambda: draft.append(
                QUARANTINE,
                batch_df.filter("reason IS NOT NULL").select("reason", "cells"),
            ),
        )

    return StreamJob(
        _stream_distinct_lines(staged_df, *LINE_COLUMNS), store, process_batch
    )


def _build_order_lookup(orders_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Materialize static orders by order range; return a function that reads only the partitions given lines need."""
    with_range_df = orders_df.selectExpr(
        "*", f"{ORDER_RANGE_PARTITION} AS order_range"
    ).hint("rebalance", "order_range")
    lookup_df = Workspace(orders_df.sparkSession).materialize(
        with_range_df, split_by="order_range"
    )
    return lambda df: lookup_df.filter(
        lookup_df.order_range.isin(*map(int, get_order_ranges(df)))
    ).drop("order_range")


def _aggregate_customer_totals(subtotals_df: DataFrame) -> DataFrame:
    agg_exprs = {
        "line_count": "sum(line_count)",
        "total_spend": f"CAST(sum(total_spend) AS {MONEY_TOTAL_TYPE})",
        "last_order_date": "max(last_order_date)",
    }
    return subtotals_df.groupBy("customer_name").agg(*columns(agg_exprs))


def _write_customer_changes(draft: Draft, changes_df: DataFrame) -> None:
    """Append per-customer deltas, merging them into the base table only once they reach its row count."""
    row_counts = draft.notes.setdefault(
        "customer_rows", {CUSTOMERS: 0, CUSTOMER_CHANGES: 0}
    )
    row_counts[CUSTOMER_CHANGES] += draft.append(CUSTOMER_CHANGES, changes_df).count()
    pending_df = draft.read(CUSTOMER_CHANGES)
    if row_counts[CUSTOMER_CHANGES] >= row_counts[CUSTOMERS]:
        customers_df = draft.replace(
            CUSTOMERS,
            _aggregate_customer_totals(draft.plus_stored(CUSTOMERS, pending_df)),
        )
        draft.replace(CUSTOMER_CHANGES, pending_df.filter("false"))
        row_counts.update({CUSTOMERS: customers_df.count(), CUSTOMER_CHANGES: 0})
    elif len(draft.folders(CUSTOMER_CHANGES)) > _MAX_CHANGE_FOLDERS:
        row_counts[CUSTOMER_CHANGES] = draft.replace(
            CUSTOMER_CHANGES, _aggregate_customer_totals(pending_df)
        ).count()


def customer_tiers(
    staged_df: DataFrame, orders_df: DataFrame, store: Store
) -> StreamJob:
    """Maintain per-customer spend for :func:`current_customers`. ``orders_df`` is a static table of cleaned orders."""
    lookup_orders = _build_order_lookup(
        orders_df.selectExpr(
            "order_id", "customer_name", "order_date AS last_order_date"
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        agg_columns = columns({"line_count": "count(*)", "total_spend": SALES})
        valid_df = batch_df.filter("reason IS NULL")
        per_order_df = valid_df.groupBy("order_id").agg(*agg_columns)
        _write_customer_changes(
            draft,
            _aggregate_customer_totals(
                per_order_df.join(lookup_orders(valid_df), "order_id")
            ),
        )

    return StreamJob(
        _stream_distinct_lines(staged_df, "order_id", "amount"), store, process_batch
    )


def current_customers(store: Store) -> DataFrame:
    """Return the customer totals from :func:`customer_tiers`, with pending deltas merged and a tier assigned."""
    snapshot = store.snapshot()
    customers_df = _aggregate_customer_totals(
        snapshot.plus_stored(CUSTOMERS, snapshot.read(CUSTOMER_CHANGES))
    )
    return customers_df.selectExpr("*", f"{CUSTOMER_TIER} AS customer_tier")


def _update_category_sales(draft: Draft, sales_df: DataFrame) -> None:
    """Add materialized sales per order and category to the running totals, counting each order once per category."""
    keys = ["year_month", "category"]
    candidates_df = sales_df.select(*keys, "order_id")
    uncounted_df = filter_new_rows(
        draft,
        COUNTED_ORDERS,
        candidates_df,
        candidates_df.columns,
        get_order_ranges(sales_df),
    )
    new_orders_df = draft.append(
        COUNTED_ORDERS, uncounted_df, ORDER_RANGE_PARTITION
    ).selectExpr(*keys, "1L AS order_count")

    deltas_df = sales_df.drop("order_id").unionByName(
        new_orders_df, allowMissingColumns=True
    )
    agg_exprs = {
        name: f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE})"
        for name in ("total_sales", "total_profit")
    }
    agg_exprs |= {name: f"sum({name})" for name in ("total_quantity", "order_count")}
    draft.replace(
        CATEGORY_SALES,
        draft.plus_stored(CATEGORY_SALES, deltas_df)
        .groupBy(*keys)
        .agg(*columns(agg_exprs)),
    )


def monthly_category_sales(
    staged_df: DataFrame, orders_df: DataFrame, store: Store
) -> StreamJob:
    """Maintain sales totals per order month and category. ``orders_df`` is a static table of cleaned orders."""
    lookup_orders = _build_order_lookup(
        orders_df.selectExpr("order_id", f"{year_month('order_date')} AS year_month")
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter("reason IS NULL")
        per_order_df = valid_df.groupBy("order_id", "category").agg(*columns(TOTALS))
        _update_category_sales(
            draft,
            draft.work.materialize(
                per_order_df.join(lookup_orders(valid_df), "order_id")
            ),
        )

    return StreamJob(
        _stream_distinct_lines(
            staged_df, "order_id", "category", "amount", "profit", "quantity"
        ),
        store,
        process_batch,
    )


def quality_monitor(staged_df: DataFrame, store: Store) -> StreamJob:
    """Maintain the defect counts and defect rate of raw lines for each week of ``loaded_date``."""
    defects = {
        "incomplete": any_blank(LINE_COLUMNS),
        "non_numeric": NON_NUMERIC,
        "non_positive": NON_POSITIVE,
    }
    agg_exprs = {
        "total_rows": "count(*)",
        **{f"{defect}_rows": f"count_if({defect})" for defect in defects},
        "defect_rows": f"count_if({any_of(defects)})",
    }
    flagged_df = staged_df.selectExpr(
        f"{week_start('loaded_date')} AS week_start", *alias_expressions(defects)
    )
    rate = percent("defect_rows", "total_rows", precision=5)
    weekly_df = (
        flagged_df.groupBy("week_start")
        .agg(*columns(agg_exprs))
        .selectExpr("*", f"{rate} AS defect_rate_pct")
    )
    return StreamJob(
        weekly_df,
        store,
        lambda draft, df: draft.replace(WEEKLY_QUALITY, df),
        output_mode="complete",
    )
