"""Streaming jobs for orders: upserts, and alerts for orphan lines whose order is missing or late."""

from datetime import date

from pyspark.sql import DataFrame

from tillfare.functions.sql import columns, alias_expressions
from tillfare.functions.text import is_blank
from tillfare.operators.dedupe import first_per_key
from tillfare.operators.incremental import upsert
from tillfare.plans.retail.cleaning import (
    RAW_ORDER_ARRAY,
    ORDER_REJECT_REASON,
    ORDER_KEY,
    CLEAN_ORDER_EXPRS,
)
from tillfare.plans.retail.loads import ORDER_RANGE_PARTITION
from tillfare.session import run_concurrently
from tillfare.sources.store import Draft, Store
from tillfare.streaming.job import StreamJob

ORDERS = "orders"
QUARANTINE = "quarantine"
ORPHAN_ALERTS = "orphan_alerts"


def _newest(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["order_id"], ["loaded_date DESC", "cells"])


def order_upsert(staged_df: DataFrame, store: Store) -> StreamJob:
    """Upsert the latest valid version of each order. The raw ``cells`` are stored as a tiebreaker."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        cells_expr = f"{RAW_ORDER_ARRAY} AS cells"
        valid_df = batch_df.filter("reason IS NULL").selectExpr(
            *alias_expressions(CLEAN_ORDER_EXPRS), "loaded_date", cells_expr
        )
        invalid_df = batch_df.filter("reason IS NOT NULL").selectExpr(
            "reason", cells_expr, "loaded_date"
        )
        run_concurrently(
            draft.spark,
            lambda: upsert(draft, ORDERS, valid_df, _newest, ORDER_RANGE_PARTITION),
            lambda: draft.append(QUARANTINE, invalid_df),
        )

    return StreamJob(
        staged_df.selectExpr("*", f"{ORDER_REJECT_REASON} AS reason"),
        store,
        process_batch,
    )


def current_orders(store: Store) -> DataFrame:
    """Return the orders maintained by :func:`order_upsert`."""
    return store.read(ORDERS).drop("cells")


def orphan_alerts(
    staged_lines_df: DataFrame,
    staged_orders_df: DataFrame,
    store: Store,
    grace_days: int = 7,
) -> StreamJob:
    """Track lines whose order has not arrived within ``grace_days`` of the line's load date.

    A stream-stream join would keep every line in state and send all lines of a large order to one task. Instead,
    a single aggregation keeps the earliest arrival per order ID and the line count per order ID and load date.
    Each line updates both state entries, so every micro-batch emits all that is needed to evaluate its lines.
    """
    has_id = f"NOT {is_blank('order_id')}"
    order_id_expr = f"{ORDER_KEY} AS order_id"
    lines_df = staged_lines_df.filter(has_id).selectExpr(
        order_id_expr, "explode(array(loaded_date, NULL)) AS loaded_date"
    )
    orders_df = staged_orders_df.filter(has_id).selectExpr(
        order_id_expr, "loaded_date AS arrival"
    )
    state_aggs = {"line_rows": "count(*)", "order_loaded_date": "min(arrival)"}
    events_df = lines_df.unionByName(orders_df, allowMissingColumns=True)
    state_df = events_df.groupBy("order_id", "loaded_date").agg(*columns(state_aggs))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        arrivals_df = batch_df.filter("loaded_date IS NULL").selectExpr(
            "order_id", "order_loaded_date AS arrival"
        )
        line_counts_df = draft.plus_stored(
            ORPHAN_ALERTS, batch_df.filter("loaded_date IS NOT NULL")
        )
        alert_aggs = {
            "line_rows": "max(line_rows)",
            "order_loaded_date": "min(least(order_loaded_date, arrival))",
            "deadline": f"date_add(loaded_date, {grace_days})",
        }
        candidates_df = (
            line_counts_df.join(arrivals_df, "order_id", "left")
            .groupBy("order_id", "loaded_date")
            .agg(*columns(alert_aggs))
        )
        draft.replace(
            ORPHAN_ALERTS,
            candidates_df.filter(
                "order_loaded_date IS NULL OR order_loaded_date > deadline"
            ),
        )

    return StreamJob(state_df, store, process_batch)


def overdue_lines(store: Store, as_of_date: date | None = None) -> DataFrame:
    """Return the alerts whose deadline is before ``as_of_date``, or all alerts if no date is given."""
    alerts_df = store.read(ORPHAN_ALERTS)
    return (
        alerts_df.filter(f"deadline < DATE'{as_of_date}'") if as_of_date else alerts_df
    ).drop("deadline")
