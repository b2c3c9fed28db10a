"""Daily pipeline from delivered CSV files to monthly KPIs: stage, archive, clean, merge, refresh and log.

Each run is one atomic commit, so the summary is always consistent with the deliveries loaded so far, and a failure
loses at most one run. Files may arrive out of order, even for a day that was loaded long ago: every order referenced
by a run's files is recomputed from all its staged records. Only the affected order range partitions are read.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tillfare.functions.dates import load_timestamp
from tillfare.functions.numbers import percent
from tillfare.functions.sql import literal, alias_expressions
from tillfare.operators.dedupe import first_per_key
from tillfare.operators.incremental import (
    split_into_runs,
    filter_new_rows,
    get_partition_values,
)
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.profiling import row_counts
from tillfare.plans.inbox.deliveries import (
    ARCHIVE,
    DELIVERIES,
    StagedChanges,
    retail_deliveries,
    stage_deliveries,
)
from tillfare.plans.inbox.retail_staging import RAGGED_RECORDS
from tillfare.plans.retail import cleaning
from tillfare.plans.retail.loads import (
    BOOKED_LINES,
    ORDER_RANGE_PARTITION,
    ORDERS,
    WAITING_LINES,
    update_monthly_kpi,
    get_order_ranges,
    filter_unseen_lines,
)
from tillfare.plans.retail.schema import STG_DETAILS, STG_ORDERS
from tillfare.session import run_concurrently
from tillfare.sources.store import Draft, Store

REJECTED_ROWS = "rejected_rows"
RUN_LOG = "run_log"


def _get_current_order_versions(
    draft: Draft, affected_ids: DataFrame, partitions: set[str]
) -> DataFrame:
    """Return each affected order from the latest batch in which it passes cleaning, or with null values if none."""
    order_keys = draft.work.materialize(
        affected_ids.selectExpr(f"{cleaning.ORDER_KEY} AS order_key").distinct()
    )
    staged_df = draft.read(STG_ORDERS, partitions).selectExpr(
        "*", f"{cleaning.ORDER_KEY} AS order_key"
    )
    valid_df = cleaning.clean_orders(
        join_many_to_one(staged_df, order_keys, ["order_key"], "left_semi"),
        per=["loaded_date"],
    )
    latest_df = first_per_key(valid_df, ["order_id"], ["loaded_date DESC"])
    return draft.work.materialize(
        order_keys.toDF("order_id").dropna().join(latest_df, "order_id", "left")
    )


def _merge_clean_tables(
    draft: Draft, versions: DataFrame, new_lines: DataFrame, partitions: set[str]
) -> None:
    """Upsert valid orders, delete invalidated ones, and book the new and waiting lines that have a matching order."""
    orders = versions.filter("order_date IS NOT NULL")
    pending_lines = draft.plus_stored(WAITING_LINES, new_lines, partitions)
    if ORDERS in draft:
        existing_orders = draft.read(ORDERS, partitions)
        orders = existing_orders.join(versions, "order_id", "left_anti").unionByName(
            orders
        )
        # A late-arriving file can invalidate an order's only valid batch. Its booked lines then go back to waiting.
        if not existing_orders.join(
            versions.filter("order_date IS NULL"), "order_id", "left_semi"
        ).isEmpty():
            pending_lines = draft.plus_stored(BOOKED_LINES, pending_lines, partitions)
            draft.replace_partitions(
                BOOKED_LINES,
                pending_lines.filter("false"),
                ORDER_RANGE_PARTITION,
                partitions,
            )
    draft.replace_partitions(ORDERS, orders, ORDER_RANGE_PARTITION, partitions)

    order_lookup = draft.read(ORDERS, partitions).selectExpr(
        "order_id", "true AS has_order"
    )
    joined_df = draft.work.materialize(
        join_many_to_one(pending_lines, order_lookup, ["order_id"], "left")
    )
    matched_df, unmatched_df = (
        joined_df.filter(f"has_order IS {state}").drop("has_order")
        for state in ("TRUE", "NULL")
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(BOOKED_LINES, matched_df, ORDER_RANGE_PARTITION),
        lambda: draft.replace_partitions(
            WAITING_LINES, unmatched_df, ORDER_RANGE_PARTITION, partitions
        ),
    )


def _write_rejects_and_run_log(
    draft: Draft, staged: StagedChanges, load_time: datetime | None
) -> None:
    reject_exprs = {
        STG_ORDERS: (cleaning.ORDER_REJECT_REASON, cleaning.RAW_ORDER_ARRAY),
        STG_DETAILS: (cleaning.LINE_REJECT_REASON, cleaning.RAW_LINE_ARRAY),
    }
    orders, lines = (
        staged.added[table].selectExpr(
            f"{literal(table)} AS table_name",
            f"{reason} AS reason",
            f"{raw_values} AS cells",
        )
        for table, (reason, raw_values) in reject_exprs.items()
    )
    run_expr = f"{draft.version + 1} AS run"
    rejected_df = (
        orders.union(lines).filter("reason IS NOT NULL").selectExpr(run_expr, "*")
    )
    metric_sources = {
        "deliveries": staged.added[DELIVERIES],
        "new_files": staged.added[ARCHIVE],
        "order_rows": staged.added[STG_ORDERS],
        "line_rows": staged.added[STG_DETAILS],
        "ragged_records": staged.added[RAGGED_RECORDS],
        "rejected_rows": draft.append(REJECTED_ROWS, rejected_df),
    }
    pivot_exprs = {
        name: f"sum(IF(name = '{name}', rows, 0))" for name in metric_sources
    }
    counts = (
        row_counts(metric_sources)
        .toDF("name", "rows")
        .selectExpr(*alias_expressions(pivot_exprs))
    )
    error_rate = percent(
        "ragged_records + rejected_rows",
        "order_rows + line_rows + ragged_records",
        precision=5,
    )
    log_entry = counts.selectExpr(
        run_expr,
        f"{load_timestamp(load_time)} AS logged_at",
        "*",
        f"{error_rate} AS error_rate_pct",
    )
    draft.append(RUN_LOG, log_entry)


def _process_deliveries(
    draft: Draft, deliveries: DataFrame, load_time: datetime | None
) -> None:
    staged = stage_deliveries(draft, draft.work.materialize(deliveries))
    affected_ids, lines = (
        staged.added[STG_ORDERS].select("order_id"),
        staged.added[STG_DETAILS],
    )
    if staged.restamped:
        affected_ids = affected_ids.union(
            staged.restamped[STG_ORDERS].select("order_id")
        )
    partitions = get_order_ranges(affected_ids.union(lines.select("order_id")))
    unseen_lines = filter_unseen_lines(
        draft, lines, partitions, BOOKED_LINES, WAITING_LINES
    ).drop("received_date")
    versions, new_lines, _ = run_concurrently(
        draft.spark,
        lambda: _get_current_order_versions(draft, affected_ids, partitions),
        lambda: draft.work.materialize(unseen_lines),
        lambda: _write_rejects_and_run_log(draft, staged, load_time),
    )
    run_concurrently(
        draft.spark,
        lambda: _merge_clean_tables(draft, versions, new_lines, partitions),
        lambda: update_monthly_kpi(
            draft,
            versions.selectExpr("*", f"{draft.version} AS version"),
            new_lines,
            partitions,
        ),
    )


def load_deliveries(
    inbox: DataFrame, store: Store, num_runs: int = 1, load_time: datetime | None = None
) -> None:
    """Incrementally load new retail deliveries from the inbox, splitting their dates across ``num_runs`` runs."""
    pending_df = filter_new_rows(
        store.snapshot(), DELIVERIES, retail_deliveries(inbox), ["file_id"]
    )
    date_filters = [
        f"loaded_date BETWEEN '{dates[0]}' AND '{dates[-1]}'"
        for dates in split_into_runs(
            get_partition_values(pending_df, "loaded_date"), num_runs
        )
    ]
    # The first run creates the tables even if there are no deliveries.
    if not date_filters and not store.snapshot().version:
        date_filters = ["false"]
    for date_filter in date_filters:
        with store.update() as draft:
            _process_deliveries(draft, pending_df.filter(date_filter), load_time)
