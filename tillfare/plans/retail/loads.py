"""Daily incremental loads of the retail tables.

Each job processes the batches not yet loaded into its store, split across the requested number of ``runs``. Loads
are idempotent and resumable: the result is the same however batches are split, interrupted or resubmitted.

Order numbers increase over time, so the tables are partitioned by order number range. A run reads only the
partitions affected by its batches, so its cost does not grow with the history.
"""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tillfare.functions.dates import load_timestamp, year_month
from tillfare.functions.numbers import percent
from tillfare.functions.sql import columns, alias_expressions
from tillfare.functions.text import fingerprint, is_blank
from tillfare.operators.dedupe import (
    count_duplicates,
    first_per_key,
    aggregate_duplicates,
)
from tillfare.operators.incremental import (
    load_pending_batches,
    upsert,
    filter_new_rows,
    get_partition_values,
)
from tillfare.operators.joins import TASK_COLUMN, Placement, join_many_to_one
from tillfare.plans.retail import cleaning
from tillfare.plans.retail.definitions import SUBTOTALS
from tillfare.plans.retail.schema import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    STG_DETAILS,
    STG_ORDERS,
    Staging,
)
from tillfare.plans.retail.views import MONTHLY_KPI
from tillfare.sources.store import Draft, Snapshot, Store

ORDERS = "orders"
BOOKED_LINES = "booked_lines"
WAITING_LINES = "waiting_lines"
SEEN_LINES = "seen_lines"
ORDER_LEDGER = "order_ledger"
KPI_BY_MONTH = "monthly_kpi"
LOAD_LOG = "load_log"

# Each range spans one million order numbers, and the modulo bounds the partition count despite outlier IDs. Padding
# and case are ignored, so staged IDs map to the same partition as cleaned ones.
ORDER_RANGE_PARTITION = "coalesce(try_cast(regexp_substr(order_id, '[0-9]{1,18}') AS bigint) DIV 1000000 % 10000, 0)"

_LEDGER_PARTITION = f"""concat({ORDER_RANGE_PARTITION}, '_', coalesce({year_month("order_date")}, 'waiting'))"""
_LINE_FINGERPRINT = fingerprint(LINE_COLUMNS)


def get_order_ranges(df: DataFrame) -> set[str]:
    """Return the distinct ``ORDER_RANGE_PARTITION`` values for the order IDs in ``df``."""
    return get_partition_values(df, ORDER_RANGE_PARTITION)


def _clean_orders_per_batch(staged: DataFrame) -> DataFrame:
    return cleaning.clean_orders(staged, per=["loaded_date"])


def _append_orders(draft: Draft, staged: DataFrame) -> None:
    earliest_df = first_per_key(
        _clean_orders_per_batch(staged), ["order_id"], ["loaded_date"]
    )
    new_orders_df = filter_new_rows(
        draft, ORDERS, earliest_df, ["order_id"], get_order_ranges(staged)
    )
    draft.append(ORDERS, new_orders_df, ORDER_RANGE_PARTITION)


def append_new_orders(staged: DataFrame, store: Store, runs: int = 1) -> None:
    """Insert orders whose ID is not yet in the store. Existing orders are never updated."""
    load_pending_batches(store, {STG_ORDERS: staged}, _append_orders, runs)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    agg_exprs = {
        "latest": f"max_by(struct({', '.join(ORDER_COLUMNS[1:])}), last_loaded_date)",
        "first_loaded_date": "min(first_loaded_date)",
        "last_loaded_date": "max(last_loaded_date)",
    }
    merged_df = versions.groupBy("order_id").agg(*columns(agg_exprs))
    return merged_df.select(
        "order_id", "latest.*", "first_loaded_date", "last_loaded_date"
    )


def upsert_orders(staged: DataFrame, store: Store, runs: int = 1) -> None:
    """Insert new orders and update corrected ones, rewriting only the affected partitions."""

    def upsert_batches(draft: Draft, batches_df: DataFrame) -> None:
        date_exprs = alias_expressions(
            {"first_loaded_date": "loaded_date", "last_loaded_date": "loaded_date"}
        )
        versions = _clean_orders_per_batch(batches_df).selectExpr(
            *ORDER_COLUMNS, *date_exprs
        )
        upsert(draft, ORDERS, versions, _get_latest_versions, ORDER_RANGE_PARTITION)

    load_pending_batches(store, {STG_ORDERS: staged}, upsert_batches, runs)


def _plan_order_placement(
    snapshot: Snapshot, staged: DataFrame, order_ranges: set[str], *tables: str
) -> Placement:
    """Plan a per-range partitioning that co-locates staged lines with their duplicates and their order's stored rows."""
    source_dfs = [
        staged,
        *(snapshot.read(table, order_ranges) for table in tables if table in snapshot),
    ]
    order_ids_df = reduce(DataFrame.union, [df.select("order_id") for df in source_dfs])
    return Placement.plan(
        order_ids_df, cleaning.ORDER_KEY, _LINE_FINGERPRINT, ORDER_RANGE_PARTITION
    )


def _get_stored_placement(placement: Placement) -> Placement:
    return replace(placement, key="order_id", identity="fingerprint")


def _filter_unseen_with_placement(
    snapshot: Snapshot,
    staged: DataFrame,
    order_ranges: set[str],
    placement: Placement,
    *tables: str,
) -> DataFrame:
    deduplicated_df = aggregate_duplicates(
        staged, LINE_COLUMNS, {"loaded_date": "min(loaded_date)"}, placement
    )
    valid_df = deduplicated_df.filter(
        f"IF({cleaning.LINE_REJECT_REASON} IS NULL, loaded_date, NULL) IS NOT NULL"
    )
    column_exprs = cleaning.CLEAN_LINE_EXPRS | {
        "received_date": "loaded_date",
        "fingerprint": _LINE_FINGERPRINT,
    }
    lines = valid_df.selectExpr(*alias_expressions(column_exprs), TASK_COLUMN)
    for table in tables:
        lines = filter_new_rows(
            snapshot,
            table,
            lines,
            ["fingerprint"],
            order_ranges,
            _get_stored_placement(placement),
        )
    return lines


def filter_unseen_lines(
    snapshot: Snapshot, staged: DataFrame, order_ranges: set[str], *tables: str
) -> DataFrame:
    """Return the deduplicated valid lines whose raw-text ``fingerprint`` is not in any of the given tables."""
    placement = _plan_order_placement(snapshot, staged, order_ranges, *tables)
    return _filter_unseen_with_placement(
        snapshot, staged, order_ranges, placement, *tables
    ).drop(TASK_COLUMN)


def _append_lines(
    draft: Draft, staged_orders: DataFrame, staged_lines: DataFrame
) -> None:
    """Deduplicate lines, join them to their orders and write them, shuffling each line only once."""
    _append_orders(draft, staged_orders)
    order_ranges = get_order_ranges(
        staged_orders.select("order_id").union(staged_lines.select("order_id"))
    )
    placement = _plan_order_placement(
        draft, staged_lines, order_ranges, BOOKED_LINES, WAITING_LINES, ORDERS
    )
    candidate_dfs = [
        _filter_unseen_with_placement(
            draft, staged_lines, order_ranges, placement, BOOKED_LINES, WAITING_LINES
        )
    ]
    if WAITING_LINES in draft:
        candidate_dfs.append(
            placement.send(
                _get_stored_placement(placement).label(
                    draft.read(WAITING_LINES, order_ranges)
                )
            )
        )
    load_dates_df = draft.read(ORDERS, order_ranges).select("order_id", "loaded_date")
    joined_dfs = [
        join_many_to_one(df, load_dates_df, ["order_id"], "left", placement=placement)
        for df in candidate_dfs
    ]
    date_exprs = (
        "received_date",
        "IF(loaded_date IS NULL, NULL, greatest(received_date, loaded_date)) AS booked_date",
    )
    lines = reduce(
        DataFrame.union,
        [df.selectExpr(*LINE_COLUMNS, *date_exprs, "fingerprint") for df in joined_dfs],
    )
    unmatched_df = draft.append_where(
        BOOKED_LINES, lines, ORDER_RANGE_PARTITION, "booked_date IS NOT NULL"
    )
    draft.replace_partitions(
        WAITING_LINES, unmatched_df, ORDER_RANGE_PARTITION, order_ranges
    )


def append_lines(staging: Staging, store: Store, runs: int = 1) -> None:
    """Append new lines whose order exists. Unmatched lines go to ``WAITING_LINES`` and are retried on later loads."""
    load_pending_batches(store, staging.by_name(), _append_lines, runs)


def received_lines(snapshot: Snapshot) -> DataFrame:
    """Return all lines ingested by :func:`append_lines`; unmatched lines have a null ``booked_date``."""
    return (
        snapshot.read(BOOKED_LINES)
        .unionByName(snapshot.read(WAITING_LINES))
        .drop("fingerprint")
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger entries into one row per order, keeping the latest version and summing the line totals."""
    latest_version_aggs = {
        "order_date": "max_by(order_date, version)",
        "customer_name": "max_by(customer_name, version)",
        "version": "max(version)",
    }
    return entries.groupBy("order_id").agg(*columns(latest_version_aggs | SUBTOTALS))


def update_monthly_kpi(
    draft: Draft, versions: DataFrame, new_lines: DataFrame, order_ranges: set[str]
) -> None:
    """Upsert orders and lines in the given ranges into the ledger and recompute KPIs for the affected months.

    The highest ``version`` of each order takes precedence. A version with a null date removes the order from the KPIs.
    """

    def read_ledger_partitions(key_index: int, key_values: set[str]) -> DataFrame:
        partitions = {
            partition
            for partition in draft.partitions(ORDER_LEDGER)
            if partition.split("_")[key_index] in key_values
        }
        return draft.read(ORDER_LEDGER, partitions)

    def find_existing_entries(incoming_df: DataFrame) -> DataFrame:
        return read_ledger_partitions(0, order_ranges).join(
            incoming_df, "order_id", "left_semi"
        )

    entries = versions.select("order_id", "order_date", "customer_name", "version")
    entries = entries.unionByName(
        new_lines.select("order_id", *SUBTOTALS), allowMissingColumns=True
    )
    affected_partitions = upsert(
        draft,
        ORDER_LEDGER,
        entries,
        _merge_ledger_entries,
        _LEDGER_PARTITION,
        find_existing_entries,
    )

    # Distinct counts are not additive, so recompute the affected months from order totals rather than lines.
    affected_months = {partition.split("_")[1] for partition in affected_partitions} - {
        "waiting"
    }
    order_totals_df = read_ledger_partitions(1, affected_months).filter(
        "quantity IS NOT NULL"
    )
    draft.replace_partitions(
        KPI_BY_MONTH,
        MONTHLY_KPI.over(order_totals=order_totals_df),
        "year_month",
        affected_months,
    )


def _refresh_kpi(
    draft: Draft, staged_orders: DataFrame, staged_lines: DataFrame
) -> None:
    order_ranges = get_order_ranges(
        staged_orders.select("order_id").union(staged_lines.select("order_id"))
    )
    new_lines = filter_unseen_lines(
        draft, staged_lines, order_ranges, SEEN_LINES
    ).select("fingerprint", "order_id", *SUBTOTALS)
    versions = _clean_orders_per_batch(staged_orders).withColumnRenamed(
        "loaded_date", "version"
    )
    update_monthly_kpi(
        draft,
        versions,
        draft.append(SEEN_LINES, new_lines, ORDER_RANGE_PARTITION),
        order_ranges,
    )


def refresh_monthly_kpi(staging: Staging, store: Store, runs: int = 1) -> None:
    """Incrementally refresh the stored monthly KPIs, rewriting the months that gain or lose orders or lines."""
    load_pending_batches(store, staging.by_name(), _refresh_kpi, runs)


def batch_statistics(staging: Staging) -> DataFrame:
    """Count each batch's staged, duplicate, rejected and accepted rows, validating every batch independently."""
    is_blank_id = is_blank("order_id")
    deduplicated_orders_df = cleaning.deduplicate_orders(
        staging.orders.filter(f"NOT {is_blank_id}"), per=["loaded_date"]
    )
    line_counts_df = count_duplicates(staging.lines, [*LINE_COLUMNS, "loaded_date"])

    def select_row_stats(
        df: DataFrame, table: str, staged: str, evaluated: str, accepted: str
    ) -> DataFrame:
        stat_exprs = {"staged": staged, "judged": evaluated, "accepted": accepted}
        return df.selectExpr(
            f"'{table}' AS table_name", "loaded_date", *alias_expressions(stat_exprs)
        )

    agg_exprs = {
        "staged_rows": "sum(staged)",
        "duplicate_rows": "sum(staged) - count_if(judged)",
        "rejected_rows": "count_if(judged AND NOT accepted)",
        "accepted_rows": "count_if(accepted)",
    }
    batch_stats_df = (
        select_row_stats(
            staging.orders,
            STG_ORDERS,
            staged="1L",
            evaluated=is_blank_id,
            accepted="false",
        )
        .union(
            select_row_stats(
                deduplicated_orders_df,
                STG_ORDERS,
                staged="0L",
                evaluated="true",
                accepted=f"{cleaning.ORDER_REJECT_REASON} IS NULL",
            )
        )
        .union(
            select_row_stats(
                line_counts_df,
                STG_DETAILS,
                staged="copies",
                evaluated="true",
                accepted=f"{cleaning.LINE_REJECT_REASON} IS NULL",
            )
        )
        .groupBy("table_name", "loaded_date")
        .agg(*columns(agg_exprs))
    )
    return batch_stats_df.selectExpr(
        "*", f"{percent('rejected_rows', 'staged_rows', precision=5)} AS error_rate_pct"
    )


def log_loads(
    staging: Staging, store: Store, runs: int = 1, at: datetime | None = None
) -> None:
    """Append statistics to the load log for every batch that has not been logged yet."""

    def log_batches(draft: Draft, orders: DataFrame, lines: DataFrame) -> None:
        batch_stats_df = batch_statistics(Staging(orders, lines))
        draft.append(
            LOAD_LOG,
            batch_stats_df.selectExpr("*", f"{load_timestamp(at)} AS logged_at"),
        )

    load_pending_batches(store, staging.by_name(), log_batches, runs)
