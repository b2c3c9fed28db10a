"""Full loads of the retail warehouse.

Loads follow the write-audit-publish pattern: new rows are written to a draft of the store and validated there.
The published tables are replaced only if every check passes, and all tables in a load are replaced atomically.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillfare.functions.dates import load_timestamp
from tillfare.operators.constraints import enforce_checks, write_with_validation
from tillfare.operators.numbering import add_row_numbers
from tillfare.plans.retail import cleaning, validation, views
from tillfare.plans.retail.audits import staging_audit
from tillfare.plans.retail.quarantine import (
    QUARANTINE,
    reconcile_row_counts,
    left_out_rows,
)
from tillfare.plans.retail.reports import kpi_summary
from tillfare.plans.retail.schema import (
    APPLIED_CHANGES,
    CLEANED_DETAILS,
    CLEANED_ORDERS,
    LINE_COLUMNS,
    Staging,
)
from tillfare.session import run_concurrently
from tillfare.sources.catalog import Table
from tillfare.sources.scratch import Workspace
from tillfare.sources.store import Draft, Snapshot, Store

STAGING_AUDIT = "staging_audit"
POST_LOAD_VALIDATION = "post_load_validation"


def _add_load_timestamp(table: Table, df: DataFrame, loaded_at: str) -> DataFrame:
    return table.conform(df.selectExpr("*", f"{loaded_at} AS etl_loaded_at"))


def _add_detail_ids(materialized_lines: DataFrame, loaded_at: str) -> DataFrame:
    return _add_load_timestamp(
        CLEANED_DETAILS, add_row_numbers(materialized_lines, "detail_id"), loaded_at
    )


def build_clean_tables(
    staging: Staging, workspace: Workspace, at: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``cleaned_orders`` and ``cleaned_details``, for jobs that handle their own writes."""
    loaded_at = load_timestamp(at)
    orders, lines = cleaning.materialize_clean(staging, workspace)
    return _add_load_timestamp(CLEANED_ORDERS, orders, loaded_at), _add_detail_ids(
        lines, loaded_at
    )


def _write_orders(
    draft: Draft,
    staged_orders: DataFrame,
    loaded_at: str,
    table_name: str = CLEANED_ORDERS.name,
) -> DataFrame:
    # Reset the applied-changes log: no change requests have been applied to orders reloaded from staging.
    draft.tables.pop(APPLIED_CHANGES, None)
    orders = _add_load_timestamp(
        CLEANED_ORDERS, cleaning.clean_orders(staged_orders), loaded_at
    )
    return write_with_validation(
        orders, CLEANED_ORDERS, partial(draft.replace, table_name)
    )


def _write_lines(
    draft: Draft, numbered_lines: DataFrame, table_name: str = CLEANED_DETAILS.name
) -> DataFrame:
    return write_with_validation(
        numbered_lines, CLEANED_DETAILS, partial(draft.replace, table_name)
    )


def write_and_join_clean_tables(
    draft: Draft,
    staging: Staging,
    table_names: tuple[str, str],
    order_columns: Sequence[str],
    at: datetime | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`write_clean_tables`, but also return the numbered lines joined with their ``order_columns``.

    Cleaning already joins lines to orders, so this adds no shuffle. The joined rows are valid for the draft's lifetime.
    """
    (orders_name, lines_name), loaded_at = table_names, load_timestamp(at)
    orders = _write_orders(draft, staging.orders, loaded_at, orders_name)
    valid_lines = draft.work.materialize(
        cleaning.clean_lines(staging.lines, orders, *order_columns)
    )
    joined = add_row_numbers(valid_lines, "detail_id")
    return (
        orders,
        _write_lines(
            draft, _add_load_timestamp(CLEANED_DETAILS, joined, loaded_at), lines_name
        ),
        joined,
    )


def write_clean_tables(
    draft: Draft,
    staging: Staging,
    at: datetime | None = None,
    table_names: tuple[str, str] = (CLEANED_ORDERS.name, CLEANED_DETAILS.name),
) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned orders and numbered lines to a draft under ``table_names`` and return the written tables."""
    orders, lines, _ = write_and_join_clean_tables(draft, staging, table_names, (), at)
    return orders, lines


def load_orders(
    staged_orders: DataFrame,
    store: Store,
    strict: bool = False,
    at: datetime | None = None,
) -> None:
    """Replace ``cleaned_orders``. ``strict`` fails on a bad date or overlong text instead of dropping it."""
    if strict:
        validation.validate_staged_orders(staged_orders)
    with store.update() as draft:
        validation.enforce_order_key(
            _write_orders(draft, staged_orders, load_timestamp(at))
        )


def load_clean_tables(
    staging: Staging, store: Store, strict: bool = False, at: datetime | None = None
) -> None:
    """Replace ``cleaned_orders`` and ``cleaned_details``. With ``strict``, fail on values that violate the schema."""
    if strict:
        validation.validate_staged_orders(staging.orders)
        validation.validate_staged_lines(staging.lines)
    with store.update() as draft:
        validation.enforce_keys(*write_clean_tables(draft, staging, at))


def _write_quarantine(
    draft: Draft, staging: Staging, orders: DataFrame, flagged_lines: DataFrame
) -> None:
    """Write the quarantine table to a draft; fail unless valid and quarantined row counts reconcile with staging."""
    quarantine = draft.replace(
        QUARANTINE.name,
        QUARANTINE.conform(left_out_rows(staging.orders, flagged_lines)),
    )
    enforce_checks(
        reconcile_row_counts(staging, orders, flagged_lines.filter("kept"), quarantine)
    )


def load_quarantine(staging: Staging, store: Store) -> None:
    """Replace only the ``quarantine`` table, without loading the clean tables."""
    with store.update() as draft:
        orders = draft.work.materialize(
            cleaning.clean_orders(staging.orders).select("order_id")
        )
        flagged_lines = draft.work.materialize(
            cleaning.validate_lines(staging.lines, orders).drop(*LINE_COLUMNS)
        )
        _write_quarantine(draft, staging, orders, flagged_lines)


def publish(snapshot: Snapshot, schema: str) -> None:
    """Register a snapshot's clean tables, quarantine table and dashboard views in a catalog schema for SQL clients."""
    orders_table = CLEANED_ORDERS.publish(snapshot, schema)
    lines_table = CLEANED_DETAILS.publish(snapshot, schema)
    views.publish_views(snapshot.spark, schema, orders_table, lines_table)
    if QUARANTINE.name in snapshot:
        QUARANTINE.publish(snapshot, schema)


def _write_validated_lines(
    draft: Draft, staging: Staging, orders: DataFrame, numbered_lines: DataFrame
) -> DataFrame:
    lines = _write_lines(draft, numbered_lines)
    run_concurrently(
        draft.spark,
        lambda: validation.enforce_keys(orders, lines),
        lambda: draft.replace(
            POST_LOAD_VALIDATION,
            validation.post_load_validation(staging, orders, lines),
        ),
    )
    return lines


def rebuild(
    staging: Staging,
    store: Store,
    schema: str,
    strict: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Rebuild the warehouse from staging and return its KPI summary.

    The staging audit is committed first, in a separate update, so it is available for diagnosing a failed load.
    """
    loaded_at = load_timestamp(at)
    with store.update() as draft:
        draft.replace(STAGING_AUDIT, staging_audit(staging))
    if strict:
        validation.validate_staged_orders(staging.orders)
        validation.validate_staged_lines(staging.lines)

    with store.update() as draft:
        orders = _write_orders(draft, staging.orders, loaded_at)
        flagged_lines = draft.work.materialize(
            cleaning.validate_lines(staging.lines, orders), split_by="kept"
        )
        lines, _ = run_concurrently(
            store.spark,
            lambda: _write_validated_lines(
                draft,
                staging,
                orders,
                _add_detail_ids(flagged_lines.filter("kept"), loaded_at),
            ),
            lambda: _write_quarantine(draft, staging, orders, flagged_lines),
        )
    publish(store.snapshot(), schema)
    return kpi_summary(orders, lines)
