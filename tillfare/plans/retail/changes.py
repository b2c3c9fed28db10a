"""Order deletes and rekeys (id changes) that cascade to the order lines.

Each request is recorded in the same commit that applies it, so replaying requests is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillfare.functions.labels import first_matching_label
from tillfare.functions.sql import columns
from tillfare.functions.text import standard_id
from tillfare.operators.chains import resolve_chains
from tillfare.operators.dedupe import first_per_key
from tillfare.operators.incremental import filter_new_rows
from tillfare.operators.joins import join_many_to_one
from tillfare.plans.retail.schema import (
    APPLIED_CHANGES,
    CLEANED_DETAILS,
    CLEANED_ORDERS,
)
from tillfare.session import run_concurrently
from tillfare.sources.scratch import Workspace
from tillfare.sources.store import Draft, Store

ACCEPTED_REKEYS = "accepted_rekeys"
REJECTED_REKEYS = "refused_rekeys"

_MAX_ID_LENGTH = CLEANED_ORDERS.max_lengths["order_id"]
_IS_VALID_REKEY = (
    f"(length(order_id) BETWEEN 1 AND {_MAX_ID_LENGTH} AND length(new_order_id) BETWEEN 1 AND {_MAX_ID_LENGTH}"
    " AND order_id <> new_order_id)"
)


def _filter_requests(changes_df: DataFrame, change_type: str) -> DataFrame:
    id_exprs = [
        f"{standard_id(name)} AS {name}" for name in ("order_id", "new_order_id")
    ]
    return changes_df.filter(f"change_type = '{change_type}'").selectExpr(
        "change_id", *id_exprs, "requested_at"
    )


def get_latest_valid_rekeys(changes_df: DataFrame) -> DataFrame:
    """Return the latest well-formed rekey request for each order id."""
    valid_df = _filter_requests(changes_df, "rekey").filter(_IS_VALID_REKEY)
    return first_per_key(
        valid_df, ["order_id"], ["requested_at DESC", "change_id DESC"]
    )


def rekey_chains(changes_df: DataFrame) -> DataFrame:
    """Resolve each rekeyed id transitively to its final id, and flag cycles."""
    edges_df = get_latest_valid_rekeys(changes_df).selectExpr(
        "order_id AS source", "new_order_id AS target"
    )
    return resolve_chains(edges_df).toDF(
        "order_id", "final_order_id", "hops", "in_loop"
    )


def validate_rekeys(
    changes_df: DataFrame, orders_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return every rekey request with its rejection ``reason``, which is null for accepted requests."""
    existing_ids_df = orders_df.selectExpr("order_id", "true AS is_order")
    latest_rekeys_df = get_latest_valid_rekeys(changes_df).join(
        existing_ids_df, "order_id", "left"
    )
    # Many requests may target the same id, so aggregate by new_order_id before joining on it to avoid skew.
    request_counts_df = latest_rekeys_df.groupBy("new_order_id").agg(
        expr("count(is_order) AS claims")
    )
    target_ids_df = request_counts_df.join(
        existing_ids_df.toDF("new_order_id", "is_taken"), "new_order_id", "left"
    )
    conflicts_df = workspace.materialize(target_ids_df.filter("is_taken OR claims > 1"))
    validation_expr = first_matching_label(
        {
            "unknown_order": "is_order IS NULL",
            "id_taken": "is_taken",
            "id_contested": "claims > 1",
        }
    )
    validation_df = join_many_to_one(
        latest_rekeys_df, conflicts_df, ["new_order_id"], "left"
    ).selectExpr("change_id", "true AS counts", f"{validation_expr} AS verdict")

    requests_df = _filter_requests(changes_df, "rekey")
    reason_expr = f"CASE WHEN counts THEN verdict WHEN {_IS_VALID_REKEY} THEN 'superseded' ELSE 'malformed' END"
    return requests_df.join(validation_df, "change_id", "left").selectExpr(
        *requests_df.columns, f"{reason_expr} AS reason"
    )


def _rewrite_orders_and_lines(
    draft: Draft, transform: Callable[[DataFrame], DataFrame]
) -> None:
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            CLEANED_DETAILS.name, transform(draft.read(CLEANED_DETAILS.name))
        ),
        lambda: draft.replace(
            CLEANED_ORDERS.name, transform(draft.read(CLEANED_ORDERS.name))
        ),
    )


def _consume_pending_requests(
    draft: Draft, changes_df: DataFrame, change_type: str
) -> DataFrame:
    """Return the unapplied requests of the given type and mark them as applied in the draft."""
    requests_df = changes_df.filter(f"change_type = '{change_type}'")
    return draft.append(
        APPLIED_CHANGES,
        filter_new_rows(draft, APPLIED_CHANGES, requests_df, ["change_id"]),
    )


def _apply_deletes(draft: Draft, changes_df: DataFrame) -> None:
    delete_ids_df = (
        _filter_requests(
            _consume_pending_requests(draft, changes_df, "delete"), "delete"
        )
        .select("order_id")
        .distinct()
    )

    def delete_rows(df: DataFrame) -> DataFrame:
        return join_many_to_one(df, delete_ids_df, ["order_id"], "left_anti").select(
            df.columns
        )

    if not delete_ids_df.isEmpty():
        _rewrite_orders_and_lines(draft, delete_rows)


def _apply_rekeys(draft: Draft, changes_df: DataFrame) -> None:
    requests_df = _consume_pending_requests(draft, changes_df, "rekey")
    validated_df = draft.work.materialize(
        validate_rekeys(requests_df, draft.read(CLEANED_ORDERS.name), draft.work)
    )
    accepted_df = validated_df.filter("reason IS NULL").select(
        "order_id", "new_order_id"
    )

    def rekey_rows(df: DataFrame) -> DataFrame:
        joined_df = join_many_to_one(df, accepted_df, ["order_id"], "left")
        return joined_df.withColumn(
            "order_id", coalesce("new_order_id", "order_id")
        ).select(df.columns)

    run_concurrently(
        draft.spark,
        lambda: accepted_df.isEmpty() or _rewrite_orders_and_lines(draft, rekey_rows),
        lambda: draft.append(
            ACCEPTED_REKEYS, accepted_df.toDF("previous_order_id", "order_id")
        ),
        lambda: draft.append(
            REJECTED_REKEYS, validated_df.filter("reason IS NOT NULL")
        ),
    )


def cascade_delete(store: Store, changes_df: DataFrame) -> None:
    """Apply the delete requests in ``changes_df`` to orders and their lines in a single commit."""
    with store.update() as draft:
        _apply_deletes(draft, changes_df)


def cascade_rekey(store: Store, changes_df: DataFrame) -> None:
    """Apply valid rekeys to orders and lines in a single commit, recording accepted and rejected requests."""
    with store.update() as draft:
        _apply_rekeys(draft, changes_df)


def apply_changes(store: Store, changes_df: DataFrame) -> None:
    """Apply deletes and then rekeys in a single commit."""
    with store.update() as draft:
        _apply_deletes(draft, changes_df)
        _apply_rekeys(draft, changes_df)


def with_line_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``total_sales`` to every order; both are 0 for orders without lines."""
    totals_df = lines_df.groupBy("order_id").agg(
        *columns({"line_count": "count(*)", "total_sales": "sum(amount)"})
    )
    return orders_df.join(totals_df, "order_id", "left").fillna(
        0, ["line_count", "total_sales"]
    )
