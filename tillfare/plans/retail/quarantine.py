"""Quarantine table: an audit trail of the staged rows rejected during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillfare.functions.text import is_blank
from tillfare.operators.dedupe import count_duplicates, expand_duplicates
from tillfare.operators.joins import TASK_COLUMN, Placement, has_hot_key
from tillfare.plans.retail.cleaning import (
    RAW_ORDER_ARRAY,
    ORDER_REJECT_REASON,
    ORDER_KEY,
    ORDER_DEDUPE_SORT,
    deduplicate_orders,
)
from tillfare.plans.retail.schema import ORDER_COLUMNS, STG_DETAILS, STG_ORDERS, Staging
from tillfare.sources.catalog import Field, Table

QUARANTINE = Table(
    "quarantine",
    "Every staged row that is not in the cleaned tables",
    (
        Field("table_name", "string", "The staging table that holds the row"),
        Field(
            "reason",
            "string",
            "duplicate, blank_field, bad_date, bad_number, too_long or orphan",
        ),
        Field("cells", "array<string>", "The row's raw text, in table order"),
    ),
)


def _get_rejected_orders(staged_orders: DataFrame) -> DataFrame:
    placement = Placement.plan(staged_orders, ORDER_KEY, RAW_ORDER_ARRAY)
    distinct_df = count_duplicates(staged_orders, ORDER_COLUMNS, placement).selectExpr(
        "*", f"{ORDER_KEY} AS order_key"
    )
    is_first_in_task = f"row_number() OVER (PARTITION BY order_key, {TASK_COLUMN} ORDER BY {', '.join(ORDER_DEDUPE_SORT)}) = 1"
    # Rows of a hot key span many tasks, so deduplicate them separately. There are at most 1,000 hot keys to broadcast.
    hot_deduped_df = deduplicate_orders(
        staged_orders.filter(has_hot_key(ORDER_KEY, placement.hot))
    )
    joined_df = distinct_df.join(
        broadcast(hot_deduped_df.selectExpr("order_key", f"{RAW_ORDER_ARRAY} AS pick")),
        "order_key",
        "left",
    )
    flagged_df = joined_df.selectExpr(
        "*", f"bigint(coalesce(pick = {RAW_ORDER_ARRAY}, {is_first_in_task})) AS picks"
    )
    return flagged_df.selectExpr(
        f"'{STG_ORDERS}' AS table_name",
        f"{RAW_ORDER_ARRAY} AS cells",
        f"{ORDER_REJECT_REASON} AS reason",
        "copies",
        f"IF({is_blank('order_id')}, copies, picks) AS judged",
    )


def left_out_rows(staged_orders: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Return one row per rejected staged row. ``validated_lines`` is the output of ``validate_lines``.

    Among identical rows, one is validated and the rest are marked as duplicates. Orders with a blank id are
    never treated as duplicates, so each of them is validated.
    """
    rejected_lines = validated_lines.filter("cells IS NOT NULL").selectExpr(
        f"'{STG_DETAILS}' AS table_name", "cells", "reason", "copies", "1L AS judged"
    )
    unpivot_expr = (
        "stack(2, reason, judged, 'duplicate', copies - judged) AS (reason, copies)"
    )
    reason_counts = (
        _get_rejected_orders(staged_orders)
        .unionByName(rejected_lines)
        .selectExpr("table_name", unpivot_expr, "cells")
    )
    return expand_duplicates(reason_counts.filter("reason IS NOT NULL"))


def reconcile_row_counts(
    staging: Staging, orders: DataFrame, lines: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Check that each staging table's row count equals its cleaned plus quarantined row counts."""
    deltas = quarantine.selectExpr("table_name", "-1 AS entry")
    for table_name, staged_df, cleaned_df in (
        (STG_ORDERS, staging.orders, orders),
        (STG_DETAILS, staging.lines, lines),
    ):
        deltas = deltas.union(staged_df.selectExpr(f"'{table_name}'", "1")).union(
            cleaned_df.selectExpr(f"'{table_name}'", "-1")
        )
    rule = expr("concat('rows of ', table_name, ' unaccounted for') AS rule")
    return (
        deltas.groupBy("table_name")
        .agg(expr("abs(sum(entry)) AS offenders"))
        .select(rule, "offenders")
    )
