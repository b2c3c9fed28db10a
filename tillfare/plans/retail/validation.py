"""Data quality checks for a retail load: strict pre-load validation, key constraints and a post-load report."""

from functools import reduce

from pyspark.sql import DataFrame

from tillfare.functions.numbers import is_digits, is_plain_number
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators.constraints import (
    check_many_to_one,
    check_row_rules,
    check_unique,
    check_unique_integers,
    enforce_checks,
    key_cardinality,
)
from tillfare.plans.retail import cleaning
from tillfare.plans.retail.schema import CLEANED_DETAILS, CLEANED_ORDERS, Staging


def validate_staged_orders(staged_orders: DataFrame) -> None:
    """Fail if an order would be left out for a bad date or overlong text."""
    reject_reasons = cleaning.deduplicate_orders(staged_orders).selectExpr(
        f"{cleaning.ORDER_REJECT_REASON} AS fault"
    )
    enforce_checks(
        check_row_rules(
            reject_reasons,
            {
                "bad order date": "fault = 'bad_date'",
                "overlong text": "fault = 'too_long'",
            },
        )
    )


def validate_staged_lines(staged_lines: DataFrame) -> None:
    """Fail if any line would be rejected because a well-formed number or a string overflows its column."""
    is_well_formed = f"{is_plain_number('amount')} AND {is_plain_number('profit')} AND {is_digits('quantity')}"
    violation_conditions = {
        "oversized number": f"fault = 'bad_number' AND {is_well_formed} AND quantity RLIKE '[1-9]'",
        "overlong text": "fault = 'too_long'",
    }
    enforce_checks(
        check_row_rules(
            staged_lines.selectExpr("*", f"{cleaning.LINE_REJECT_REASON} AS fault"),
            violation_conditions,
        )
    )


def enforce_order_key(orders: DataFrame) -> None:
    """Fail unless the primary key of the clean orders is unique."""
    enforce_checks(check_unique(orders, CLEANED_ORDERS.key))


def enforce_keys(orders: DataFrame, lines: DataFrame) -> None:
    """Fail unless both clean tables have unique primary keys and every line references an existing order."""
    enforce_checks(
        check_unique_integers(lines, *CLEANED_DETAILS.key),
        check_many_to_one(lines, orders, "order_id"),
    )


def post_load_validation(
    staging: Staging, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row of post-load metrics: row and null counts, duplicate order ids, orphan lines and value ranges."""

    def build_null_count_expr(df: DataFrame) -> str:
        return (
            " + ".join(f"count_if({name} IS NULL)" for name in df.columns)
            + " AS null_cells"
        )

    integrity_metrics = {
        "repeated_order_ids": "count_if(parent_rows > 1)",
        "orphan_lines": "coalesce(sum(child_rows) FILTER (WHERE parent_rows = 0), 0)",
    }
    range_metrics = {
        "min_amount": "min(amount)",
        "max_amount": "max(amount)",
        "avg_amount": "try_divide(CAST(sum(amount) AS double), count(amount))",
        "min_profit": "min(profit)",
        "max_profit": "max(profit)",
        "min_qty": "min(quantity)",
        "max_qty": "max(quantity)",
    }
    metric_dfs = [
        staging.orders.selectExpr("count(*) AS stg_orders_rows"),
        staging.lines.selectExpr("count(*) AS stg_details_rows"),
        orders.selectExpr(
            "count(*) AS cleaned_orders_rows", build_null_count_expr(orders)
        ),
        lines.selectExpr(
            "count(*) AS cleaned_details_rows",
            build_null_count_expr(lines),
            *alias_expressions(range_metrics),
        ),
        key_cardinality(lines, orders, "order_id").selectExpr(
            *alias_expressions(integrity_metrics)
        ),
    ]
    count_columns = (
        "stg_orders_rows",
        "cleaned_orders_rows",
        "stg_details_rows",
        "cleaned_details_rows",
        "null_cells",
    )
    agg_exprs = {
        name: f"sum({name})" for name in (*count_columns, *integrity_metrics)
    } | {name: f"max({name})" for name in range_metrics}
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    ).agg(*columns(agg_exprs))
