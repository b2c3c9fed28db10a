"""Data quality audits for staged orders and lines. Bad data is reported and raises no error, except in strict mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillfare.functions.dates import has_day_first_shape
from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import is_at_most_zero, is_plain_number
from tillfare.functions.sql import any_of, columns, quote_identifiers, alias_expressions
from tillfare.functions.text import is_blank
from tillfare.operators.constraints import (
    check_many_to_one,
    enforce_checks,
    key_cardinality,
    count_violations,
)
from tillfare.operators.dedupe import count_duplicates
from tillfare.operators.joins import Placement, join_many_to_one
from tillfare.operators.profiling import find_duplicate_keys, value_counts
from tillfare.plans.retail.cleaning import (
    ORDER_DATE,
    ORDER_REJECT_REASON,
    ORDER_KEY,
    deduplicate_orders,
)
from tillfare.plans.retail.schema import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    STG_DETAILS,
    STG_ORDERS,
    Staging,
)

# Data quality flags for a staged line. Null values trigger neither flag.
NON_NUMERIC = (
    any_of(f"NOT {is_plain_number(name)}" for name in ("amount", "profit", "quantity"))
    + " IS TRUE"
)
NON_POSITIVE = (
    any_of(is_at_most_zero(name) for name in ("amount", "quantity")) + " IS TRUE"
)

_BAD_DATE_FORMAT = f"NOT {has_day_first_shape('order_date')}"


def _row_check_aggs(
    column_names: Sequence[str], violation_conditions: Mapping[str, str]
) -> dict[str, str]:
    """Build check aggregates weighted by ``copies``, so that each distinct row is evaluated only once."""
    conditions = {f"null_{name}": f"{name} IS NULL" for name in column_names} | dict(
        violation_conditions
    )
    row_count_aggs = {"total_rows": "sum(copies)", "duplicate_rows": "sum(copies - 1)"}
    return row_count_aggs | {
        check: f"sum(IF({condition}, copies, 0))"
        for check, condition in conditions.items()
    }


def _count_distinct_rows(
    staged_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    return count_duplicates(
        staged_df,
        column_names,
        Placement.plan(staged_df, "order_id", quote_identifiers(column_names)),
    )


def staging_audit(staging: Staging) -> DataFrame:
    """Count violations per check in both staging tables. Larger tables need more tasks, not more memory per task."""
    order_checks = _row_check_aggs(
        ORDER_COLUMNS,
        {"bad_date_format": _BAD_DATE_FORMAT, "blank_order_id": "trim(order_id) = ''"},
    )
    line_checks = _row_check_aggs(
        LINE_COLUMNS,
        {
            "blank_category": "trim(category) = ''",
            "non_numeric": NON_NUMERIC,
            "non_positive": NON_POSITIVE,
        },
    )
    counts_by_id_df = (
        _count_distinct_rows(staging.orders, ORDER_COLUMNS)
        .groupBy("order_id")
        .agg(*columns(order_checks))
    )
    total_aggs = {check: f"sum({check})" for check in order_checks}
    order_audit_df = count_violations(
        counts_by_id_df,
        total_aggs | {"duplicate_order_ids": "count_if(total_rows > 1)"},
    )
    line_audit_df = count_violations(
        _count_distinct_rows(staging.lines, LINE_COLUMNS), line_checks
    )
    audit_df = order_audit_df.selectExpr(f"'{STG_ORDERS}'", "*").union(
        line_audit_df.selectExpr(f"'{STG_DETAILS}'", "*")
    )
    return audit_df.toDF("table_name", "check_name", "findings")


def duplicate_order_ids(staged_orders_df: DataFrame) -> DataFrame:
    """Return duplicated raw order ids, most frequent first, with the number of distinct versions of each."""
    return find_duplicate_keys(staged_orders_df.select(*ORDER_COLUMNS), ["order_id"])


def bad_line_numbers(staged_lines_df: DataFrame) -> DataFrame:
    """Return lines with a non-numeric amount, profit or quantity, or a non-positive amount or quantity."""
    flag_exprs = alias_expressions(
        {"non_numeric": NON_NUMERIC, "non_positive": NON_POSITIVE}
    )
    flagged_df = staged_lines_df.selectExpr(
        "order_id", "amount", "profit", "quantity", *flag_exprs
    )
    return flagged_df.filter("non_numeric OR non_positive")


def bad_order_dates(staged_orders_df: DataFrame) -> DataFrame:
    """Return orders whose non-null date is not in ``dd-MM-yyyy`` format or cannot be parsed."""
    flag_exprs = alias_expressions(
        {"bad_format": _BAD_DATE_FORMAT, "unreadable": f"{ORDER_DATE} IS NULL"}
    )
    flagged_df = staged_orders_df.filter("order_date IS NOT NULL").selectExpr(
        "order_id", "order_date", *flag_exprs
    )
    return flagged_df.filter("bad_format OR unreadable")


def value_domains(staging: Staging) -> DataFrame:
    """Return the frequency of each distinct raw value of category, sub-category, payment mode and state."""
    line_value_counts_df = value_counts(
        staging.lines, ["category", "sub_category", "payment_mode"]
    )
    value_counts_df = line_value_counts_df.unionByName(
        value_counts(staging.orders, ["state"])
    )
    return value_counts_df.orderBy("column_name", asc_nulls_last("value"))


def orphan_lines(staging: Staging) -> DataFrame:
    """Return staged lines without a clean order, with the cause: blank id, rejected order or missing order."""
    orders_df = deduplicate_orders(staging.orders).selectExpr(
        "order_key", f"{ORDER_REJECT_REASON} IS NULL AS is_clean"
    )
    lines_df = staging.lines.selectExpr(
        "order_id", "amount", "loaded_date", f"{ORDER_KEY} AS order_key"
    )
    cause_expr = first_matching_label(
        {"blank_id": is_blank("order_id"), "order_rejected": "NOT is_clean"},
        "order_missing",
    )
    orphans_df = join_many_to_one(lines_df, orders_df, ["order_key"], "left").filter(
        "is_clean IS NOT TRUE"
    )
    return orphans_df.selectExpr(
        "order_id", "amount", "loaded_date", f"{cause_expr} AS cause"
    )


def join_problems(staging: Staging) -> DataFrame:
    """Return the raw order ids that would fan out or drop lines if the staging tables were joined uncleaned."""
    violations_df = key_cardinality(staging.lines, staging.orders, "order_id").filter(
        "parent_rows <> 1"
    )
    return violations_df.selectExpr(
        "order_id",
        "IF(parent_rows = 0, 'orphan_lines', 'repeated_order') AS problem",
        "parent_rows AS order_rows",
        "child_rows AS line_rows",
        "try_multiply(parent_rows, child_rows) AS joined_rows",
    )


def many_to_one_join(staging: Staging, strict: bool = False) -> DataFrame:
    """Return join key violations. If ``strict``, raise on any violation, or else join each raw line to its order."""
    if not strict:
        return join_problems(staging)
    enforce_checks(check_many_to_one(staging.lines, staging.orders, "order_id"))
    # Wrap the join key in a struct to make the join null-safe.
    lines_df = staging.lines.selectExpr(*LINE_COLUMNS, "struct(order_id) AS raw_id")
    orders_df = staging.orders.selectExpr(
        *ORDER_COLUMNS, "struct(order_id) AS raw_id"
    ).drop("order_id")
    return join_many_to_one(lines_df, orders_df, ["raw_id"]).drop("raw_id")
