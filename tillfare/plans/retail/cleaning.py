"""Rules for cleaning staged strings into typed orders and lines, shared by full, daily and streaming loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillfare.functions.dates import parse_day_first
from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import MONEY_TYPE, is_money, is_positive_int
from tillfare.functions.sql import any_of, quote_literals, alias_expressions
from tillfare.functions.text import any_blank, standard_id, title_case
from tillfare.operators.dedupe import count_duplicates, first_per_key
from tillfare.operators.joins import TASK_COLUMN, Placement, join_many_to_one
from tillfare.plans.retail.schema import (
    CLEANED_DETAILS,
    CLEANED_ORDERS,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    Staging,
)
from tillfare.sources.scratch import Workspace

# Payment modes that are abbreviations, and so stay in upper case.
ABBREVIATED_PAYMENT_MODES = ("COD", "EMI", "UPI")

ORDER_KEY = standard_id("order_id")
ORDER_DATE = parse_day_first("trim(order_date)")
# Sort order that determines which staged row is kept when deduplicating an order.
ORDER_DEDUPE_SORT = tuple(f"{name} ASC NULLS LAST" for name in ORDER_COLUMNS)


def _exceeds_max_length(max_lengths: Mapping[str, int]) -> str:
    normalized_exprs = {
        name: ORDER_KEY if name == "order_id" else f"trim({name})"
        for name in max_lengths
    }
    return any_of(
        f"length({normalized_exprs[name]}) > {limit}"
        for name, limit in max_lengths.items()
    )


def _normalize_payment_mode(expr: str) -> str:
    return f"IF(upper({expr}) IN ({quote_literals(ABBREVIATED_PAYMENT_MODES)}), upper({expr}), {title_case(expr)})"


# Rejection reason for a staged row, or null if the row is valid.
ORDER_REJECT_REASON = first_matching_label(
    {
        "blank_field": any_blank(ORDER_COLUMNS),
        "bad_date": f"{ORDER_DATE} IS NULL",
        "too_long": _exceeds_max_length(CLEANED_ORDERS.max_lengths),
    }
)
LINE_REJECT_REASON = first_matching_label(
    {
        "blank_field": any_blank(LINE_COLUMNS),
        "bad_number": f"NOT ({is_money('amount')} AND {is_money('profit')} AND {is_positive_int('quantity')})",
        "too_long": _exceeds_max_length(
            {
                name: limit
                for name, limit in CLEANED_DETAILS.max_lengths.items()
                if name != "order_id"
            }
        ),
    }
)

# Expressions that produce the cleaned columns from a valid staged row.
CLEAN_ORDER_EXPRS = {
    "order_id": ORDER_KEY,
    "order_date": ORDER_DATE,
    "customer_name": title_case("trim(customer_name)"),
    "state": title_case("trim(state)"),
    "city": title_case("trim(city)"),
}
CLEAN_LINE_EXPRS = {
    "order_id": ORDER_KEY,
    "amount": f"try_cast(amount AS {MONEY_TYPE})",
    "profit": f"try_cast(profit AS {MONEY_TYPE})",
    "quantity": "try_cast(quantity AS int)",
    "category": title_case("trim(category)"),
    "sub_category": title_case("trim(sub_category)"),
    "payment_mode": _normalize_payment_mode("trim(payment_mode)"),
}

# A staged row's raw values as an array, the format used by the quarantine table.
RAW_ORDER_ARRAY = f"array({', '.join(ORDER_COLUMNS)})"
RAW_LINE_ARRAY = f"array({', '.join(LINE_COLUMNS)})"


def deduplicate_orders(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate staged orders by ``order_key`` and the ``per`` columns, leaving the raw values unparsed."""
    keyed_df = staged.selectExpr(*ORDER_COLUMNS, *per, f"{ORDER_KEY} AS order_key")
    return first_per_key(keyed_df, ["order_key", *per], ORDER_DEDUPE_SORT)


def clean_orders(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per order, or one per order and batch with ``per=["loaded_date"]``.

    Deduplication runs before validation, so an order is dropped if its selected row is invalid.
    """
    valid_df = deduplicate_orders(staged, per).filter(f"{ORDER_REJECT_REASON} IS NULL")
    # Reuse order_key, which the rows are already partitioned by, to avoid a shuffle in downstream joins.
    return valid_df.selectExpr(
        *alias_expressions({**CLEAN_ORDER_EXPRS, "order_id": "order_key"}), *per
    )


def _plan_order_partitioning(staged: DataFrame, orders: DataFrame) -> Placement:
    """Plan a partitioning that co-locates staged lines with their duplicates and their order in a single shuffle."""
    return Placement.plan(
        staged.select("order_id").union(orders.select("order_id")),
        ORDER_KEY,
        RAW_LINE_ARRAY,
    )


def valid_lines(staged: DataFrame, placement: Placement | None = None) -> DataFrame:
    """Return distinct, valid, typed lines, with ``TASK_COLUMN`` if ``placement`` is given. Orphans are not removed."""
    # Referencing copies prevents predicate pushdown below the shuffle, where every duplicate would be validated.
    valid_df = count_duplicates(staged, LINE_COLUMNS, placement).filter(
        f"IF({LINE_REJECT_REASON} IS NULL, copies, 0) > 0"
    )
    return valid_df.selectExpr(
        *alias_expressions(CLEAN_LINE_EXPRS), *([TASK_COLUMN] if placement else [])
    )


def _join_lines_to_orders(
    staged: DataFrame, orders: DataFrame, placement: Placement
) -> DataFrame:
    return join_many_to_one(
        valid_lines(staged, placement), orders, ["order_id"], placement=placement
    ).drop(TASK_COLUMN)


def order_lines(staging: Staging, *order_columns: str) -> DataFrame:
    """Clean both staging tables and inner-join the valid lines to their orders, adding ``order_columns``."""
    orders = clean_orders(staging.orders).select("order_id", *order_columns)
    return _join_lines_to_orders(
        staging.lines, orders, _plan_order_partitioning(staging.lines, staging.orders)
    )


def clean_lines(staged: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Clean the staged lines and inner-join them to the given clean orders, adding ``order_columns``."""
    return _join_lines_to_orders(
        staged,
        orders.select("order_id", *order_columns),
        _plan_order_partitioning(staged, orders),
    )


def materialize_clean(staging: Staging, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Materialize the clean orders and their lines for jobs that read them more than once."""
    orders = work.materialize(clean_orders(staging.orders))
    return orders, work.materialize(clean_lines(staging.lines, orders))


def validate_lines(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every distinct staged line with its occurrence count (``copies``) and validity flag (``kept``).

    Valid lines have their cleaned columns and rejected lines have a ``reason``. ``cells`` holds the raw values
    of rejected or duplicated lines, so a single pass feeds both the fact table and the quarantine table.
    """
    placement = _plan_order_partitioning(staged, orders)
    distinct_df = count_duplicates(staged, LINE_COLUMNS, placement).selectExpr(
        f"{ORDER_KEY} AS order_id",
        f"struct({', '.join(LINE_COLUMNS)}) AS raw",
        "copies",
        TASK_COLUMN,
    )
    order_ids_df = orders.selectExpr("order_id", "true AS has_order")
    joined_df = join_many_to_one(
        distinct_df, order_ids_df, ["order_id"], "left", placement=placement
    )
    reason_expr = f"coalesce({LINE_REJECT_REASON}, IF(has_order, NULL, 'orphan'))"
    validated_df = joined_df.select("raw.*", "copies", "has_order").selectExpr(
        "*", f"{reason_expr} AS reason"
    )
    return validated_df.selectExpr(
        *alias_expressions(
            {
                name: f"IF(reason IS NULL, {expr}, NULL)"
                for name, expr in CLEAN_LINE_EXPRS.items()
            }
        ),
        f"IF(reason IS NULL AND copies = 1, NULL, {RAW_LINE_ARRAY}) AS cells",
        "reason",
        "copies",
        "reason IS NULL AS kept",
    )
