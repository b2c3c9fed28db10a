"""Dashboard metrics for every combination of the year, region, category and payment slicers.

A plain ``CUBE`` with two distinct counts would expand every line into 48 rows. Instead, sums are pre-aggregated
before the cube, and distinct counts use bitmasks. Regions and payment groups are short, fixed lists, so all
their pairs fit in 64 bits and each customer or order needs only one bitmask per year and category.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.sql import columns, literal, quote_literals, alias_expressions
from tillfare.plans.retail.definitions import (
    MARGIN,
    OTHER,
    PAYMENT_GROUP,
    PAYMENT_GROUPS,
    REGIONS,
    STATE_REGION,
    SUBTOTALS,
    TOTALS,
)
from tillfare.sources.scratch import materialize

_SLICER_COLUMNS = ("order_year", "state_region", "category", "payment_type_group")

_REGIONS = (*REGIONS, OTHER)
_PAYMENT_GROUPS = (*PAYMENT_GROUPS, OTHER)
_REGION_PAYMENT_PAIRS = tuple(product(_REGIONS, _PAYMENT_GROUPS))
_PAIR_INDEX = (
    f"(array_position(array({quote_literals(_REGIONS)}), state_region) - 1) * {len(_PAYMENT_GROUPS)}"
    f" + array_position(array({quote_literals(_PAYMENT_GROUPS)}), payment_type_group) - 1"
)


def _build_slicer_combinations_sql() -> str:
    """Build SQL that generates every region and payment selection (null for all) with a bitmask of matching pairs."""
    structs = []
    for selection in product((*_REGIONS, None), (*_PAYMENT_GROUPS, None)):
        matches = [
            all(selected in (None, actual) for selected, actual in zip(selection, pair))
            for pair in _REGION_PAYMENT_PAIRS
        ]
        bitmask = sum(1 << index for index, is_match in enumerate(matches) if is_match)
        literals = ["NULL" if value is None else literal(value) for value in selection]
        structs.append(f"struct({', '.join(literals)}, {bitmask}L)")
    return f"inline(array({', '.join(structs)})) AS (state_region, payment_type_group, covered)"


def _count_distinct_per_slice(
    df: DataFrame, key_column: str, count_column: str
) -> DataFrame:
    """Return partial counts that sum to the distinct count of ``key_column`` in each slice."""
    grouping_sets = [
        [key_column, *dimensions]
        for dimensions in (
            ("order_year", "category"),
            ("order_year",),
            ("category",),
            (),
        )
    ]
    key_bitmasks = df.groupingSets(
        grouping_sets, key_column, "order_year", "category"
    ).agg(expr("bit_or(pair) AS pairs"))
    bitmask_counts = key_bitmasks.groupBy("order_year", "category", "pairs").agg(
        expr(f"count(*) AS {count_column}")
    )
    return (
        bitmask_counts.selectExpr("*", _build_slicer_combinations_sql())
        .filter("pairs & covered <> 0")
        .select(*_SLICER_COLUMNS, count_column)
    )


def dashboard_slices(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return totals, exact order and customer counts, and margin per slice. A null slicer column means all values."""
    grouped_lines = lines.groupBy(
        "order_id", "category", expr(f"{PAYMENT_GROUP} AS payment_type_group")
    )
    order_dimensions = orders.selectExpr(
        "order_id",
        "customer_name",
        *alias_expressions(
            {"order_year": "year(order_date)", "state_region": STATE_REGION}
        ),
    )
    joined_df = grouped_lines.agg(*columns(SUBTOTALS)).join(
        order_dimensions, "order_id"
    )
    base_df = materialize(
        joined_df.selectExpr("*", f"shiftleft(1L, CAST({_PAIR_INDEX} AS int)) AS pair")
    )

    partial_aggs = (
        base_df.groupBy(*_SLICER_COLUMNS)
        .agg(*columns(SUBTOTALS))
        .cube(*_SLICER_COLUMNS)
        .agg(*columns(SUBTOTALS))
    )
    distinct_keys = {"order_count": "order_id", "unique_customers": "customer_name"}
    for count_column, key_column in distinct_keys.items():
        partial_aggs = partial_aggs.unionByName(
            _count_distinct_per_slice(base_df, key_column, count_column),
            allowMissingColumns=True,
        )
    measures = (
        TOTALS
        | {name: f"sum({name})" for name in distinct_keys}
        | {"profit_margin_pct": MARGIN}
    )
    return partial_aggs.groupBy(*_SLICER_COLUMNS).agg(*columns(measures))
