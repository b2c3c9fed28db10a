"""Scorecards for products, suppliers and logistics.

Profitability, quality and delivery are each scored from 0 to 100 against fixed targets, so an entity's scores do not
depend on its peers. Each row includes the number of shipments that each score is based on.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillfare.functions.labels import label_by_threshold
from tillfare.functions.numbers import clip
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators.joins import join_many_to_one
from tillfare.plans.supply_chain.reports import (
    COUNT_MEASURES,
    MONEY_MEASURES,
    RATE_MEASURES,
)

# Minimum overall score for each grade.
GRADE_THRESHOLDS = {"A": 75, "B": 50, "C": 25}

_ENTITY_KEY = ["entity_type", "entity_id"]
_SCORE_METRICS = {
    "profitability_score": "margin_pct",
    "quality_score": "defect_pct",
    "delivery_score": "on_time_pct",
}


@dataclass(frozen=True)
class ScoreTargets:
    """The ``(worst, best)`` percentages for each metric, which map to scores of 0 and 100."""

    margin_pct: tuple[float, float] = (0, 40)
    defect_pct: tuple[float, float] = (10, 0)
    on_time_pct: tuple[float, float] = (50, 100)


def _aggregate_by_entity(
    shipments: DataFrame, id_columns: dict[str, str], measures: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{entity_type}', string({column})"
        for entity_type, column in id_columns.items()
    )
    unpivoted = shipments.selectExpr(
        "*", f"stack({len(id_columns)}, {stack_args}) AS (entity_type, entity_id)"
    )
    return (
        unpivoted.filter("entity_id IS NOT NULL")
        .groupBy(_ENTITY_KEY)
        .agg(*columns(measures))
    )


def _build_scorecards(
    metrics: DataFrame, products: DataFrame, suppliers: DataFrame, targets: ScoreTargets
) -> DataFrame:
    """Add entity names from the two ``(id, name)`` lookups, the scores, the mean of non-null scores and its grade."""
    name_lookup = products.toDF("id", "name").selectExpr(
        "'product' AS entity_type", "string(id) AS entity_id", "name"
    )
    name_lookup = name_lookup.union(
        suppliers.toDF("id", "name").selectExpr("'supplier'", "string(id)", "name")
    )
    scores = {}
    for score, metric in _SCORE_METRICS.items():
        worst, best = getattr(targets, metric)
        scores[score] = clip(
            f"100 * ({metric} - ({worst}D)) / ({best - worst}D)", 0, 100
        )
    score_sum = " + ".join(f"coalesce({score}, 0)" for score in _SCORE_METRICS)
    non_null_count = " + ".join(f"int({score} IS NOT NULL)" for score in _SCORE_METRICS)
    grade = f"IF(overall_score IS NULL, NULL, {label_by_threshold('round(overall_score, 6)', GRADE_THRESHOLDS, 'D')})"
    entity_name = "coalesce(nullif(trim(name), ''), entity_id) AS entity_name"
    return (
        metrics.join(name_lookup, _ENTITY_KEY, "left")
        .selectExpr(
            *_ENTITY_KEY,
            entity_name,
            *metrics.drop(*_ENTITY_KEY).columns,
            *alias_expressions(scores),
        )
        .selectExpr("*", f"try_divide({score_sum}, {non_null_count}) AS overall_score")
        .selectExpr("*", f"{grade} AS grade")
    )


def shipment_scorecards(
    facts: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    targets: ScoreTargets = ScoreTargets(),
) -> DataFrame:
    """Return one row per product, supplier and carrier in the shipment facts, with its metrics, scores and grade."""
    id_columns = {
        "product": "product_id",
        "supplier": "supplier_id",
        "carrier": "carrier",
    }
    totals = _aggregate_by_entity(
        facts,
        id_columns,
        COUNT_MEASURES | MONEY_MEASURES | {"avg_delivery_days": "avg(delivery_days)"},
    )
    output_columns = [
        "shipments",
        "inspected_shipments",
        "timed_shipments",
        "revenue",
        "profit",
        *alias_expressions(RATE_MEASURES),
        "avg_delivery_days",
    ]
    name_lookups = products.select("product_id", "product_name"), suppliers.select(
        "supplier_id", "supplier_name"
    )
    return _build_scorecards(
        totals.selectExpr(*_ENTITY_KEY, *output_columns), *name_lookups, targets
    )


def _derive_shipments(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    prices = part.selectExpr("p_partkey AS l_partkey", "p_retailprice")
    order_attributes = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_orderdate", "o_orderpriority"
    )
    with_prices = join_many_to_one(lineitem, prices, ["l_partkey"], "left")
    joined = join_many_to_one(
        with_prices, order_attributes, ["l_orderkey"], "left", keys_like=lineitem
    )
    # Cast monetary values to decimal before summing so that totals do not depend on row order.
    revenue = "try_cast(l_extendedprice AS decimal(14,2)) * (1 - try_cast(l_discount AS decimal(3,2)))"
    cost = (
        "try_cast(l_quantity AS decimal(8,2)) * try_cast(p_retailprice AS decimal(9,2))"
    )
    lead_days = "datediff(l_shipdate, o_orderdate)"
    return joined.selectExpr(
        "l_partkey",
        "l_suppkey",
        "o_orderpriority",
        f"{revenue} AS revenue",
        f"{revenue} - {cost} AS profit",
        "l_returnflag = 'R' AS returned",
        f"IF({lead_days} >= 0, {lead_days}, NULL) AS lead_days",
    )


def build_line_item_scorecards(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    promised_days: int = 90,
    targets: ScoreTargets = ScoreTargets(),
) -> DataFrame:
    """Return one row per product, supplier and service level in raw line items, with its metrics, scores and grade.

    A shipment's profit is its discounted price minus the retail price of its parts. It is defective if it was returned,
    and on time if it shipped within ``promised_days`` of the order date. Shipments with a missing date, or a ship date
    before the order date, are excluded from ``timed_shipments``. Logistics is scored per order priority.
    """
    measures = {
        "shipments": "count(*)",
        "priced_shipments": "count(profit)",
        "inspected_shipments": "count(returned)",
        "timed_shipments": "count(lead_days)",
        "revenue": MONEY_MEASURES["revenue"],
        "profit": MONEY_MEASURES["profit"],
        "margin_pct": "try_divide(100 * double(sum(profit)), double(sum(IF(profit IS NULL, NULL, revenue))))",
        "defect_pct": "try_divide(100D * count_if(returned), count(returned))",
        "on_time_pct": f"try_divide(100D * count_if(lead_days <= {promised_days}), count(lead_days))",
        "avg_delivery_days": "avg(lead_days)",
    }
    id_columns = {
        "product": "l_partkey",
        "supplier": "l_suppkey",
        "logistics": "o_orderpriority",
    }
    metrics = _aggregate_by_entity(
        _derive_shipments(lineitem, orders, part), id_columns, measures
    )
    return _build_scorecards(
        metrics,
        part.select("p_partkey", "p_name"),
        supplier.select("s_suppkey", "s_name"),
        targets,
    )
