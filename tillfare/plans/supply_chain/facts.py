"""Validate and price the wholesaler's shipments to build the fact table for the supply-chain reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillfare.errors import DataQualityError
from tillfare.functions.labels import first_matching_label
from tillfare.functions.numbers import MONEY_TOTAL_TYPE
from tillfare.functions.sql import alias_expressions
from tillfare.operators.joins import join_many_to_one
from tillfare.session import run_concurrently
from tillfare.sources.catalog import Field, Table
from tillfare.sources.store import Store
from tillfare.sources.tables import read_table

QUARANTINE = "shipment_quarantine"

_SOURCE_SCHEMAS = {
    "supply_shipments": """shipment_id bigint, product_id bigint, supplier_id bigint, carrier string, ship_mode string,
        order_date date, promised_date date, ship_date date, delivered_date date,
        quantity int, defective_units int, unit_price_cents int, freight_cents int""",
    "supply_products": """product_id bigint, product_name string, product_type string,
        unit_cost_cents int, stock_units int, lead_time_days int""",
    "supply_suppliers": "supplier_id bigint, supplier_name string",
}

SHIPMENT_FACTS = Table(
    "shipment_facts",
    "One row per valid shipment, with its money, defects and delivery",
    (
        Field("shipment_id", "bigint", "Identifies the shipment"),
        Field("product_id", "bigint", "A known product"),
        Field("supplier_id", "bigint", "A known supplier"),
        Field("product_type", "string", "Upper case, or UNKNOWN"),
        Field("carrier", "string", "Upper case, or UNKNOWN"),
        Field("ship_mode", "string", "Upper case, or UNKNOWN"),
        Field("order_date", "date", "Day on which the customer ordered"),
        Field("quantity", "int", "Units, at least 1"),
        Field(
            "defective_units",
            "int",
            "Faulty units; null if not inspected",
            nullable=True,
        ),
        Field("revenue", MONEY_TOTAL_TYPE, "Units times their price"),
        Field("supply_cost", MONEY_TOTAL_TYPE, "Units times the product's cost"),
        Field("freight_cost", MONEY_TOTAL_TYPE, "What the carrier charged"),
        Field("profit", MONEY_TOTAL_TYPE, "Revenue less both costs"),
        Field(
            "delivery_status",
            "string",
            "on_time, late, open, or unusable if the dates contradict each other",
        ),
        Field(
            "delivery_days",
            "int",
            "From order to delivery; null unless on time or late",
            nullable=True,
        ),
    ),
    key=("shipment_id",),
)

_VALIDATION_RULES = {
    "unknown_product": "is_product",
    "unknown_supplier": "is_supplier",
    "no_order_date": "order_date IS NOT NULL",
    "bad_quantity": "quantity >= 1",
    "bad_price": "unit_price_cents >= 0",
    "bad_freight": "freight_cents >= 0",
    "bad_unit_cost": "unit_cost_cents >= 0",
}
_REJECT_REASON = first_matching_label(
    {
        reason: f"({condition}) IS NOT TRUE"
        for reason, condition in _VALIDATION_RULES.items()
    }
)
_DELIVERY_STATUS = first_matching_label(
    {
        "unusable": """promised_date IS NULL OR least(promised_date, ship_date, delivered_date) < order_date
            OR delivered_date < ship_date""",
        "open": "delivered_date IS NULL",
        "on_time": "delivered_date <= promised_date",
    },
    "late",
)
_CENTS_EXPRS = {
    "revenue": "bigint(quantity) * unit_price_cents",
    "supply_cost": "bigint(quantity) * unit_cost_cents",
    "freight_cost": "freight_cents",
    "profit": "bigint(quantity) * (unit_price_cents - unit_cost_cents) - freight_cents",
}
_FACT_COLUMN_EXPRS = {
    **{name: name for name in SHIPMENT_FACTS.columns},
    **{
        name: f"coalesce(nullif(upper(trim({name})), ''), 'UNKNOWN')"
        for name in ("product_type", "carrier", "ship_mode")
    },
    **{name: f"({cents_expr}) * 0.01" for name, cents_expr in _CENTS_EXPRS.items()},
    "defective_units": "IF(defective_units BETWEEN 0 AND quantity, defective_units, NULL)",
    "delivery_status": _DELIVERY_STATUS,
    "delivery_days": f"IF({_DELIVERY_STATUS} = 'unusable', NULL, datediff(delivered_date, order_date))",
}


@dataclass(frozen=True)
class Wholesaler:
    """Raw shipments and the product and supplier dimension tables they reference."""

    shipments: DataFrame
    products: DataFrame
    suppliers: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Wholesaler":
        """Read the three supply-chain source tables from ``data_dir``."""
        return cls(
            *[
                read_table(spark, data_dir, name, schema)
                for name, schema in _SOURCE_SCHEMAS.items()
            ]
        )


def _validate_shipments(source: Wholesaler) -> DataFrame:
    """Return every shipment with its product type, unit cost and rejection ``reason`` (null if valid)."""
    products = source.products.selectExpr(
        "product_id", "product_type", "unit_cost_cents", "true AS is_product"
    )
    suppliers = source.suppliers.selectExpr("supplier_id", "true AS is_supplier")
    with_products = join_many_to_one(source.shipments, products, ["product_id"], "left")
    joined = join_many_to_one(
        with_products, suppliers, ["supplier_id"], "left", keys_like=source.shipments
    )
    return joined.selectExpr(
        *source.shipments.columns,
        "product_type",
        "unit_cost_cents",
        f"{_REJECT_REASON} AS reason",
    )


def _select_valid_facts(flagged_shipments: DataFrame) -> DataFrame:
    return SHIPMENT_FACTS.conform(
        flagged_shipments.filter("reason IS NULL").selectExpr(
            *alias_expressions(_FACT_COLUMN_EXPRS)
        )
    )


def shipment_facts(source: Wholesaler) -> DataFrame:
    """Return the rows of ``SHIPMENT_FACTS`` without writing them."""
    return _select_valid_facts(_validate_shipments(source))


def load_facts(source: Wholesaler, store: Store, schema: str) -> DataFrame:
    """Replace the fact and quarantine tables and return the facts; fail if row counts do not reconcile."""
    with store.update() as draft:
        flagged_shipments = draft.work.materialize(_validate_shipments(source))
        rejected = flagged_shipments.filter("reason IS NOT NULL").select(
            *source.shipments.columns, "reason"
        )
        valid_count, rejected_count, source_count = run_concurrently(
            store.spark,
            lambda: draft.replace(
                SHIPMENT_FACTS.name, _select_valid_facts(flagged_shipments)
            ).count(),
            lambda: draft.replace(QUARANTINE, rejected).count(),
            source.shipments.count,
        )
        if valid_count + rejected_count != source_count:
            raise DataQualityError(
                {
                    "shipments unaccounted for": abs(
                        source_count - valid_count - rejected_count
                    )
                }
            )
    snapshot = store.snapshot()
    SHIPMENT_FACTS.publish(snapshot, schema)
    return snapshot.read(SHIPMENT_FACTS.name)
