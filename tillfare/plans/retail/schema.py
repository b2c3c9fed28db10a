"""Schemas and readers for the staged and cleaned retail tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.numbers import MONEY_TYPE
from tillfare.operators.constraints import require_columns
from tillfare.session import run_concurrently
from tillfare.sources.catalog import Field, Table
from tillfare.sources.csv_files import read_staging
from tillfare.sources.scratch import Workspace
from tillfare.sources.tables import read_table, build_staging_schema

STG_ORDERS = "stg_orders"
STG_DETAILS = "stg_details"
# Change requests applied to the clean tables since the last full load.
APPLIED_CHANGES = "applied_changes"

# Staging column names mapped to their headers in the source CSV exports.
ORDER_HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "customer_name": "CustomerName",
    "state": "State",
    "city": "City",
}
LINE_HEADERS = {
    "order_id": "Order ID",
    "amount": "Amount",
    "profit": "Profit",
    "quantity": "Quantity",
    "category": "Category",
    "sub_category": "Sub-Category",
    "payment_mode": "PaymentMode",
}
ORDER_COLUMNS = tuple(ORDER_HEADERS)
LINE_COLUMNS = tuple(LINE_HEADERS)
PRODUCT_KEY = ("category", "sub_category")

_LOADED_AT_FIELD = Field(
    "etl_loaded_at", "timestamp_ntz", "Start of the load that wrote the row, in UTC"
)

CLEANED_ORDERS = Table(
    "cleaned_orders",
    "One valid, standardised row per order",
    (
        Field("order_id", "string", "Identifies the order; upper case", max_length=20),
        Field("order_date", "date", "Day on which the order was placed"),
        Field(
            "customer_name",
            "string",
            "The customer's only identity; title case",
            max_length=100,
        ),
        Field("state", "string", "State of delivery; title case", max_length=100),
        Field("city", "string", "City of delivery; title case", max_length=100),
        _LOADED_AT_FIELD,
    ),
    key=("order_id",),
)

CLEANED_DETAILS = Table(
    "cleaned_details",
    "The distinct, valid lines of the cleaned orders",
    (
        Field("detail_id", "bigint", "Numbers the lines of a load from 1"),
        Field(
            "order_id", "string", "The line's order in cleaned_orders", max_length=20
        ),
        Field(
            "amount",
            MONEY_TYPE,
            "Price of the whole line; 0 for gifts, negative for refunds",
        ),
        Field("profit", MONEY_TYPE, "Profit on the whole line; negative for a loss"),
        Field("quantity", "int", "Units, at least 1"),
        Field("category", "string", "Product group; title case", max_length=50),
        Field(
            "sub_category",
            "string",
            "Product within the group; title case",
            max_length=50,
        ),
        Field("payment_mode", "string", "How the line was paid for", max_length=30),
        _LOADED_AT_FIELD,
    ),
    key=("detail_id",),
)


@dataclass(frozen=True)
class Staging:
    """Raw orders and order lines as exported: all string columns, with unvalidated values."""

    orders: DataFrame
    lines: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.orders, ORDER_COLUMNS, STG_ORDERS)
        require_columns(self.lines, LINE_COLUMNS, STG_DETAILS)

    def by_name(self) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by table name, orders first."""
        return {STG_ORDERS: self.orders, STG_DETAILS: self.lines}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Read the staging tables from ``data_dir``."""
        return cls(read_orders(spark, data_dir), read_lines(spark, data_dir))

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        orders_path: str,
        lines_path: str,
        workspace: Workspace | None = None,
        line_breaks_in_cells: bool = True,
    ) -> "Staging":
        """Parse two CSV exports with headers once, and materialize them as splittable Parquet in ``workspace``.

        Columns are matched by position. If no field contains a line break, set ``line_breaks_in_cells=False``
        so that multiple tasks can parse one file in parallel.
        """
        workspace = workspace or Workspace(spark)

        def stage_csv(path: str, column_names: tuple[str, ...]) -> DataFrame:
            return workspace.materialize(
                read_staging(spark, path, column_names, line_breaks_in_cells)
            )

        sources = ((orders_path, ORDER_COLUMNS), (lines_path, LINE_COLUMNS))
        return cls(
            *run_concurrently(
                spark, *[partial(stage_csv, *source) for source in sources]
            )
        )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged orders from ``data_dir``."""
    return read_table(spark, data_dir, STG_ORDERS, build_staging_schema(ORDER_COLUMNS))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged order lines from ``data_dir``."""
    return read_table(spark, data_dir, STG_DETAILS, build_staging_schema(LINE_COLUMNS))
