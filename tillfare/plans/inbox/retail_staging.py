"""Loading of raw order and order line files into string-typed staging tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillfare.functions.sql import quote_literals
from tillfare.operators.profiling import row_counts
from tillfare.plans.inbox.files import DETAILS_FEED, ORDERS_FEED, explode_data_records
from tillfare.plans.retail.schema import (
    LINE_HEADERS,
    ORDER_HEADERS,
    STG_DETAILS,
    STG_ORDERS,
)
from tillfare.session import run_concurrently
from tillfare.sources import csv_text
from tillfare.sources.catalog import Field, Table
from tillfare.sources.store import Snapshot, Store

RAGGED_RECORDS = "ragged_records"
ROW_COUNTS = "row_counts"

FEED_HEADERS = {ORDERS_FEED: ORDER_HEADERS, DETAILS_FEED: LINE_HEADERS}
IS_RETAIL = f"feed IN ({quote_literals(FEED_HEADERS)})"


def _define_staging_table(
    name: str, description: str, headers: Mapping[str, str]
) -> Table:
    data_fields = [
        Field(column, "string", f"The cell under {header}")
        for column, header in headers.items()
    ]
    metadata_fields = [
        Field("loaded_date", "date", "Day of delivery"),
        Field("file_id", "bigint", "The delivery"),
    ]
    return Table(
        name,
        f"{description} exactly as delivered: untyped, untrimmed, repeats included",
        (*data_fields, *metadata_fields),
    )


FEED_TABLES = {
    ORDERS_FEED: _define_staging_table(STG_ORDERS, "Orders", ORDER_HEADERS),
    DETAILS_FEED: _define_staging_table(STG_DETAILS, "Order lines", LINE_HEADERS),
}


def matches_feed_column_count(record: str) -> str:
    """Return a SQL predicate that checks a record's cell count against the column count of its retail ``feed``."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN {len(headers)}" for feed, headers in FEED_HEADERS.items()
    )
    return f"({csv_text.count_cells(record)} = CASE feed {when_clauses} END)"


def parse_staging_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Parse retail files into rows for each staging table and the quarantine table, keyed by table name.

    Cells are mapped to columns by position; header names are ignored.
    """
    records = explode_data_records(files.filter(IS_RETAIL))
    cells_expr = f"{csv_text.cells('record')} AS cells"
    ragged = records.filter(f"NOT {matches_feed_column_count('record')}")
    outputs = {
        RAGGED_RECORDS: ragged.selectExpr(
            "file_id", "feed", "loaded_date", "record_number", cells_expr
        )
    }
    for feed, table in FEED_TABLES.items():
        valid = records.filter(
            f"feed = '{feed}' AND {matches_feed_column_count('record')}"
        ).selectExpr("*", cells_expr)
        column_exprs = [
            f"get(cells, {position}) AS {name}"
            for position, name in enumerate(FEED_HEADERS[feed])
        ]
        outputs[table.name] = valid.selectExpr(*column_exprs, "loaded_date", "file_id")
    return outputs


def load_staging(files: DataFrame, store: Store, schema: str) -> dict[str, int]:
    """Overwrite the staging and quarantine tables, then publish the staging tables and return their row counts."""
    with store.update() as draft:
        run_concurrently(
            store.spark,
            *[
                partial(draft.replace, name, df)
                for name, df in parse_staging_tables(files).items()
            ],
        )
        staged = {table.name: draft.read(table.name) for table in FEED_TABLES.values()}
        draft.notes[ROW_COUNTS] = dict(row_counts(staged).collect())
    snapshot = store.snapshot()
    for table in FEED_TABLES.values():
        table.publish(snapshot, schema)
    return snapshot.notes[ROW_COUNTS]


def staged_records(snapshot: Snapshot) -> DataFrame:
    """Union both staging tables, tagging each row with its feed and filling the other feed's columns with nulls."""
    orders, lines = [
        snapshot.read(table.name).selectExpr(
            "file_id", f"'{feed}' AS feed", "loaded_date", *FEED_HEADERS[feed]
        )
        for feed, table in FEED_TABLES.items()
    ]
    return orders.unionByName(lines, allowMissingColumns=True)
