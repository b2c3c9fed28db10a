"""Cleaning of delivered mobility files, whose column order and header formatting may vary."""

from pyspark.sql import DataFrame

from tillfare.functions.sql import quote_literals, alias_expressions
from tillfare.plans.inbox.files import (
    MOBILITY_FEED,
    explode_data_records,
    with_header_status,
)
from tillfare.plans.mobility.schema import COLUMNS
from tillfare.plans.mobility.warehouse import write_cleaned_csv
from tillfare.session import run_concurrently
from tillfare.sources import csv_text
from tillfare.sources.store import Store

REJECTED_FILES = "refused_files"
RAGGED_RECORDS = "ragged_records"


def _parse_records_by_header(valid_files: DataFrame) -> DataFrame:
    """Parse records into string report columns, setting ``ragged_cells`` if the cell count differs from the header."""
    # A column missing from the file gets position -1, for which get() returns null.
    positions = f"transform(array({quote_literals(COLUMNS)}), name -> int(array_position(normalized_columns, name)) - 1)"
    files = valid_files.selectExpr(
        "file_id", "size(header) AS width", f"{positions} AS positions", "csv_text"
    )
    records = explode_data_records(files).selectExpr(
        "*", f"{csv_text.cells('record')} AS cells"
    )
    return records.selectExpr(
        "file_id",
        "record_number",
        "IF(size(cells) = width, NULL, cells) AS ragged_cells",
        *alias_expressions(
            {
                name: f"get(cells, positions[{index}])"
                for index, name in enumerate(COLUMNS)
            }
        ),
    )


def clean_files(files: DataFrame, store: Store) -> DataFrame:
    """Overwrite the cleaned CSV with the parsed, deduplicated reports from all valid files, and return them.

    Files with an invalid header are rejected entirely; ragged records and malformed months are quarantined.
    """
    audited = with_header_status(files.filter(f"feed = '{MOBILITY_FEED}'"))
    rejected = audited.filter("status <> 'ok'").selectExpr(
        "file_id", "file_name", "status AS reason", "missing_columns"
    )
    with store.update() as draft:
        records = draft.work.materialize(
            _parse_records_by_header(audited.filter("status = 'ok'"))
        )
        ragged = records.selectExpr(
            "file_id", "record_number", "ragged_cells AS cells"
        ).filter("cells IS NOT NULL")
        cleaned, _, _ = run_concurrently(
            store.spark,
            lambda: write_cleaned_csv(draft, records.filter("ragged_cells IS NULL")),
            lambda: draft.replace(REJECTED_FILES, rejected),
            lambda: draft.replace(RAGGED_RECORDS, ragged),
        )
    return cleaned
