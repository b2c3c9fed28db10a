"""Parsing, header validation and previews of inbox files. Each file is one row and is processed independently."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.labels import first_matching_label
from tillfare.functions.sql import quote_literals
from tillfare.functions.text import header_name
from tillfare.plans.mobility.schema import PLANNING_COLUMNS
from tillfare.plans.retail.schema import LINE_HEADERS, ORDER_HEADERS
from tillfare.sources import csv_text
from tillfare.sources.tables import read_table

INBOX_FILES = "inbox_files"
INBOX_SCHEMA = (
    "file_id bigint, feed string, file_name string, loaded_date date, csv_text string"
)

ORDERS_FEED = "orders"
DETAILS_FEED = "details"
MOBILITY_FEED = "mobility"


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox table from a data directory."""
    return read_table(spark, data_dir, INBOX_FILES, INBOX_SCHEMA, filter_on=["feed"])


def _with_parsed_header(files: DataFrame) -> DataFrame:
    extracted = files.selectExpr(
        "*", f"{csv_text.extract_header('csv_text')} AS first_record"
    )
    return extracted.selectExpr(
        *files.columns, f"coalesce({csv_text.cells('first_record')}, array()) AS header"
    )


def with_header_status(files: DataFrame) -> DataFrame:
    """Validate each header against its feed, adding ``normalized_columns``, ``missing_columns`` and ``status``."""
    missing_expr = f"""CASE feed
        WHEN '{ORDERS_FEED}' THEN array_except(array({quote_literals(sorted(ORDER_HEADERS.values()))}), header)
        WHEN '{DETAILS_FEED}' THEN array_except(array({quote_literals(sorted(LINE_HEADERS.values()))}), header)
        WHEN '{MOBILITY_FEED}' THEN array_except(array({quote_literals(sorted(PLANNING_COLUMNS))}), normalized_columns)
        ELSE array() END"""
    error_conditions = {
        "empty": "size(header) = 0",
        "missing_columns": "size(missing_columns) > 0",
        "collision": "size(array_distinct(normalized_columns)) < size(header)",
    }
    return (
        _with_parsed_header(files)
        .selectExpr(
            "*",
            f"transform(header, name -> {header_name('name')}) AS normalized_columns",
        )
        .selectExpr(
            "*", f"IF(size(header) = 0, array(), {missing_expr}) AS missing_columns"
        )
        .selectExpr("*", f"{first_matching_label(error_conditions, 'ok')} AS status")
    )


def header_audit(files: DataFrame) -> DataFrame:
    """Report whether each file's header has all required columns and no duplicate names after normalization."""
    return with_header_status(files).select(
        "file_id", "feed", "normalized_columns", "missing_columns", "status"
    )


def explode_data_records(files: DataFrame) -> DataFrame:
    """Return one row per ``record`` after the header, with the file's other columns."""
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    exploded = files.selectExpr(
        *metadata_cols,
        f"posexplode({csv_text.extract_records('csv_text')}) AS (record_number, record)",
    )
    return exploded.filter("record_number > 0")


def file_previews(files: DataFrame, preview_records: int = 5) -> DataFrame:
    """Return each file's row and column counts, raw header, and first records matching the header's column count."""
    records_expr = f"slice({csv_text.extract_records('csv_text')}, 2, length(coalesce(csv_text, '')))"
    valid_records_expr = (
        f"filter(records, record -> {csv_text.count_cells('record')} = size(header))"
    )
    return (
        _with_parsed_header(files)
        .selectExpr("file_id", "file_name", "header", f"{records_expr} AS records")
        .selectExpr("*", f"{valid_records_expr} AS fitting")
        .selectExpr(
            "file_id",
            "file_name",
            "CAST(size(fitting) AS bigint) AS row_count",
            "CAST(size(records) - size(fitting) AS bigint) AS bad_records",
            "size(header) AS column_count",
            "header AS column_names",
            f"transform(slice(fitting, 1, {preview_records}), record -> {csv_text.cells('record')}) AS preview",
        )
    )
