"""Parsing of staged strings into the typed monthly panel, and validation of its reports for planning."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.functions.dates import parse_year_month
from tillfare.functions.labels import all_matching_labels, first_matching_label
from tillfare.functions.numbers import parse_count, parse_measure, parse_percent
from tillfare.functions.sql import any_of, columns, alias_expressions
from tillfare.operators.constraints import (
    check_row_rules,
    check_unique,
    enforce_checks,
    require_columns,
)
from tillfare.operators.dedupe import count_duplicates, deduplicate_and_drop_conflicts
from tillfare.operators.joins import join_many_to_one
from tillfare.plans.mobility.schema import (
    COLUMNS,
    CRITICAL_COLUMNS,
    MONTHLY_MOBILITY,
    PLANNING_COLUMNS,
    REPORT_KEY,
    read_reports_csv,
)
from tillfare.sources.catalog import Field


def _parse_field_expr(field: Field) -> str:
    if field.name == "percent_of_trips_paid_with_credit_card":
        return parse_percent(field.name)
    if field.type == "string":
        return f"IF({field.name} = '', NULL, {field.name})"
    return {"date": parse_year_month, "bigint": parse_count, "double": parse_measure}[
        field.type
    ](field.name)


# SQL expressions for a staged row: its parsed columns, its raw values for quarantine, and its only rejection rule.
PARSED_COLUMNS = {
    field.name: _parse_field_expr(field) for field in MONTHLY_MOBILITY.fields
}
RAW_VALUES_ARRAY = f"array({', '.join(COLUMNS)})"
MALFORMED_MONTH = (
    f"((month_year <> '' AND {PARSED_COLUMNS['month_year']} IS NULL) IS TRUE)"
)

_HAS_NULL_CRITICAL_FIELD = any_of(f"{name} IS NULL" for name in CRITICAL_COLUMNS)
_EXCLUSION_REASON = first_matching_label(
    {
        "null_critical_field": _HAS_NULL_CRITICAL_FIELD,
        "negative_trips": "trips_per_day < 0",
    }
)


def parse_reports(staged: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse staged rows, dropping those with a malformed month. Invalid measures become null; duplicates are kept."""
    return staged.filter(f"NOT {MALFORMED_MONTH}").selectExpr(
        *alias_expressions(PARSED_COLUMNS), *passthrough_cols
    )


def malformed_months(staged: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the staged rows that :func:`parse_reports` drops for having a malformed month."""
    return staged.filter(MALFORMED_MONTH).selectExpr(
        *passthrough_cols, "'malformed_month' AS reason", f"{RAW_VALUES_ARRAY} AS cells"
    )


def clean_monthly(staged: DataFrame) -> DataFrame:
    """Return the panel of distinct parsed reports. Conflicting reports for the same month and class are kept."""
    return parse_reports(staged).distinct()


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel from a CSV whose months are formatted as dates. Unparseable values become null."""
    column_exprs = PARSED_COLUMNS | {
        "month_year": "trunc(try_cast(month_year AS date), 'month')"
    }
    return (
        read_reports_csv(spark, path)
        .selectExpr(*alias_expressions(column_exprs))
        .distinct()
    )


def find_key_violations(panel: DataFrame) -> DataFrame:
    """Return the (month, class) keys that are duplicated or have null critical fields."""
    aggs = {
        "reports": "count(*)",
        "incomplete_reports": f"count_if({_HAS_NULL_CRITICAL_FIELD})",
        "null_columns": all_matching_labels(
            {name: f"any({name} IS NULL)" for name in sorted(CRITICAL_COLUMNS)}
        ),
    }
    return (
        panel.groupBy(*REPORT_KEY)
        .agg(*columns(aggs))
        .filter("reports > 1 OR incomplete_reports > 0")
    )


def scenario_input(panel: DataFrame) -> DataFrame:
    """Return the valid reports that do not conflict with another valid report for the same month and class.

    Exact duplicates are removed, so passing :func:`parse_reports` output instead of the panel saves a shuffle.
    """
    require_columns(panel, PLANNING_COLUMNS, "The monthly panel")
    return deduplicate_and_drop_conflicts(
        panel, REPORT_KEY, among=f"{_EXCLUSION_REASON} IS NULL"
    ).select(*PLANNING_COLUMNS)


def get_excluded_reports(panel: DataFrame) -> DataFrame:
    """Return the rows of a materialized panel that :func:`scenario_input` excludes, with the ``reason``."""
    flagged = panel.selectExpr("*", f"{_EXCLUSION_REASON} AS reason")
    valid = flagged.filter("reason IS NULL").drop("reason")
    duplicate_keys = (
        count_duplicates(valid, REPORT_KEY)
        .filter("copies > 1")
        .selectExpr(*REPORT_KEY, "'repeated_key' AS reason")
    )
    return flagged.filter("reason IS NOT NULL").unionByName(
        join_many_to_one(valid, duplicate_keys, REPORT_KEY)
    )


def validate_panel(panel: DataFrame) -> None:
    """Raise an error if a critical field is null or a (month, class) key is duplicated."""
    null_rules = {f"null {name}": f"{name} IS NULL" for name in CRITICAL_COLUMNS}
    enforce_checks(check_row_rules(panel, null_rules), check_unique(panel, REPORT_KEY))
