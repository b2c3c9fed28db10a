"""Schemas and readers for the staged and cleaned monthly mobility reports."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.operators.constraints import require_columns
from tillfare.sources.catalog import Field, Table
from tillfare.sources.csv_files import normalize_headers, read_csv
from tillfare.sources.tables import read_table, build_staging_schema

STG_MOBILITY = "stg_mobility"

MONTHLY_MOBILITY = Table(
    "monthly_mobility",
    "Every distinct monthly report of a licence class, revisions included",
    tuple(
        Field(name, data_type, comment, nullable=True)
        for name, data_type, comment in (
            ("month_year", "date", "First day of the month reported on"),
            ("license_class", "string", "The market and service, exactly as written"),
            ("trips_per_day", "bigint", "Trips on an average day"),
            ("farebox_per_day", "bigint", "Fares on an average day"),
            ("unique_drivers", "bigint", "Drivers seen in the month"),
            ("unique_vehicles", "bigint", "Vehicles seen in the month"),
            ("vehicles_per_day", "bigint", "Vehicles out on an average day"),
            ("avg_days_vehicles_on_road", "double", "Days on the road per vehicle"),
            ("avg_hours_per_day_per_vehicle", "double", "Daily hours per vehicle"),
            ("avg_days_drivers_on_road", "double", "Days on the road per driver"),
            ("avg_hours_per_day_per_driver", "double", "Daily hours per driver"),
            ("avg_minutes_per_trip", "double", "Length of a trip"),
            (
                "percent_of_trips_paid_with_credit_card",
                "double",
                "Card payments, from 0 to 100",
            ),
            ("trips_per_day_shared", "bigint", "Shared trips on an average day"),
        )
    ),
)

COLUMNS = tuple(MONTHLY_MOBILITY.columns)
REPORT_KEY = ("month_year", "license_class")
MEASURES = tuple(name for name in COLUMNS if name not in REPORT_KEY)

# Columns required for planning. All but farebox_per_day and trips_per_day_shared must also be non-null.
PLANNING_COLUMNS = (
    "month_year",
    "license_class",
    "trips_per_day",
    "farebox_per_day",
    "unique_drivers",
    "unique_vehicles",
    "vehicles_per_day",
    "avg_hours_per_day_per_vehicle",
    "avg_minutes_per_trip",
    "trips_per_day_shared",
)
CRITICAL_COLUMNS = tuple(
    name
    for name in PLANNING_COLUMNS
    if name not in ("farebox_per_day", "trips_per_day_shared")
)


def conform_to_schema(staged_df: DataFrame) -> DataFrame:
    """Raise an error listing any missing planning columns, and add other missing columns as nulls."""
    require_columns(staged_df, PLANNING_COLUMNS, STG_MOBILITY)
    missing_column_exprs = [
        f"CAST(NULL AS string) AS {name}"
        for name in COLUMNS
        if name not in staged_df.columns
    ]
    return staged_df.selectExpr("*", *missing_column_exprs)


def read_reports(
    spark: SparkSession, data_dir: str, for_planning: bool = False
) -> DataFrame:
    """Read the staged reports, requiring all columns, or only ``PLANNING_COLUMNS`` if ``for_planning`` is set."""
    optional_columns = set(COLUMNS) - set(PLANNING_COLUMNS) if for_planning else ()
    return read_table(
        spark, data_dir, STG_MOBILITY, build_staging_schema(COLUMNS), optional_columns
    )


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV export as staged reports, matching columns by normalised header name."""
    return conform_to_schema(normalize_headers(read_csv(spark, path)))
