"""Mobility KPIs and dashboard views over the monthly panel.

Totals are sums of daily rates, not trip counts. Averages are unweighted and ignore nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_first, expr

from tillfare.functions.numbers import divide_if_positive
from tillfare.functions.sql import columns, alias_expressions
from tillfare.plans.mobility.schema import COLUMNS
from tillfare.sources.catalog import View

BASE_COLUMNS = View(
    "vw_monthly_mobility",
    "Every monthly report as it was cleaned",
    f"SELECT {', '.join(COLUMNS)} FROM {{panel}}",
)

PRODUCTIVITY = View(
    "vw_mobility_kpis",
    "Every monthly report with its trips per vehicle and per driver",
    f"""
    SELECT {", ".join(COLUMNS)},
           {divide_if_positive("trips_per_day", "unique_vehicles")} AS trips_per_vehicle,
           {divide_if_positive("trips_per_day", "unique_drivers")} AS trips_per_driver
    FROM {{panel}}
    """,
)

_TRIP_AGGS = {"total_trips": "sum(trips_per_day)"}
_FLEET_AGGS = {
    "total_drivers": "sum(unique_drivers)",
    "total_vehicles": "sum(unique_vehicles)",
}
TOTALS = _TRIP_AGGS | _FLEET_AGGS | {"total_farebox": "sum(farebox_per_day)"}


def _avg_exprs(*column_names: str) -> dict[str, str]:
    return {f"avg_{name}": f"avg({name})" for name in column_names}


_DASHBOARD_AGGS = {
    **TOTALS,
    **_avg_exprs("trips_per_day", "farebox_per_day"),
    "avg_credit_card_percent": "avg(percent_of_trips_paid_with_credit_card)",
    "avg_shared_trips": "avg(trips_per_day_shared)",
    "trips_per_vehicle": "try_divide(sum(trips_per_day), sum(unique_vehicles))",
    "trips_per_driver": "try_divide(sum(trips_per_day), sum(unique_drivers))",
}

MONTHLY_DASHBOARD = View(
    "vw_monthly_dashboard",
    "Trips, drivers, vehicles, fares, card use, sharing and productivity per month",
    f"""
    SELECT month_year, {", ".join(alias_expressions(_DASHBOARD_AGGS))}
    FROM {{panel}}
    GROUP BY month_year
    ORDER BY month_year NULLS LAST
    """,
)

VIEWS = (BASE_COLUMNS, PRODUCTIVITY, MONTHLY_DASHBOARD)

_AVG_SIZE_AGGS = _avg_exprs("trips_per_day", "unique_drivers", "unique_vehicles")
_COVERAGE_AGGS = {
    "first_month": "min(month_year)",
    "last_month": "max(month_year)",
    "total_trips_per_day": "sum(trips_per_day)",
    **_AVG_SIZE_AGGS,
}
_NULL_CHECK_COLUMNS = COLUMNS[: COLUMNS.index("unique_vehicles") + 1]


def overall_kpis(panel_df: DataFrame) -> DataFrame:
    """Return the KPIs aggregated across all months and licence classes."""
    return panel_df.selectExpr(
        *alias_expressions(_TRIP_AGGS | _AVG_SIZE_AGGS | _avg_exprs("farebox_per_day"))
    )


def coverage_summary(panel_df: DataFrame) -> DataFrame:
    """Return the date range, total trips, and average trips, drivers and vehicles per report."""
    return panel_df.selectExpr(*alias_expressions(_COVERAGE_AGGS))


def load_checks(panel_df: DataFrame) -> DataFrame:
    """Return one row with the row count, core-column null counts, distinct class count and coverage metrics."""
    null_count_aggs = {
        f"null_{name}": f"count_if({name} IS NULL)" for name in _NULL_CHECK_COLUMNS
    }
    class_count_agg = {"license_classes": "count(DISTINCT license_class)"}
    return panel_df.selectExpr(
        *alias_expressions(
            {"total_rows": "count(*)"}
            | null_count_aggs
            | class_count_agg
            | _COVERAGE_AGGS
        )
    )


def records_by_class(panel_df: DataFrame) -> DataFrame:
    """Count the reports per licence class, sorted by count descending."""
    return (
        panel_df.groupBy("license_class")
        .agg(expr("count(*) AS record_count"))
        .orderBy(desc("record_count"))
    )


def trips_by_class(panel_df: DataFrame) -> DataFrame:
    """Aggregate record counts, trips and drivers by licence class, sorted by total trips descending, nulls first."""
    aggs = (
        {"record_count": "count(*)"}
        | _TRIP_AGGS
        | _avg_exprs("trips_per_day", "unique_drivers")
    )
    return (
        panel_df.groupBy("license_class")
        .agg(*columns(aggs))
        .orderBy(desc_nulls_first("total_trips"))
    )


def monthly_trips(panel_df: DataFrame) -> DataFrame:
    """Sum daily trips across all licence classes for each month."""
    return (
        panel_df.groupBy("month_year")
        .agg(*columns(_TRIP_AGGS))
        .orderBy(asc_nulls_last("month_year"))
    )


def drivers_vs_vehicles(panel_df: DataFrame) -> DataFrame:
    """Sum drivers and vehicles across all licence classes for each month."""
    return (
        panel_df.groupBy("month_year")
        .agg(*columns(_FLEET_AGGS))
        .orderBy(asc_nulls_last("month_year"))
    )
