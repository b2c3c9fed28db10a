"""Trend, seasonality and demand forecasts per license class.

``reports`` must have at most one row per class and month, as returned by ``cleaning.scenario_input``. The rows
per class are therefore bounded by the number of months, and a single shuffle by class serves all steps.
"""

from pyspark.sql import DataFrame

from tillfare.functions.numbers import clip, divide_by_at_least_one, divide_if_positive
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators.scenarios import validate_horizon
from tillfare.operators.series import ratio_to_group_mean, latest_n_per_key

# Number of recent reports used to fit the trend, and the cap on its absolute monthly growth rate.
TREND_WINDOW_SIZE = 36
MAX_SLOPE = 0.025

# Maps each run factor to the column it scales.
FACTOR_SOURCES = {
    "demand_factor": "trips_per_day",
    "vehicle_factor": "vehicles_per_day",
    "driver_factor": "unique_drivers",
    "minutes_factor": "avg_minutes_per_trip",
}

_MIN_TREND_POINTS = 3
_CLASS_WINDOW = "PARTITION BY license_class"
_LATEST_VALUE_COLUMNS = {
    "last_month": "month_year",
    "last_trips": "trips_per_day",
    "last_vehicles": "vehicles_per_day",
    "last_drivers": "unique_drivers",
    "last_minutes": "avg_minutes_per_trip",
    "last_hours": "avg_hours_per_day_per_vehicle",
    "trips_per_active_vehicle": divide_by_at_least_one(
        "trips_per_day", "vehicles_per_day"
    ),
    "fare_per_trip": divide_if_positive("farebox_per_day", "trips_per_day"),
    "shared_fraction": f"coalesce({divide_if_positive('trips_per_day_shared', 'trips_per_day')}, 0D)",
}


def _with_trend_line(
    reports: DataFrame, window_size: int, max_slope: float
) -> DataFrame:
    """Return each class's latest reports (``age`` 1 is the newest) with a linear fit of log trips on row position."""
    recent = latest_n_per_key(reports, ["license_class"], "month_year", window_size)
    regression_exprs = {
        "points": f"CAST(count(*) OVER ({_CLASS_WINDOW}) AS int)",
        "rise": f"regr_slope(log1p(trips_per_day), -age) OVER ({_CLASS_WINDOW})",
        "at_age_zero": f"regr_intercept(log1p(trips_per_day), -age) OVER ({_CLASS_WINDOW})",
        "mean_trips": f"avg(trips_per_day) OVER ({_CLASS_WINDOW})",
    }
    has_enough_points = f"points >= {_MIN_TREND_POINTS}"
    trend_exprs = {
        "raw_slope": f"IF({has_enough_points}, rise, NULL)",
        "intercept": f"IF({has_enough_points}, at_age_zero - rise * points, NULL)",
        "slope": f"IF({has_enough_points}, {clip('rise', -max_slope, max_slope)}, 0D)",
        "trend": f"IF({has_enough_points}, expm1(at_age_zero - rise * age), mean_trips)",
    }
    return recent.selectExpr("*", *alias_expressions(regression_exprs)).selectExpr(
        "*", *alias_expressions(trend_exprs)
    )


def trend_fit(
    reports: DataFrame,
    window_size: int = TREND_WINDOW_SIZE,
    max_slope: float = MAX_SLOPE,
) -> DataFrame:
    """Fit each class's monthly growth rate to its latest reports, ignoring gaps between months."""
    aggs = {
        "points": "max(points)",
        "first_month": "min(month_year)",
        "last_month": "max(month_year)",
    }
    aggs |= {name: f"max({name})" for name in ("raw_slope", "intercept", "slope")}
    return (
        _with_trend_line(reports, window_size, max_slope)
        .groupBy("license_class")
        .agg(*columns(aggs))
    )


def _compute_seasonality(
    reports: DataFrame, window_size: int, max_slope: float
) -> DataFrame:
    """Return one row per class and calendar month. Latest values are set only on the latest report's month."""
    aggs = {
        "observations": "CAST(count(*) AS int)",
        "ratio": f"avg({divide_by_at_least_one('trips_per_day', 'trend')})",
        "slope": "max(slope)",
        **{
            name: f"max(IF(age = 1, {expr}, NULL))"
            for name, expr in _LATEST_VALUE_COLUMNS.items()
        },
    }
    group_keys = columns(
        {"license_class": "license_class", "month_of_year": "month(month_year)"}
    )
    monthly = (
        _with_trend_line(reports, window_size, max_slope)
        .groupBy(*group_keys)
        .agg(*columns(aggs))
    )
    return monthly.selectExpr(
        "*", f"try_divide(ratio, avg(ratio) OVER ({_CLASS_WINDOW})) AS seasonal_index"
    )


def seasonal_index(
    reports: DataFrame, window_size: int = TREND_WINDOW_SIZE
) -> DataFrame:
    """Compute each calendar month's ratio to trend, normalized to a mean of 1 per class."""
    seasonality = _compute_seasonality(reports, window_size, MAX_SLOPE)
    return seasonality.select(
        "license_class", "month_of_year", "observations", "seasonal_index"
    )


def latest_ratios(reports: DataFrame) -> DataFrame:
    """Return each class's latest values and the derived productivity, fare and shared-trip ratios."""
    aggs = {
        name: f"max_by({expr}, month_year)"
        for name, expr in _LATEST_VALUE_COLUMNS.items()
    }
    return reports.groupBy("license_class").agg(*columns(aggs))


def outlook(
    reports: DataFrame,
    months: int = 12,
    window_size: int = TREND_WINDOW_SIZE,
    max_slope: float = MAX_SLOPE,
) -> DataFrame:
    """Return the forecast for the months after each class's latest report, along with its latest ratios."""
    validate_horizon(months)
    aggs = {name: f"max({name})" for name in ("slope", *_LATEST_VALUE_COLUMNS)}
    aggs["seasons"] = (
        "map_from_entries(collect_list(struct(month_of_year, seasonal_index)))"
    )
    class_params = (
        _compute_seasonality(reports, window_size, max_slope)
        .groupBy("license_class")
        .agg(*columns(aggs))
    )
    forecast_exprs = {
        "month_year": "add_months(last_month, step)",
        "seasonal_index": "coalesce(try_element_at(seasons, month(month_year)), 1D)",
        "base_trips_per_day": "last_trips * exp(slope * step) * seasonal_index",
    }
    steps = class_params.selectExpr("*", f"explode(sequence(1, {months})) AS step")
    return steps.selectExpr(
        "license_class",
        "step",
        *alias_expressions(forecast_exprs),
        *_LATEST_VALUE_COLUMNS,
    )


def demand_forecast(reports: DataFrame, months: int = 12) -> DataFrame:
    """Forecast daily trips by applying trend growth and the seasonal index to the latest unadjusted value."""
    return outlook(reports, months).drop(*_LATEST_VALUE_COLUMNS)


def backtest(reports: DataFrame, months: int = 12) -> DataFrame:
    """Hold out each class's latest months, forecast them from earlier reports, and return error metrics."""
    is_holdout = (
        f"month_year > add_months(max(month_year) OVER ({_CLASS_WINDOW}), -{months})"
    )
    flagged = reports.selectExpr("*", f"{is_holdout} AS held_out")
    actuals = flagged.filter("held_out").select(
        "license_class", "month_year", "trips_per_day"
    )
    joined = outlook(flagged.filter("NOT held_out"), months).join(
        actuals, ["license_class", "month_year"]
    )
    error = "base_trips_per_day - trips_per_day"
    aggs = {
        "origin_month": "max(last_month)",
        "months_compared": "CAST(count(*) AS int)",
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "wape_pct": f"try_divide(100 * sum(abs({error})), sum(trips_per_day))",
    }
    return joined.groupBy("license_class").agg(*columns(aggs))


def history_factors(reports: DataFrame) -> DataFrame:
    """Express each report as ratios to the mean for its class and calendar month, without detrending."""
    with_date_parts = reports.selectExpr(
        "*", "year(month_year) AS run_year", "month(month_year) AS month_of_year"
    )
    group_keys = ("license_class", "month_of_year")
    factor_exprs = {
        factor: ratio_to_group_mean(source, group_keys)
        for factor, source in FACTOR_SOURCES.items()
    }
    return with_date_parts.selectExpr(
        "license_class", "run_year", "month_of_year", *alias_expressions(factor_exprs)
    )
