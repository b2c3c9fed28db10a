"""A global forecasting model trained across all license classes.

History is split into 12-month periods, counting back from the latest month. Each report is an example whose
target is the change in log trips since the class's last report before that period, with features drawn only
from earlier periods. Using relative changes lets large and small classes share one linear model.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame

from tillfare.functions.dates import month_index
from tillfare.functions.numbers import clip
from tillfare.functions.sql import alias_expressions
from tillfare.operators.regression import fit_linear
from tillfare.sources.scratch import checkpoint_and_aggregate
from tillfare.sources.store import Store

HOLDOUT_PREDICTIONS = "held_out_predictions"
HOLDOUT_ERRORS = "held_out_errors"

# Larger changes in log trips are outliers, such as a shutdown; clipping keeps them from dominating the fit.
_MAX_LOG_CHANGE = 0.5


def _clipped_change(end: str, start: str) -> str:
    return clip(f"coalesce({end} - {start}, 0D)", -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE)


def _fourier_term_delta(trig_func: str) -> str:
    return f"{trig_func}(pi() * month / 6) - {trig_func}(pi() * origin.month / 6)"


_FEATURES = {
    "to_same_month_last_year": _clipped_change("year_before", "origin.level"),
    "same_move_last_year": _clipped_change("year_before", "origin.year_before"),
    "same_move_two_years_ago": _clipped_change(
        "two_years_before", "origin.two_years_before"
    ),
    "growth_continued": f"{_clipped_change('origin.level', 'origin.year_before')} * least(month - origin.month, 12) / 12",
    "to_recent_mean": _clipped_change("origin.recent_mean", "origin.level"),
    "shared_season_sin": _fourier_term_delta("sin"),
    "shared_season_cos": _fourier_term_delta("cos"),
}


def _build_examples(series: DataFrame, latest_month: int) -> DataFrame:
    month_window = "PARTITION BY license_class ORDER BY month"

    def lag_level(months: int) -> str:
        return f"max(level) OVER ({month_window} RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"

    lagged = series.selectExpr(
        "*",
        f"({latest_month} - month) DIV 12 AS years_back",
        f"{lag_level(12)} AS year_before",
        f"{lag_level(24)} AS two_years_before",
        f"avg(level) OVER ({month_window} RANGE 11 PRECEDING) AS recent_mean",
    )
    origin_struct = "struct(month, trips_per_day, level, year_before, two_years_before, recent_mean)"
    prior_years_window = "PARTITION BY license_class ORDER BY -years_back RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        lagged.selectExpr(
            "*", f"max({origin_struct}) OVER ({prior_years_window}) AS origin"
        )
        .filter("origin IS NOT NULL")
        .selectExpr(
            "license_class",
            "month_year",
            "trips_per_day AS actual_trips",
            "origin.trips_per_day AS naive_trips",
            "years_back = 0 AS held_out",
            f"{_clipped_change('level', 'origin.level')} AS move",
            *alias_expressions(_FEATURES),
        )
    )


def train_and_evaluate(reports: DataFrame, store: Store) -> DataFrame:
    """Train on all but the latest year, save the model and its error metrics, and return the holdout predictions."""
    month_expr = f"{month_index('month_year')} AS month"
    log_trips = reports.selectExpr(
        "license_class",
        "month_year",
        "trips_per_day",
        month_expr,
        "log1p(trips_per_day) AS level",
    )
    series, latest_month = checkpoint_and_aggregate(
        log_trips, "coalesce(max(month), 0)"
    )
    examples = _build_examples(series, latest_month)
    model = fit_linear(examples.filter("NOT held_out"), list(_FEATURES), "move")

    prediction_expr = f"greatest(expm1(log1p(naive_trips) + {model.expression()}), 0D) AS predicted_trips"
    holdout = examples.filter("held_out").selectExpr(
        "license_class", "month_year", "actual_trips", "naive_trips", prediction_expr
    )
    error_aggs = {
        "reports": "count(*)",
        "model_mae": "avg(abs(predicted_trips - actual_trips))",
        "naive_mae": "avg(abs(naive_trips - actual_trips))",
    }
    with store.update() as draft:
        draft.notes["regression"] = asdict(model)
        predictions = draft.replace(HOLDOUT_PREDICTIONS, holdout)
        draft.replace(
            HOLDOUT_ERRORS, predictions.selectExpr(*alias_expressions(error_aggs))
        )
    return predictions
