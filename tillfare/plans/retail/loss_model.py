"""Predict which order lines are unprofitable.

The model is a logistic regression on the historical loss rates of the line's product and payment mode, the
deviation of its log unit price from the product's mean, and whether it is a gift or a refund.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame

from tillfare.functions.dates import month_index
from tillfare.functions.numbers import clip
from tillfare.functions.sql import columns, alias_expressions
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.regression import (
    FEATURE_RESOLUTION,
    LinearModel,
    area_under_roc,
    fit_logistic,
)
from tillfare.plans.retail.schema import PRODUCT_KEY
from tillfare.session import run_concurrently
from tillfare.sources.store import Draft, Snapshot, Store

PRODUCT_HISTORY = "product_history"
PAYMENT_HISTORY = "payment_history"
HELD_OUT_PREDICTIONS = "held_out_predictions"
HELD_OUT_SCORE = "held_out_score"

_INPUT_COLUMNS = (
    "order_id",
    "order_date",
    *PRODUCT_KEY,
    "payment_mode",
    "amount",
    "quantity",
)
_LOG_PRICE = "ln(CAST(amount AS double) / quantity)"
# Pseudo-count that smooths the loss rates of small groups towards the overall loss rate.
_SMOOTHING_WEIGHT = 10


def _build_feature_exprs(loss_rate: float, in_history: bool) -> dict[str, str]:
    """Build feature expressions, using leave-one-out statistics when ``in_history`` is set to avoid target leakage."""
    excluded_lines, excluded_losses = (
        ("1", "CAST(is_loss AS int)") if in_history else ("0", "0")
    )

    def build_log_odds_expr(group: str) -> str:
        smoothed_losses = f"(coalesce({group}_losses - {excluded_losses}, 0) + {_SMOOTHING_WEIGHT * loss_rate!r}D)"
        return f"ln({smoothed_losses} / (coalesce({group}_lines - {excluded_lines}, 0) + {_SMOOTHING_WEIGHT} - {smoothed_losses}))"

    mean_log_price = f"try_divide(log_price_sum - {excluded_lines} * {_LOG_PRICE}, priced_lines - {excluded_lines})"
    return {
        "product_risk": build_log_odds_expr("product"),
        "payment_risk": build_log_odds_expr("payment"),
        "markup": clip(f"coalesce({_LOG_PRICE} - {mean_log_price}, 0D)", -1, 1),
        "unpaid": "IF(amount <= 0, 1D, 0D)",
    }


def _add_features(lines: DataFrame, model: Snapshot, in_history: bool) -> DataFrame:
    joined_df = join_many_to_one(
        lines, model.read(PRODUCT_HISTORY), PRODUCT_KEY, "left"
    )
    joined_df = join_many_to_one(
        joined_df,
        model.read(PAYMENT_HISTORY),
        ["payment_mode"],
        "left",
        keys_like=lines,
    )
    return joined_df.selectExpr(
        *lines.columns,
        *alias_expressions(_build_feature_exprs(model.notes["loss_rate"], in_history)),
    )


def train(
    draft: Draft, lines: DataFrame, resolution: float = FEATURE_RESOLUTION
) -> None:
    """Fit the model on persisted lines labelled with ``is_loss`` and save it to the draft."""
    product_aggs = {
        "product_lines": "count(*)",
        "product_losses": "count_if(is_loss)",
        "priced_lines": f"count({_LOG_PRICE})",
        "log_price_sum": f"sum({_LOG_PRICE})",
    }
    payment_aggs = {"payment_lines": "count(*)", "payment_losses": "count_if(is_loss)"}
    overall_stats, _, _ = run_concurrently(
        draft.spark,
        lines.selectExpr("(count_if(is_loss) + 1) / (count(*) + 2) AS loss_rate").first,
        lambda: draft.replace(
            PRODUCT_HISTORY, lines.groupBy(*PRODUCT_KEY).agg(*columns(product_aggs))
        ),
        lambda: draft.replace(
            PAYMENT_HISTORY, lines.groupBy("payment_mode").agg(*columns(payment_aggs))
        ),
    )
    draft.notes["loss_rate"] = overall_stats.loss_rate
    training_df = _add_features(lines, draft, in_history=True)
    feature_columns = [
        name for name in training_df.columns if name not in lines.columns
    ]
    draft.notes["regression"] = asdict(
        fit_logistic(training_df, feature_columns, "is_loss", resolution)
    )


def predict(model: Snapshot, lines: DataFrame) -> DataFrame:
    """Add ``loss_probability`` to clean lines. Profit is not required, and unseen products are supported."""
    log_odds = LinearModel(**model.notes["regression"]).expression()
    features_df = _add_features(lines, model, in_history=False)
    return features_df.selectExpr(
        *lines.columns, f"1 / (1 + exp(-{log_odds})) AS loss_probability"
    )


def train_and_test(
    order_lines: DataFrame,
    store: Store,
    holdout_months: int = 6,
    resolution: float = FEATURE_RESOLUTION,
) -> DataFrame:
    """Train on all but the last ``holdout_months``, save the model and its ROC AUC, and return holdout predictions.

    For training, lines whose features match when quantised to ``resolution`` are merged into one weighted example.
    """
    with store.update() as draft:
        lines = draft.work.materialize(
            order_lines.selectExpr(*_INPUT_COLUMNS, "profit < 0 AS is_loss")
        )
        (latest_month,) = lines.selectExpr(
            f"coalesce({month_index('max(order_date)')}, 0)"
        ).first()
        is_holdout = f"{month_index('order_date')} > {latest_month - holdout_months}"
        train(draft, lines.filter(f"NOT {is_holdout}"), resolution)
        predictions_df = draft.replace(
            HELD_OUT_PREDICTIONS, predict(draft, lines.filter(is_holdout))
        )
        draft.replace(
            HELD_OUT_SCORE,
            area_under_roc(predictions_df, "loss_probability", "is_loss"),
        )
    return predictions_df
