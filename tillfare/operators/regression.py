"""Linear models trained with MLlib and scored in plain SQL, so scoring needs no feature vectors or model files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.sql import columns
from tillfare.operators.quantiles import bucket_by_range
from tillfare.operators.ranking import positions_sql
from tillfare.sources.scratch import checkpoint

# Light regularization keeps the fit well defined with constant features or perfectly separable classes.
_REG_PARAM = 1e-3
# Single-class training data gives an infinite intercept, so clip it to log-odds that are effectively certain.
_MAX_INTERCEPT = 30.0

FEATURE_RESOLUTION = 0.05


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def expression(self) -> str:
        """Return the linear predictor as a SQL expression over the feature columns."""
        terms = [
            f"({weight!r}D) * {feature}" for feature, weight in self.weights.items()
        ]
        return "(" + " + ".join([f"{self.intercept!r}D", *terms]) + ")"


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> LinearModel:
    checkpointed_df = checkpoint(train_df)
    if checkpointed_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            checkpointed_df
        )
    )
    return LinearModel(
        float(model.intercept),
        dict(zip(features, model.coefficients.toArray().tolist())),
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a linear regression using the normal equations. For empty input, the model predicts 0."""
    train_df = df.selectExpr(*features, f"{label} AS label")
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM), train_df, features
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    resolution: float = FEATURE_RESOLUTION,
) -> LinearModel:
    """Fit a logistic regression for a boolean label. For empty input, the model predicts log-odds of 0.

    Features are quantized to ``resolution`` and identical rows are aggregated into one weighted example. Every
    row contributes, but the optimizer iterates over a table whose size does not grow with the row count.
    """
    quantized_features = {
        name: f"rint({name} / {resolution}D) * {resolution}D" for name in features
    }
    train_df = df.groupBy(
        *columns(quantized_features | {"label": f"CAST({label} AS double)"})
    ).count()
    model = _fit(
        LogisticRegression(regParam=_REG_PARAM, tol=1e-3, weightCol="count"),
        train_df,
        features,
    )
    return LinearModel(
        max(-_MAX_INTERCEPT, min(model.intercept, _MAX_INTERCEPT)), model.weights
    )


def area_under_roc(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Return the number of ``examples`` and the exact ``area_under_roc``. Tied probabilities count as half."""
    class_counts = {"hits": f"count_if({label})", "copies": f"count_if(NOT {label})"}
    bucketed_df = bucket_by_range(
        df.groupBy(expr(f"{probability} AS value")).agg(*columns(class_counts)), []
    )
    # `copies` counts only negatives, so `rows_before` is the number of negatives with a lower score.
    ranked_df = df.sparkSession.sql(
        positions_sql("{values}", "value", ranges="range"), values=bucketed_df
    )
    return ranked_df.selectExpr(
        "coalesce(sum(hits + copies), 0) AS examples",
        "try_divide(sum(hits * (rows_before + copies / 2)), double(sum(hits)) * sum(copies)) AS area_under_roc",
    )
