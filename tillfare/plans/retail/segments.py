"""K-means customer and product segmentation, initialised from the rule-based tiers and quadrants."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillfare.functions.numbers import clip
from tillfare.operators.clustering import ClusterModel, fit_kmeans
from tillfare.plans.retail.definitions import CUSTOMER_TIER, profitability_quadrant
from tillfare.plans.retail.schema import PRODUCT_KEY
from tillfare.sources.scratch import checkpoint, checkpoint_and_aggregate
from tillfare.sources.store import Store

NUM_SEGMENTS = 4
CUSTOMER_FEATURES = (
    "log1p(recency_days)",
    "ln(order_count)",
    "log1p(greatest(total_spend, 0))",
)
PRODUCT_FEATURES = (
    "log1p(greatest(total_sales, 0))",
    "log1p(greatest(avg_selling_price, 0))",
    f"coalesce({clip('profit_margin_pct', -100, 100)}, 0D)",
)

_MODEL_NAME = "cluster_model"


def _fit_and_assign_clusters(
    df: DataFrame, features: Sequence[str], initial_cluster_expr: str, store: Store
) -> DataFrame:
    model = fit_kmeans(df, features, initial_cluster_expr, NUM_SEGMENTS)
    with store.update() as txn:
        txn.notes[_MODEL_NAME] = asdict(model)
    return model.assign(df)


def load_model(store: Store) -> ClusterModel:
    """Load the latest model saved in ``store``. Use its ``assign`` method to segment new customers or products."""
    return ClusterModel(**store.snapshot().notes[_MODEL_NAME])


def customer_clusters(customer_totals: DataFrame, store: Store) -> DataFrame:
    """Segment customers by recency, frequency and spend, and save the model."""
    customer_metrics = customer_totals.select(
        "customer_name", "last_order_date", "order_count", "total_spend"
    )
    customers, latest_epoch_day = checkpoint_and_aggregate(
        customer_metrics, "coalesce(max(unix_date(last_order_date)), 0)"
    )
    recency_expr = f"{latest_epoch_day} - unix_date(last_order_date) AS recency_days"
    rfm_df = customers.selectExpr(
        "customer_name", recency_expr, "order_count", "total_spend"
    )
    return _fit_and_assign_clusters(rfm_df, CUSTOMER_FEATURES, CUSTOMER_TIER, store)


def product_clusters(product_totals: DataFrame, store: Store) -> DataFrame:
    """Segment products by sales, price and margin, and save the model."""
    metric_columns = (
        "total_sales",
        "avg_selling_price",
        "profit_margin_pct",
        "total_profit",
    )
    products = checkpoint(product_totals.select(*PRODUCT_KEY, *metric_columns))
    return _fit_and_assign_clusters(
        products, PRODUCT_FEATURES, profitability_quadrant(), store
    ).drop("total_profit")
