"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module instead sorts
the distinct values across the cluster and computes their cumulative positions, making a quantile a plain aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillfare.functions.sql import quote_identifiers
from tillfare.operators.ranking import positions_sql
from tillfare.sources.scratch import checkpoint


def bucket_by_range(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition value counts into numbered buckets of roughly equal size, regardless of distribution.

    ``counts`` has the key columns, a ``value`` and its frequency in ``copies``. Range boundaries are sampled,
    so the result is checkpointed to keep them stable.
    """
    # Equal values must share a bucket. Nulls need not, so salt them to avoid skew.
    null_salt = expr(f"IF(value IS NULL, hash({quote_identifiers(counts.columns)}), 0)")
    partitioned_df = counts.repartitionByRange(*keys, "value", null_salt)
    return checkpoint(partitioned_df.selectExpr("*", "spark_partition_id() AS range"))


def with_cumulative_positions(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the in-group position of each non-null value from :func:`bucket_by_range`, for :func:`quantile_expr`."""
    non_null_df = bucketed_df.filter("value IS NOT NULL").select(
        *keys, "value", "copies", "range"
    )
    return non_null_df.sparkSession.sql(
        positions_sql("{values}", "value", keys, ranges="range"), values=non_null_df
    )


def quantile_expr(probability: float) -> str:
    """Return a SQL aggregate for a linearly interpolated quantile over :func:`with_cumulative_positions` output."""
    position = f"({probability}D * (rows_total - 1))"
    lower = f"max(value) FILTER (WHERE rows_before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE rows_before <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
