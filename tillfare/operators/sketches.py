"""Approximate statistics from fixed-size sketches, for tables where an exact result needs a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillfare.functions.sql import columns, literal, quoted

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# Tracking this many items bounds the count error at 0.1% of the rows.
_MAX_TRACKED_ITEMS = 4_096
_QUANTILE_BUCKET_BITS = 9
_MAX_PARTIAL_SKETCHES = 10_000
_SKETCHES_PER_MERGE = 500


def limit_sketch_partitions(materialized_df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task has to merge the quantile sketches of all partitions.

    The input must be materialized. Otherwise the coalesce would also limit the parallelism of upstream work.
    """
    return materialized_df.coalesce(_MAX_PARTIAL_SKETCHES)


def sketch_merge_key() -> Column:
    """Return a grouping key for a two-level merge, so that no single task has to merge every partial sketch."""
    return expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS _merge_group")


def frequent_values(
    df: DataFrame, cols: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find, in one scan, each string column's non-null values with a relative frequency of at least ``min_support``.

    Values down to 75% of ``min_support`` are also returned, so that undercounting causes no false negatives.
    """
    cutoff = 0.75 * min_support
    k = int(1 / cutoff) + 2
    max_tracked = max(_MAX_TRACKED_ITEMS, 30 * k)
    partial_aggs = {
        name: f"approx_top_k_accumulate({quoted(name)}, {max_tracked})" for name in cols
    }
    sketches = ", ".join(
        f"{literal(name)}, approx_top_k_estimate(approx_top_k_combine({quoted(name)}, {max_tracked}), {k})"
        for name in cols
    )
    return (
        df.groupBy(sketch_merge_key())
        .agg(*columns({"_rows": "count(*)", **partial_aggs}))
        .groupBy(lit(True))
        .agg(*columns({"table_rows": "sum(_rows)", "sketches": f"map({sketches})"}))
        .selectExpr("table_rows", "explode(sketches) AS (column_name, entries)")
        .selectExpr(
            "column_name", "table_rows", "inline(entries) AS (value, approx_count)"
        )
        .filter(f"value IS NOT NULL AND approx_count >= {cutoff} * table_rows")
        .select("column_name", "value", "table_rows", "approx_count")
    )


def with_approx_percentile(materialized_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``approx_percentile``, the approximate percentage of other rows that have a lower value.

    The first pass computes 511 evenly spaced quantiles, and the second finds each row's bucket by binary search.
    Rows are not shuffled, and the result is within 0.5 percentage points of the exact percentile rank.
    """
    num_buckets = 2**_QUANTILE_BUCKET_BITS
    probabilities = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles = f"percentile_approx(CAST({value_col} AS double), array({probabilities}), {QUANTILE_ACCURACY})"
    summary = (
        limit_sketch_partitions(materialized_df)
        .selectExpr(f"struct({quantiles} AS cuts, count(*) AS size)")
        .scalar()
    )

    step_sizes = ", ".join(
        str(2**bit) for bit in reversed(range(_QUANTILE_BUCKET_BITS))
    )
    search_step = f"IF(_summary.cuts[passed + step - 1] < CAST({value_col} AS double), passed + step, passed)"
    rows_below = f"aggregate(array({step_sizes}), 0, (passed, step) -> {search_step}) / {num_buckets} * _summary.size"
    percentile = f"least(100 * {rows_below} / greatest(_summary.size - 1, 1), 100D)"
    return materialized_df.withColumn("_summary", summary).selectExpr(
        *materialized_df.columns, f"{percentile} AS approx_percentile"
    )
