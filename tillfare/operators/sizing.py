"""Size estimates for choosing a query plan. Estimates come from file statistics, so no Spark job is triggered."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillfare.session import get_shuffle_partitions

_TYPICAL_ROW_BYTES = 128
_MIN_ROWS_PER_TASK = 20_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks to fill the slots and keep each near ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    rows_per_task = max(bytes_per_task // _TYPICAL_ROW_BYTES, _MIN_ROWS_PER_TASK)
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(ceil(row_count / rows_per_task), min_parallelism, 1)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all task slots ahead of an operation that multiplies the row count.

    AQE sizes partitions by their input and would otherwise coalesce this small input into a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
