"""Partitioning, bucketing and sorting for the clean tables, in place of database indexes.

Monthly partitions allow pruning on date filters. Identical bucketing on ``order_id`` allows a shuffle-free join.
Sorting within files and Bloom filters on high-cardinality columns enable data skipping on dimension filters.

Each bucket is joined by one task, so a very large order would cause skew. Such orders and their lines are written
to separate partitions, which the view ``vw_clustered_order_lines`` combines with a broadcast join.
"""

from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from tillfare.functions.dates import year_month
from tillfare.functions.numbers import MONEY_TOTAL_TYPE
from tillfare.functions.sql import columns, literal
from tillfare.operators.joins import hot_keys, join_many_to_one
from tillfare.session import run_concurrently
from tillfare.sources import files
from tillfare.sources.catalog import View, create_schema

CLUSTERED_ORDERS = "clustered_orders"
CLUSTERED_DETAILS = "clustered_details"

_LINES_PER_BUCKET = 5_000_000
# Each file holds one month of one bucket, so cap the bucket count to avoid writing too many files.
_MAX_BUCKETS = 20_000

_JOIN_SQL_TEMPLATE = """
    SELECT {hint} lines.* EXCEPT (is_huge), order_date, customer_name, state, city
    FROM {lines} AS lines JOIN {{orders}} AS orders ON lines.order_id = orders.order_id
    WHERE lines.is_huge = {huge} AND orders.is_huge = {huge}
"""
# Only the orders identified by hot_keys are broadcast, and there are at most 1,000 of them.
CLUSTERED_ORDER_LINES = View(
    "vw_clustered_order_lines",
    "Every line with its order, joined without a shuffle",
    _JOIN_SQL_TEMPLATE.format(hint="", lines="{lines}", huge="false")
    + "UNION ALL"
    + _JOIN_SQL_TEMPLATE.format(
        hint="/*+ BROADCAST(orders) */", lines="{unbucketed_lines}", huge="true"
    ),
)


def _write(
    df: DataFrame,
    table: str,
    path: str,
    num_buckets: int,
    sort_by: Sequence[str],
    bloom_column: str,
) -> None:
    # Range bounds are sampled and the sort columns end with the table's key, so even a skewed order splits evenly.
    (
        df.repartitionByRange(
            "year_month",
            "is_huge",
            expr(f"pmod(hash(order_id), {num_buckets})"),
            *sort_by,
        )
        .write.partitionBy("year_month", "is_huge")
        .bucketBy(num_buckets, "order_id")
        .sortBy(*sort_by)
        .option(f"parquet.bloom.filter.enabled#{bloom_column}", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .saveAsTable(table, format="parquet", mode="overwrite", path=path)
    )


def _publish_unbucketed_view(spark: SparkSession, table: str, path: str) -> str:
    """Register an unbucketed table over the same files, since a bucketed scan reads each bucket in one task."""
    unbucketed_table = f"{table}_unbucketed"
    schema_ddl = spark.table(table).schema.toDDL()
    spark.sql(f"DROP TABLE IF EXISTS {unbucketed_table}")
    spark.sql(
        f"CREATE TABLE {unbucketed_table} ({schema_ddl}) USING parquet PARTITIONED BY (year_month, is_huge) LOCATION {literal(path)}"
    )
    spark.catalog.recoverPartitions(unbucketed_table)
    return unbucketed_table


def write_clustered_tables(
    orders: DataFrame,
    lines: DataFrame,
    output_path: str,
    schema: str,
    num_buckets: int | None = None,
) -> tuple[str, str]:
    """Overwrite both clustered catalog tables from persisted clean orders and lines; return their qualified names.

    Each run writes to a new directory under ``output_path``, so running queries can still read their files. By
    default the bucket count scales with the line count and is large enough to use every core.
    """
    spark = orders.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_buckets = num_buckets or min(
        max(parallelism, ceil(lines.count() / _LINES_PER_BUCKET)), _MAX_BUCKETS
    )
    root_path = files.qualify_path(spark, output_path)
    namespace = create_schema(spark, schema, root_path)
    load_path = f"{root_path}/load-{uuid4().hex[:12]}"
    orders_table = f"{namespace}.{CLUSTERED_ORDERS}"
    lines_table = f"{namespace}.{CLUSTERED_DETAILS}"

    is_hot_key = xxhash64("order_id").isin(hot_keys(lines, ["order_id"]))
    orders = orders.selectExpr(
        "*", f"{year_month('order_date')} AS year_month"
    ).withColumn("is_huge", is_hot_key)
    lines = join_many_to_one(
        lines, orders.select("order_id", "year_month", "is_huge"), ["order_id"]
    )
    order_sort_keys = ["state", "customer_name", "order_id"]
    line_sort_keys = ["category", "sub_category", "payment_mode", "detail_id"]
    run_concurrently(
        spark,
        lambda: _write(
            lines,
            lines_table,
            f"{load_path}/{CLUSTERED_DETAILS}",
            num_buckets,
            line_sort_keys,
            "sub_category",
        ),
        lambda: _write(
            orders,
            orders_table,
            f"{load_path}/{CLUSTERED_ORDERS}",
            num_buckets,
            order_sort_keys,
            "customer_name",
        ),
    )
    unbucketed_table = _publish_unbucketed_view(
        spark, lines_table, f"{load_path}/{CLUSTERED_DETAILS}"
    )
    CLUSTERED_ORDER_LINES.publish(
        spark,
        schema,
        orders=orders_table,
        lines=lines_table,
        unbucketed_lines=unbucketed_table,
    )
    return orders_table, lines_table


def rows_per_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return monthly row counts, order date ranges and total sales for the clustered tables."""
    order_aggs = {
        "order_rows": "count(*)",
        "first_order_date": "min(order_date)",
        "last_order_date": "max(order_date)",
    }
    line_aggs = {
        "line_rows": "count(*)",
        "profitable_lines": "count_if(profit > 0)",
        "total_sales": "sum(amount)",
    }
    monthly_df = orders.groupBy("year_month").agg(*columns(order_aggs))
    return monthly_df.join(
        lines.groupBy("year_month").agg(*columns(line_aggs)), "year_month", "left"
    ).selectExpr(
        *monthly_df.columns,
        "coalesce(line_rows, 0) AS line_rows",
        "coalesce(profitable_lines, 0) AS profitable_lines",
        f"CAST(coalesce(total_sales, 0) AS {MONEY_TOTAL_TYPE}) AS total_sales",
    )
