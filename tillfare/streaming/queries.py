"""Streaming jobs bound to a data folder.

Each takes ``(spark, data_dir)``, streams the folder's tables into a new store until it has caught up, and
returns the result. To keep a job running, or to resume it later, use ``folder_jobs`` with your own store.
"""

from pyspark.sql import DataFrame, SparkSession

from tillfare.sources.store import Store
from tillfare.streaming import inbox, lines, mobility, orders
from tillfare.streaming.folder_jobs import build_folder_job


def _run_job_to_completion(spark: SparkSession, data_dir: str, job_name: str) -> Store:
    return build_folder_job(
        job_name, data_dir, Store.scratch(spark, job_name)
    ).catch_up()


def inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and archive the delivered retail files, and return one row per file."""
    return inbox.ingested_files(_run_job_to_completion(spark, data_dir, "inbox-ingest"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, standardise and deduplicate the order lines."""
    return _run_job_to_completion(spark, data_dir, "clean-lines").read(
        lines.VALID_LINES
    )


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each order."""
    return orders.current_orders(
        _run_job_to_completion(spark, data_dir, "order-upsert")
    )


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines whose order did not arrive within seven days."""
    return orders.overdue_lines(
        _run_job_to_completion(spark, data_dir, "orphan-alerts")
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by category."""
    return _run_job_to_completion(spark, data_dir, "category-sales").read(
        lines.CATEGORY_SALES
    )


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend and tier."""
    return lines.current_customers(
        _run_job_to_completion(spark, data_dir, "customer-tiers")
    )


def quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly defect rate of the order lines."""
    return _run_job_to_completion(spark, data_dir, "quality-monitor").read(
        lines.WEEKLY_QUALITY
    )


def mobility_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current mobility reports into monthly totals."""
    return _run_job_to_completion(spark, data_dir, "mobility-totals").read(
        mobility.MONTHLY_TOTALS
    )
