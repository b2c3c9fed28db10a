"""Entry points for inbox jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.operators.incremental import BACKFILL_RUNS
from tillfare.plans.inbox import daily_load, files, mobility_files, retail_staging
from tillfare.plans.retail.loads import KPI_BY_MONTH
from tillfare.sources.catalog import PREVIEW_SCHEMA
from tillfare.sources.store import Store


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file's header before loading."""
    return files.header_audit(files.read_inbox(spark, data_dir))


def mobility_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, columns and first five records of every delivered mobility file."""
    return files.file_previews(
        files.read_inbox(spark, data_dir).filter(f"feed = '{files.MOBILITY_FEED}'")
    )


def clean_mobility_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered mobility files into one CSV, and return its rows."""
    return mobility_files.clean_files(
        files.read_inbox(spark, data_dir), Store.scratch(spark, "mobility-files")
    )


def retail_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered order and order line files into staging tables, and return their rows."""
    store = Store.scratch(spark, "staging")
    retail_staging.load_staging(
        files.read_inbox(spark, data_dir), store, PREVIEW_SCHEMA
    )
    return retail_staging.staged_records(store.snapshot())


def retail_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered retail files incrementally over several runs, and return the resulting monthly KPIs."""
    store = Store.scratch(spark, "daily-load")
    daily_load.load_deliveries(files.read_inbox(spark, data_dir), store, BACKFILL_RUNS)
    return store.read(KPI_BY_MONTH).orderBy("year_month")
