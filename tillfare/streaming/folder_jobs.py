"""Builders for streaming jobs that read from a data directory and write to a caller-supplied store."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.plans.inbox.files import INBOX_FILES, INBOX_SCHEMA
from tillfare.plans.mobility.schema import COLUMNS, STG_MOBILITY
from tillfare.plans.retail.cleaning import clean_orders
from tillfare.plans.retail.schema import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    STG_DETAILS,
    STG_ORDERS,
    read_orders,
)
from tillfare.sources.store import Store
from tillfare.sources.tables import build_staging_schema, stream_table
from tillfare.streaming import inbox, lines, mobility, orders
from tillfare.streaming.job import StreamJob


class _FolderSource:
    """Exposes a data directory's tables as streams, and its cleaned orders as a static DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def files(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, INBOX_FILES, INBOX_SCHEMA)

    def lines(self) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, STG_DETAILS, build_staging_schema(LINE_COLUMNS)
        )

    def orders(self) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, STG_ORDERS, build_staging_schema(ORDER_COLUMNS)
        )

    def reports(self) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, STG_MOBILITY, build_staging_schema(COLUMNS)
        )

    def fixed_orders(self) -> DataFrame:
        return clean_orders(read_orders(self.spark, self.data_dir))


_JOB_BUILDERS = {
    "inbox-ingest": lambda source, store: inbox.ingest(source.files(), store),
    "clean-lines": lambda source, store: lines.clean_lines(source.lines(), store),
    "order-upsert": lambda source, store: orders.order_upsert(source.orders(), store),
    "orphan-alerts": lambda source, store: orders.orphan_alerts(
        source.lines(), source.orders(), store
    ),
    "category-sales": lambda source, store: lines.monthly_category_sales(
        source.lines(), source.fixed_orders(), store
    ),
    "customer-tiers": lambda source, store: lines.customer_tiers(
        source.lines(), source.fixed_orders(), store
    ),
    "quality-monitor": lambda source, store: lines.quality_monitor(
        source.lines(), store
    ),
    "mobility-totals": lambda source, store: mobility.monthly_totals(
        source.reports(), store
    ),
}
JOB_NAMES = tuple(_JOB_BUILDERS)


def build_folder_job(name: str, data_dir: str, store: Store) -> StreamJob:
    """Build one of the jobs in ``JOB_NAMES``. If it has used ``store`` before, it resumes from its checkpoint."""
    return _JOB_BUILDERS[name](_FolderSource(store.spark, data_dir), store)
