"""Idempotent streaming ingestion of retail files: each file is staged once, even if it is redelivered."""

from pyspark.sql import DataFrame

from tillfare.plans.inbox import deliveries
from tillfare.sources.store import Store
from tillfare.streaming.job import StreamJob


def ingest(files_df: DataFrame, store: Store) -> StreamJob:
    """Archive each new file, and append its records to the staging tables or the quarantine table."""
    return StreamJob(
        deliveries.retail_deliveries(files_df), store, deliveries.stage_deliveries
    )


def ingested_files(store: Store) -> DataFrame:
    """Return one row per file processed by :func:`ingest`."""
    return deliveries.ingested_files(store.snapshot())
