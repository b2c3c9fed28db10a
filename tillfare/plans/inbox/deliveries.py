"""Incremental staging of retail files. Each file is staged once, regardless of redeliveries or arrival order.

Deliveries are deduplicated by feed, file name and SHA-256 content digest. A file's records carry the minimum id and
load date across its deliveries; this load metadata is updated if an earlier delivery arrives late.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillfare.functions.sql import columns
from tillfare.operators.incremental import get_partition_values
from tillfare.operators.joins import join_many_to_one
from tillfare.plans.inbox.retail_staging import (
    IS_RETAIL,
    RAGGED_RECORDS,
    matches_feed_column_count,
    parse_staging_tables,
)
from tillfare.plans.retail.loads import ORDER_RANGE_PARTITION
from tillfare.plans.retail.schema import STG_DETAILS, STG_ORDERS
from tillfare.session import run_concurrently
from tillfare.sources import csv_text
from tillfare.sources.store import Draft, Snapshot

DELIVERIES = "deliveries"
ARCHIVE = "archive"

_FILE_KEY = ["feed", "file_name", "digest"]
_FIRST_DELIVERY_AGGS = {"file_id": "min(file_id)", "loaded_date": "min(loaded_date)"}
_PARTITION_EXPRS = {
    STG_ORDERS: ORDER_RANGE_PARTITION,
    STG_DETAILS: ORDER_RANGE_PARTITION,
    RAGGED_RECORDS: "feed",
}


@dataclass(frozen=True)
class StagedChanges:
    """Records inserted (``added``) or given new load metadata (``restamped``) by a batch, keyed by table name."""

    added: dict[str, DataFrame]
    restamped: dict[str, DataFrame]


def retail_deliveries(files: DataFrame) -> DataFrame:
    """Filter the inbox to order and order line files, and add a content ``digest`` column."""
    return files.filter(IS_RETAIL).selectExpr(
        "*", "coalesce(sha2(csv_text, 256), 'no text') AS digest"
    )


def _build_archive_rows(files: DataFrame) -> DataFrame:
    valid_count = f"size(filter(records, (record, number) -> number > 0 AND {matches_feed_column_count('record')}))"
    return (
        files.selectExpr("*", f"{csv_text.extract_records('csv_text')} AS records")
        .selectExpr("*", f"CAST({valid_count} AS bigint) AS staged_rows")
        .selectExpr(
            *_FILE_KEY,
            "csv_text",
            "staged_rows",
            "greatest(size(records) - 1, 0) - staged_rows AS bad_records",
        )
    )


def _find_new_or_backdated_files(
    snapshot: Snapshot, deliveries: DataFrame
) -> DataFrame:
    """Return new files and those with a lower id or load date than staged; the latter keep their ``staged_id``."""
    existing = (
        snapshot.read(DELIVERIES)
        if DELIVERIES in snapshot
        else deliveries.filter("false")
    )
    staged = (
        existing.groupBy(_FILE_KEY)
        .agg(*columns(_FIRST_DELIVERY_AGGS))
        .toDF(*_FILE_KEY, "staged_id", "staged_date")
    )
    files = deliveries.groupBy(_FILE_KEY).agg(
        *columns({**_FIRST_DELIVERY_AGGS, "csv_text": "first(csv_text)"})
    )
    changed = files.join(staged, _FILE_KEY, "left").filter(
        "(file_id >= staged_id AND loaded_date >= staged_date) IS NOT TRUE"
    )
    earliest_exprs = [
        "least(file_id, staged_id) AS file_id",
        "least(loaded_date, staged_date) AS loaded_date",
    ]
    return changed.selectExpr(*_FILE_KEY, "csv_text", "staged_id", *earliest_exprs)


def _update_load_metadata(
    draft: Draft, table: str, records: DataFrame, files: DataFrame
) -> None:
    affected_partitions = get_partition_values(records, _PARTITION_EXPRS[table])
    existing = draft.read(table, affected_partitions)
    load_metadata = files.selectExpr(
        "staged_id AS file_id", "struct(file_id, loaded_date) AS stamp"
    )
    updated = join_many_to_one(existing, load_metadata, ["file_id"], "left")
    updated = updated.withColumns(
        {name: coalesce(f"stamp.{name}", name) for name in _FIRST_DELIVERY_AGGS}
    )
    draft.replace_partitions(
        table,
        updated.select(existing.columns),
        _PARTITION_EXPRS[table],
        affected_partitions,
    )


def stage_deliveries(draft: Draft, deliveries: DataFrame) -> StagedChanges:
    """Archive new files from materialized :func:`retail_deliveries` output, and stage or quarantine their records."""
    files = draft.work.materialize(_find_new_or_backdated_files(draft, deliveries))
    new = files.filter("staged_id IS NULL")
    backdated = files.filter("staged_id IS NOT NULL")
    outputs = parse_staging_tables(new) | {
        ARCHIVE: _build_archive_rows(new),
        DELIVERIES: deliveries.drop("csv_text"),
    }
    writes = [
        partial(draft.append, table, df, _PARTITION_EXPRS.get(table))
        for table, df in outputs.items()
    ]
    added = dict(zip(outputs, run_concurrently(draft.spark, *writes)))
    updated = {} if backdated.isEmpty() else parse_staging_tables(backdated)
    run_concurrently(
        draft.spark,
        *[
            partial(_update_load_metadata, draft, *item, backdated)
            for item in updated.items()
        ],
    )
    return StagedChanges(added, updated)


def ingested_files(snapshot: Snapshot) -> DataFrame:
    """Return one row per file with its first delivery, delivery count, and staged and bad record counts."""
    files = (
        snapshot.read(DELIVERIES)
        .groupBy(_FILE_KEY)
        .agg(*columns({**_FIRST_DELIVERY_AGGS, "deliveries": "count(*)"}))
    )
    counts = snapshot.read(ARCHIVE).select(*_FILE_KEY, "staged_rows", "bad_records")
    return files.join(counts, _FILE_KEY).select(
        "file_id",
        "feed",
        "file_name",
        "loaded_date",
        "deliveries",
        "staged_rows",
        "bad_records",
    )
