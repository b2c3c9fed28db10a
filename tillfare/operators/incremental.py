"""Incremental, exactly-once loading of daily batches into stored tables."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, count, expr, struct

from tillfare.errors import ChangedBatchError, DataQualityError
from tillfare.functions.sql import quote_literals, quoted
from tillfare.operators.joins import TASK_COLUMN, Placement
from tillfare.operators.sizing import fits_broadcast
from tillfare.session import run_concurrently
from tillfare.sources.store import Draft, Snapshot, Store

# Number of runs that a full backfill of daily batches is split into.
BACKFILL_RUNS = 3

_LOADED_BATCHES_KEY = "loaded_batches"


def get_partition_values(rows: DataFrame, partition_expr: str) -> set[str]:
    """Collect the distinct partition values. Partitions are low-cardinality by design: months, years or buckets."""
    return {
        value
        for (value,) in rows.selectExpr(f"CAST({partition_expr} AS string)")
        .distinct()
        .collect()
    }


def filter_new_rows(
    snapshot: Snapshot,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
    placement: Placement | None = None,
) -> DataFrame:
    """Return the rows whose key is not in the table, scanning only the ``partitions`` that could contain it.

    The table is not shuffled for a small batch. Rows already partitioned by ``TASK_COLUMN`` are not reshuffled either,
    given a ``placement`` that co-partitions existing and incoming rows with the same key.
    """
    if table not in snapshot:
        return rows
    existing_df = snapshot.read(table, partitions)
    incoming_keys_df = rows.select(*keys)
    if not fits_broadcast(existing_df.select(*keys)):
        if fits_broadcast(incoming_keys_df):
            existing_df = existing_df.join(
                broadcast(incoming_keys_df), list(keys), "left_semi"
            )
        if placement:
            existing_df = placement.send(
                placement.label(existing_df).select(*keys, TASK_COLUMN)
            )
            keys = [*keys, TASK_COLUMN]
    return rows.join(existing_df.select(*keys), list(keys), "left_anti").select(
        rows.columns
    )


def upsert(
    draft: Draft,
    table: str,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition_expr: str,
    find_existing: Callable[[DataFrame], DataFrame] | None = None,
) -> set[str]:
    """Upsert rows into a partitioned table and return the partitions that were read and rewritten.

    ``combine`` reduces existing and incoming rows to one row per key and must be associative, as it is applied in
    stages. If a key can move between partitions, ``find_existing(updates_df)`` must return the existing rows for the
    incoming keys.
    """
    if table not in draft:
        draft.append(table, combine(updates_df), partition_expr)
        return draft.partitions(table)
    updates_df = draft.work.materialize(combine(updates_df))
    affected_partitions = get_partition_values(
        (
            find_existing(updates_df).unionByName(updates_df)
            if find_existing
            else updates_df
        ),
        partition_expr,
    )
    draft.replace_partitions(
        table,
        combine(draft.read(table, affected_partitions).unionByName(updates_df)),
        partition_expr,
        affected_partitions,
    )
    return affected_partitions


def get_loaded_batches(snapshot: Snapshot, table: str) -> set[str]:
    """Return the ``loaded_date`` of every batch already loaded into the store from a staging table."""
    return set(snapshot.notes.get(_LOADED_BATCHES_KEY, {}).get(table, []))


def _batch_range_predicate(
    start_date: str, end_date: str, excluded_dates: set[str]
) -> str:
    excluded_literals = [
        f"DATE'{day}'"
        for day in sorted(excluded_dates)
        if start_date <= day <= end_date
    ]
    range_predicate = (
        f"loaded_date >= DATE'{start_date}' AND loaded_date <= DATE'{end_date}'"
    )
    return (
        f"{range_predicate} AND loaded_date NOT IN ({', '.join(excluded_literals)})"
        if excluded_literals
        else range_predicate
    )


def _summarize_batches(rows: DataFrame, hash_input: Column) -> dict[str, str]:
    """Return a checksum for each batch, made of its row count and the sum of the hashes of ``hash_input``."""
    checksum = concat_ws(":", count("*"), F.sum(F.hash(hash_input)))
    return dict(rows.groupBy(expr("string(loaded_date)")).agg(checksum).collect())


def _validate_staged_batches(
    snapshot: Snapshot, table: str, rows: DataFrame
) -> dict[str, dict]:
    """Return checksums for new or rewritten staged batches, raising if a loaded batch's content has changed.

    If a batch's row count and source files are unchanged, only its ``loaded_date`` column is read.
    """
    loaded_batches = snapshot.notes.get(_LOADED_BATCHES_KEY, {}).get(table, {})
    try:
        metadata = rows.metadataColumn("_metadata")
        file_checksums = _summarize_batches(
            rows,
            struct(
                metadata.file_path, metadata.file_size, metadata.file_modification_time
            ),
        )
    except AnalysisException:
        file_checksums = {}
    unchanged_dates = [
        day
        for day, batch in loaded_batches.items()
        if file_checksums.get(day, "") == batch["origin"]
    ]
    unverified_df = (
        rows.filter(
            f"(string(loaded_date) IN ({quote_literals(unchanged_dates)})) IS NOT TRUE"
        )
        if unchanged_dates
        else rows
    )
    content_checksums = _summarize_batches(
        unverified_df, struct(*map(quoted, sorted(rows.columns)))
    )
    if None in content_checksums:
        raise DataQualityError(
            {
                f"null loaded_date in {table}": int(
                    content_checksums[None].partition(":")[0]
                )
            }
        )
    if changed_dates := sorted(
        day
        for day in content_checksums.keys() & loaded_batches.keys()
        if content_checksums[day] != loaded_batches[day]["content"]
    ):
        raise ChangedBatchError(table, changed_dates)
    return {
        day: {"origin": file_checksums.get(day), "content": checksum}
        for day, checksum in content_checksums.items()
    }


def split_into_runs(days: Collection[str], num_runs: int) -> Iterator[tuple[str, ...]]:
    """Split days into at most ``num_runs`` runs, oldest first."""
    return batched(sorted(days), max(ceil(len(days) / num_runs), 1))


def load_pending_batches(
    store: Store,
    staging_tables: Mapping[str, DataFrame],
    load: Callable[..., object],
    num_runs: int = 1,
) -> None:
    """Call ``load(draft, *batches)`` for the batches not yet loaded into the store, oldest first.

    A batch is all rows of a staging table with the same ``loaded_date``. The backlog is split into ``num_runs`` runs.
    Each run commits its rows together with the list of batches it loaded, so an interruption loses at most one run.
    Reloading a batch is a no-op, unless its rows have changed: then ``ChangedBatchError`` is raised and nothing is loaded.
    """
    snapshot = store.snapshot()
    checksums = run_concurrently(
        store.spark,
        *[
            partial(_validate_staged_batches, snapshot, *table)
            for table in staging_tables.items()
        ],
    )
    staged_batches = dict(zip(staging_tables, checksums))
    pending_dates = {
        day
        for table in staging_tables
        for day in staged_batches[table].keys() - get_loaded_batches(snapshot, table)
    }
    if not pending_dates and not snapshot.version:
        with store.update() as draft:
            load(draft, *[df.filter("false") for df in staging_tables.values()])

    for days in split_into_runs(pending_dates, num_runs):
        with store.update() as draft:
            loaded_dates = {
                table: get_loaded_batches(draft, table) for table in staging_tables
            }
            load(
                draft,
                *[
                    df.filter(
                        _batch_range_predicate(days[0], days[-1], loaded_dates[table])
                    )
                    for table, df in staging_tables.items()
                ],
            )
            for table, batches in staged_batches.items():
                processed_batches = {
                    day: batches[day]
                    for day in sorted(batches.keys() & {*loaded_dates[table], *days})
                }
                draft.notes.setdefault(_LOADED_BATCHES_KEY, {}).setdefault(
                    table, {}
                ).update(processed_batches)
