"""A versioned table store that commits all of a job's output tables atomically.

Plain Parquet has no transactions, so every output is written to a new directory and the job commits by
adding a small JSON manifest with each table's current directories and the job's progress. Readers use the
latest manifest. A job that fails partway has committed nothing and can safely be rerun.

A store supports one writer at a time. Nothing is overwritten or deleted, so running queries are never
affected; :meth:`Store.superseded_folders` lists the unreferenced directories for a retention job.
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillfare.errors import ConcurrentUpdateError
from tillfare.sources import csv_files, files, scratch

_LOG = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_SET_ASIDE = "set-aside"

# Maps each partition of a table to its directories, relative to the store root.
_PartitionFolders = dict[str, list[str]]


def _merge_partition_folders(
    existing: _PartitionFolders, added: _PartitionFolders
) -> _PartitionFolders:
    return existing | {name: existing.get(name, []) + added[name] for name in added}


@dataclass
class Snapshot:
    """The tables of a store as of one version. ``notes`` holds job metadata that persists across versions."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def partitions(self, table: str) -> set[str]:
        """Return the partition names of a partitioned table."""
        return set(self.tables[table]["folders"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        return [
            f"{self.root}/{folder}"
            for partition, folders in self.tables[table]["folders"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        metadata = self.tables[table]
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return csv_files.read_csv(
                self.spark, self.folders(table, partitions), schema
            )
        return self.spark.read.load(
            self.folders(table, partitions), metadata["format"], schema
        )

    def plus_stored(
        self, table: str, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with the table or the given partitions of it. Return ``df`` if the table does not exist."""
        return (
            self.read(table, partitions).unionByName(df, allowMissingColumns=True)
            if table in self
            else df
        )


@dataclass
class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to the job that makes them.

    ``partition_expr`` is a SQL expression whose values must be non-null and valid in directory names. Data
    materialized in ``work`` is deleted when the draft is committed or aborted.
    """

    work: scratch.Workspace = field(kw_only=True)

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._record(
            table, df, file_format, None, self._write(table, df, file_format, None)
        )
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_expr: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the appended rows read back from storage."""
        existing = self._folders_by_partition(table, partition_expr)
        added = self._write(table, df, "parquet", partition_expr)
        self._record(
            table,
            df,
            "parquet",
            partition_expr,
            _merge_partition_folders(existing, added),
        )
        return self._open([folder for (folder,) in added.values()], df.schema)

    def append_where(
        self, table: str, df: DataFrame, partition_expr: str, condition: str
    ) -> DataFrame:
        """Append the rows that match ``condition`` and return the rest, evaluating ``df`` only once.

        There is no shuffle, so each task should hold rows from only a few partitions. Unmatched rows are written
        next to the appended ones, in a directory that no manifest references.
        """
        existing = self._folders_by_partition(table, partition_expr)
        routing_expr = (
            f"IF({condition}, CAST({partition_expr} AS string), '{_SET_ASIDE}')"
        )
        added = self._write(table, df, "parquet", routing_expr, rebalance=False)
        unmatched_folders = added.pop(_SET_ASIDE, [])
        self._record(
            table,
            df,
            "parquet",
            partition_expr,
            _merge_partition_folders(existing, added),
        )
        return self._open(unmatched_folders, df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: str,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions with ``df``. Any of them that receives no rows is dropped."""
        retained = {
            k: v
            for k, v in self._folders_by_partition(table, partition_expr).items()
            if k not in partitions
        }
        written = self._write(table, df, "parquet", partition_expr)
        unexpected = sorted(written.keys() - set(partitions))
        if unexpected:
            raise ValueError(
                f"Rows for {table} fall outside the partitions being replaced: {', '.join(unexpected)}"
            )
        self._record(table, df, "parquet", partition_expr, retained | written)

    def _open(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            [f"{self.root}/{folder}" for folder in folders], "parquet", schema
        )

    def _folders_by_partition(
        self, table: str, partition_expr: str | None
    ) -> _PartitionFolders:
        if table in self and self.tables[table]["partition"] != partition_expr:
            raise ValueError(
                f"{table} in {self.root} is partitioned in another way; load into a new store"
            )
        return dict(self.tables[table]["folders"]) if table in self else {}

    def _record(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        partition_expr: str | None,
        folders: _PartitionFolders,
    ) -> None:
        schema = df.schema.jsonValue()
        self.tables[table] = {
            "format": file_format,
            "schema": schema,
            "partition": partition_expr,
            "folders": folders,
        }

    def _write(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        partition_expr: str | None,
        rebalance: bool = True,
    ) -> _PartitionFolders:
        folder = f"{table}/v{self.version + 1}-{uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        if partition_expr is None:
            if file_format == "csv":
                csv_files.write_csv(df, path)
            else:
                df.write.save(path, file_format, ignoreNullFields="false")
            return {_UNPARTITIONED: [folder]}
        with_partition_df = df.selectExpr(
            "*", f"CAST({partition_expr} AS string) AS {_PARTITION_COLUMN}"
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        output_df = (
            with_partition_df.hint("rebalance", _PARTITION_COLUMN)
            if rebalance
            else with_partition_df
        )
        output_df.write.save(path, file_format, partitionBy=_PARTITION_COLUMN)
        written = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: [f"{folder}/{name}"] for name in written}


class Store:
    """An output directory whose tables are versioned and committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Store":
        """Return a new, empty store under the checkpoint directory."""
        return cls(spark, scratch.new_scratch_path(spark, prefix))

    def snapshot(self) -> Snapshot:
        """Return the latest version. All tables read from it reflect the same commit."""
        return Snapshot(self.spark, self.root, **self._newest())

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an exception."""
        with scratch.Workspace(self.spark) as workspace:
            draft = Draft(self.spark, self.root, **self._newest(), work=workspace)
            yield draft
        version = draft.version + 1
        manifest = json.dumps(
            {"version": version, "tables": draft.tables, "notes": draft.notes}
        )
        try:
            files.create_text(self.spark, self._version_file(version), manifest)
        except FileExistsError as exc:
            raise ConcurrentUpdateError(
                f"Version {version} of {self.root} exists already"
            ) from exc
        _LOG.info(
            "Published version %d of %s: %s",
            version,
            self.root,
            ", ".join(draft.tables),
        )

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends, preserving the table's partitioning."""
        with self.update() as draft:
            metadata = draft.tables[table]
            df = draft.read(table)
            if metadata["partition"]:
                draft.replace_partitions(
                    table, df, metadata["partition"], draft.partitions(table)
                )
            else:
                draft.replace(table, df.hint("rebalance"), metadata["format"])

    def superseded_folders(self) -> list[str]:
        """List data directories that the latest version does not reference. Call only while no job is writing."""
        snapshot = self.snapshot()
        unreferenced = []
        for table in sorted(snapshot.tables):
            referenced = {
                folder.rsplit(f"/{_PARTITION_COLUMN}=", 1)[0]
                for folder in snapshot.folders(table)
            }
            table_dir = f"{self.root}/{table}"
            all_folders = [
                f"{table_dir}/{name}"
                for name in files.list_names(self.spark, table_dir)
            ]
            unreferenced += [
                folder for folder in all_folders if folder not in referenced
            ]
        return unreferenced

    def _version_file(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{version:010d}.json"

    def _newest(self) -> dict[str, Any]:
        # Streaming jobs create too many versions to list. Version numbers are contiguous, so use exponential search.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return (
            json.loads(files.read_text(self.spark, self._version_file(version)))
            if version
            else {}
        )
