"""Table and view definitions, and their registration in the Spark catalog for SQL clients."""

import json
import logging
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tillfare.functions.sql import literal, quoted
from tillfare.sources.store import Snapshot

# Catalog schema used by jobs that run on a data directory only to return a result.
PREVIEW_SCHEMA = "tillfare_preview"

_LOG = logging.getLogger(__name__)
_CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in characters."""

    name: str
    type: str
    comment: str
    max_length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet does not enforce constraints; see :mod:`tillfare.operators.constraints`."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each column that declares one."""
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            ]
        )

    def publish(self, snapshot: Snapshot, schema: str) -> str:
        """Register the snapshot's files as an external table and return its qualified name. Never deletes files.

        If the existing table matches this definition, only its location is updated, so it stays available to
        readers. Otherwise it is replaced.
        """
        spark, (path,) = snapshot.spark, snapshot.folders(self.name)
        ddl = ", ".join(
            f"{field.name} {field.type} COMMENT {literal(field.comment)}"
            for field in self.fields
        )
        with _CATALOG_LOCK:
            name = create_schema(spark, schema, snapshot.root) + "." + quoted(self.name)
            if spark.catalog.tableExists(name):
                metadata = json.loads(
                    spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
                )
                if self._is_described_by(metadata) and spark.table(
                    name
                ).schema == DataType.fromDDL(ddl):
                    spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(path)}")
                    spark.catalog.refreshTable(name)
                    return name
                _unregister_relation(spark, schema, metadata, snapshot.root)
            comment = literal(self.comment)
            location = literal(path)
            spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet COMMENT {comment} LOCATION {location}"
            )
        return name

    def _is_described_by(self, metadata: dict) -> bool:
        expected = {"type": "EXTERNAL", "provider": "parquet", "comment": self.comment}
        return all(
            metadata.get(key) == expected.get(key)
            for key in (*expected, "partition_columns", "bucket_columns")
        )


def _unregister_relation(
    spark: SparkSession, schema: str, metadata: dict, root: str
) -> None:
    """Drop or rename a table or view, keeping its files. A plain DROP would delete a managed table's data."""
    name = f"{quoted(schema)}.{quoted(metadata['table_name'])}"
    suffix = uuid4().hex[:12]
    _LOG.warning(
        "Replacing %s, which is not as declared. It was at %s",
        name,
        metadata.get("location"),
    )
    if metadata["type"] == "MANAGED" and metadata.get("partition_columns"):
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {quoted(schema)}.{metadata['table_name']}_replaced_{suffix}"
        )
        return
    if metadata["type"] == "MANAGED":
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {literal(f'{root}/_nothing-{suffix}')}"
        )
    spark.sql(f"DROP {'VIEW' if metadata['type'] == 'VIEW' else 'TABLE'} {name}")


@dataclass(frozen=True)
class View:
    """A view definition. ``select`` is Spark SQL with a ``{placeholder}`` for each input relation."""

    name: str
    comment: str
    select: str

    def over(self, **inputs: DataFrame) -> DataFrame:
        """Run the query against the given DataFrames without registering the view."""
        return next(iter(inputs.values())).sparkSession.sql(self.select, **inputs)

    def publish(self, spark: SparkSession, schema: str, **relations: str) -> str:
        """Create or replace the catalog view over the named relations and return its qualified name."""
        name = f"{quoted(schema)}.{quoted(self.name)}"
        query = self.select.format(**relations)
        with _CATALOG_LOCK:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} COMMENT {literal(self.comment)} AS {query}"
            )
        return name


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view, blocking while another thread holds the catalog lock."""
    with _CATALOG_LOCK:
        return spark.table(name)


def create_schema(spark: SparkSession, schema: str, root: str) -> str:
    """Create a catalog schema under ``root`` if it does not exist, and return its quoted name."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {literal(f'{root}/_schema')}"
    )
    return quoted(schema)
