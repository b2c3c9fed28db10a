"""Checkpointing and materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillfare.session import is_local
from tillfare.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may leave it unset, and gets a new folder."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillfare-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillfare/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for aggregates that are read back in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute a SQL aggregate in the same pass, avoiding a second job."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, expr(f"{agg_expr} AS result"))),
        observation.get["result"],
    )


class Workspace:
    """A scratch directory for intermediate results. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def materialize(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write a DataFrame to Parquet, optionally partitioned by the ``split_by`` column, and read it back."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=split_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        files.delete_folder(self._spark, self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are not cleaned up.

    Best for large results, since downstream reads benefit from pruning and size statistics.
    """
    return Workspace(df.sparkSession).materialize(df)
