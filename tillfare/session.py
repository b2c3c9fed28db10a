"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, cleanup and diagnostics; results are the same without them.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Return a tuned session that uses the master set by ``spark-submit``."""
    return (
        SparkSession.builder.appName("tillfare")
        .config(map={**TUNING_CONFIG, **(config or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int = 8, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned local-mode session with one shuffle partition per core."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even small ones are worth splitting across cores.
        "spark.sql.files.openCostInBytes": str(256 << 10),
    }
    return get_session({**local_config, **(config or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size automatically."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns the results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
