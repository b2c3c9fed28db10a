"""Streaming writes to a store with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillfare.session import get_shuffle_partitions
from tillfare.sources.store import Draft, Store

_LAST_BATCH_KEY = "last_micro_batch"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_SETTINGS_LOCK = Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset configs while a query starts and copies the session configuration.

    State grows with the data, so it is stored in RocksDB rather than on the JVM heap.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    with _SETTINGS_LOCK:
        missing_confs = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_confs.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_confs:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``apply(draft, batch_df)`` handler that processes each micro-batch.

    The store commits a micro-batch's tables together with its batch ID, so a batch that Spark replays after
    a restart is detected and skipped. The streaming checkpoint is kept under the store root.
    """

    stream: DataFrame
    store: Store
    apply: Callable[[Draft, DataFrame], object]
    output_mode: str = "update"

    def catch_up(self) -> Store:
        """Process all available data, stop, and return the store."""
        self._start(availableNow=True).awaitTermination()
        if not self.store.snapshot().version:
            with self.store.update() as draft:
                self.apply(
                    draft, self.store.spark.read.load([], "parquet", self.stream.schema)
                )
        return self.store

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that processes new data at the given trigger interval until stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.stream.writeStream.foreachBatch(self._publish)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.stream.sparkSession):
            return writer.start(checkpointLocation=f"{self.store.root}/_stream")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state when a batch is evaluated, so every batch must be evaluated once, even a replayed one.
        if batch_id <= self.store.snapshot().notes.get(_LAST_BATCH_KEY, -1):
            batch_df.write.save(format="noop", mode="append")
            return
        with self.store.update() as draft:
            self.apply(draft, draft.work.materialize(batch_df))
            draft.notes[_LAST_BATCH_KEY] = batch_id


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of the key columns once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An update-mode aggregation collapses
    them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    timestamped_df = stream_df.selectExpr(*keys, "current_timestamp() AS batch_time")
    flagged_df = timestamped_df.groupBy(*keys).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")
