"""Start streaming queries that write to a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewledger.workspace import session_settings, settings_lock

# State grows with the number of contracts, so store it on disk rather than on the heap. Values
# already set on the session take precedence over these defaults.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _override_stream_conf(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies at startup."""
    conf = spark.conf
    with settings_lock:
        overrides = {
            key: conf.get(key, default) for key, default in _ROCKSDB_STATE_CONF.items()
        }
        if max_partitions:
            overrides[_SHUFFLE_PARTITIONS_KEY] = min(
                max_partitions, int(conf.get(_SHUFFLE_PARTITIONS_KEY))
            )
        with session_settings(spark, overrides):
            yield


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    If ``every`` is an interval such as ``5 minutes``, the query runs until stopped. Otherwise it
    processes all available data and terminates, which suits scheduled runs.

    Adaptive query execution cannot coalesce state store partitions, and each adds fixed overhead
    per batch. Set ``max_partitions`` to cap their number for feeds known to be small.
    """

    checkpoint: str
    every: str | None = None
    max_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows and ID to ``write_batch``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with _override_stream_conf(stream_df.sparkSession, self.max_partitions):
            return writer.start()
