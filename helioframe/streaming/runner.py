"""Start streaming queries with a checkpoint directory, trigger and state store."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchAction = Callable[[DataFrame], None]

# State grows without bound when there is no watermark, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query, checkpointing to `progress_dir`.

    With an `interval` such as "5 minutes", the query keeps running. Otherwise it processes available data and stops.
    """

    progress_dir: str
    interval: str | None = None

    def start(self, df: DataFrame, write_batch: BatchAction) -> StreamingQuery:
        """Pass each micro-batch of a stateless stream to `write_batch`, which must be idempotent."""
        return self._start(
            df, df.writeStream.foreachBatch(lambda batch, _: write_batch(batch))
        )

    def start_aggregation(
        self, aggregated: DataFrame, write_batch: BatchAction
    ) -> StreamingQuery:
        """Pass the groups updated by each micro-batch to `write_batch`, which must be idempotent."""
        writer = aggregated.writeStream.outputMode("update")
        return self._start(
            aggregated, writer.foreachBatch(lambda batch, _: write_batch(batch))
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        conf = df.sparkSession.conf
        # A query copies the session config at startup, so these defaults are set only until it has started.
        with _SETTINGS_LOCK:
            unset_keys = [
                name for name in _STATE_SETTINGS if conf.get(name, None) is None
            ]
            try:
                for name in unset_keys:
                    conf.set(name, _STATE_SETTINGS[name])
                return (
                    writer.option("checkpointLocation", self.progress_dir)
                    .trigger(**trigger)
                    .start()
                )
            finally:
                for name in unset_keys:
                    conf.unset(name)
