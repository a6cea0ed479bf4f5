"""Base class for streaming jobs, providing table storage, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemap.runtime.scratch import Counted, materialize
from tastemap.runtime.settings import preferring
from tastemap.sources.versions import BatchTable, Transform

# Arbitrarily late events are accepted, so state never expires. Use RocksDB to keep it on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``. Restart with the same path to resume.

    On restart, Spark replays the incomplete batch with the same batch ID. Replays are idempotent because tables
    commit each ID only once, and a batch reads them only as of its own ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: str,
        merge: Transform | None = None,
        key: str | None = None,
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge, key)

    def pin_inputs(self) -> None:
        """Snapshot the job's initial inputs on first start, so later changes to them have no effect."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def process(self, batch: Counted, batch_id: int) -> None:
        """Process one checkpointed batch of the prepared stream and commit the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed batch. Safe to call while the job is running."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, e.g. ``"1 minute"``. If unset, process the available input and stop."""
        self.pin_inputs()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.process(materialize(batch_df), batch_id)
        )
        with preferring(self.spark, _STATE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
