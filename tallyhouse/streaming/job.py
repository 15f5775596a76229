"""Base classes for streaming jobs: checkpointing, micro-batch handling and result storage."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import settings
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

# Use RocksDB: these jobs track every order id, and the default store keeps all keys on the heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that resumes from the checkpoint under ``root``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state Spark manages."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare``'s output. A restart may replay the last batch.

        Evaluating the batch updates the state store, so evaluate it once, or ``stage`` it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``1 minute``.

        Without an interval, the query processes the available data and stops. The state is
        permanently tied to the ``spark.sql.shuffle.partitions`` value of the first run.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        configured_provider = self.spark.conf.get(
            f"{_STATE_STORE_PREFIX}.providerClass", None
        )
        with settings(self.spark, {} if configured_provider else _ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all new data since the last run, blocking until it is written."""
        self.start(stream_df).awaitTermination()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging path, overwriting the previous batch, and read it back.

        The result is a static table that is safe to read repeatedly and can use adaptive query
        execution, which Spark disables inside a stateful stream.
        """
        path = f"{self.root}/staged_batch"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class SnapshotJob(StreamJob):
    """A job that publishes a new snapshot after every batch.

    The snapshot version is the batch id, so replayed batches are detected and running totals can
    be carried from one snapshot to the next without double counting.
    """

    table: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = SnapshotStore(spark, f"{root}/output")

    @abstractmethod
    def update(
        self, batch_df: DataFrame, previous: Snapshot | None, snapshot: Snapshot
    ) -> None:
        """Populate ``snapshot`` from the batch and ``previous`` (``None`` for the first batch)."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.output.current()
        if previous and previous.version >= batch_id:
            # A replayed batch is already published, but must be evaluated to update the state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with self.output.publish(batch_id) as snapshot:
            self.update(batch_df, previous, snapshot)

    def result(self) -> DataFrame:
        return self.output.read(self.table)
