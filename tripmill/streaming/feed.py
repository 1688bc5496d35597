"""Configure and start streaming queries over a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.session import clone_session

# Aggregation state is never evicted, so it grows over time and must be kept off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """Input directory, checkpoint location and micro-batch settings for one streaming job.

    `progress` is the checkpoint location: a shared directory that no other job uses. Without a trigger
    `interval` such as "1 minute", the job processes the available files and stops. `partitions` overrides
    the session's shuffle partition count for this job; a monitor keeps one state store per partition.
    """

    inbox: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all files under `inbox` recursively as a stream with the given schema.

        The stream uses a cloned session so that its settings do not affect the caller's session.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        session = clone_session(spark, _ROCKSDB_STATE_STORE_CONF | shuffle_conf)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = session.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox)

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start or resume the query, passing each micro-batch's new or updated rows to `write_batch`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
        )
        return writer.foreachBatch(
            lambda batch_df, _batch_id: write_batch(batch_df)
        ).start()
