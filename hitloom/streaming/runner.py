"""Helpers for starting streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hitloom.session import default_settings, is_local
from hitloom.sources.files import Location
from hitloom.sources.tables import BatchLabel, Sink

_STREAMING_CONF = {
    # None of these jobs emit output for an empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # State grows with key cardinality, so store it in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Without its native library, Hadoop spawns subprocesses for every local file that the default
# checkpoint manager creates or renames. Local renames are atomic and local files have checksums.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval (in seconds) for a streaming job.

    If ``every`` is None, the job processes all available data and then stops.
    """

    checkpoint: str
    every: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A running job, backed by a single streaming query that reads its source once."""

    query: StreamingQuery

    def wait(self) -> None:
        """Block until the query terminates, raising its error on failure. Stop it on interrupt."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        self.query.stop()


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchLabel], None],
    schedule: StreamConfig,
    mode: str = "append",
) -> StreamJob:
    """Call ``batch_handler(batch_df, label)`` per micro-batch. Retries reuse the same label."""
    spark = stream_df.sparkSession
    conf = dict(_STREAMING_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Location(spark, schedule.checkpoint).is_local():
        conf.update(_LOCAL_CHECKPOINT_CONF)
    query_future: Future[StreamingQuery] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and unique to each checkpoint.
        batch_handler(batch_df, BatchLabel(query_future.result().id, batch_id))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.every} seconds")
    # The query copies the session config at startup, so the overrides can be temporary.
    with default_settings(spark, conf):
        query_future.set_result(
            writer.option("checkpointLocation", schedule.checkpoint).start()
        )
    return StreamJob(query_future.result())


def write_batches(
    stream_df: DataFrame, sink: Sink, schedule: StreamConfig, mode: str = "append"
) -> StreamJob:
    """Write each micro-batch to ``sink`` exactly once.

    In complete mode each batch overwrites the sink; otherwise it is appended.
    """
    write_fn = sink.replace if mode == "complete" else sink.append

    def write_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        if sink.has(label):
            # Already written, but the batch must still run to completion to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, label)

    return for_each_batch(stream_df, write_batch, schedule, mode)


def write_snapshots(
    aggregate_df: DataFrame, sink: Sink, schedule: StreamConfig
) -> StreamJob:
    """Overwrite ``sink`` with the full result of ``aggregate_df`` on every trigger."""
    return write_batches(aggregate_df, sink, schedule, "complete")
