"""Streaming sinks with exactly-once output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydiff.session import SHUFFLE_PARTITIONS, is_conf_set, session_settings

# Keep state on disk rather than on the heap, unless the session config overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # No job here relies on the watermark to emit rows, so eviction can wait for the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_CHANGELOGS = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_LONG_RUNNING_DEFAULTS = {_CHANGELOGS: "true"}
_SCHEDULED_DEFAULTS = {
    # Changelogs speed up commits but are replayed on every restart. A job that stops after
    # catching up checkpoints the new state files instead, which the next run only has to open.
    _CHANGELOGS: "false",
    # The next run loads its own copy of the state, so executors can unload this one.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@dataclass(frozen=True)
class Sink:
    """Output location and trigger settings for a streaming job.

    The checkpoint is stored in ``<path>/checkpoint``, next to the output tables, so that the two
    stay in sync. ``every`` is the trigger interval, such as ``"1 minute"``. If it is unset, the job
    processes the available data and stops, which suits scheduled runs. ``state_partitions`` is
    fixed on the first run and defaults to the session's number of shuffle partitions.
    """

    path: str
    every: str | None = None
    state_partitions: int | None = None

    def start_appending(self, df: DataFrame) -> StreamingQuery:
        """Append a stream to the Parquet table ``<path>/rows``."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/rows")
        return self._start(df.sparkSession, writer)

    def start_batches(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        reads_all: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch of new or updated rows and its batch name.

        The name is stable across retries. The batch is cached, so it is computed once however often
        ``handler`` reads it. It is materialized even if ``handler`` skips a replayed batch, because
        the streaming state must still advance. This costs an extra pass, unless ``handler`` is
        known to read all rows of every batch (``reads_all``).
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                if not reads_all:
                    write_noop(batch_df)
                handler(batch_df, f"batch-{batch_id}")
            finally:
                batch_df.unpersist()

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint").trigger(
            **trigger
        )
        defaults = _STATE_DEFAULTS | (
            _LONG_RUNNING_DEFAULTS if self.every else _SCHEDULED_DEFAULTS
        )
        settings = {
            key: value for key, value in defaults.items() if not is_conf_set(spark, key)
        }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        # A streaming query copies the session config when it starts.
        with session_settings(spark, settings):
            return writer.start()


def write_noop(batch_df: DataFrame) -> None:
    """Force evaluation of every row in a batch by writing it to the no-op sink."""
    batch_df.write.format("noop").mode("append").save()
