"""The streaming job wrapper, which pairs a stream writer with a reader for its output table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Defaults for every stream, unless overridden in the session. State holds one entry per recent row and would outgrow
# the executor heap, so it is kept in RocksDB. Row count tracking is off because it costs a read for every write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the context retains the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamJob:
    """A stream that is ready to start. On restart, it resumes from its checkpoint in the output directory."""

    spark: SparkSession
    writer: DataStreamWriter
    # Reads the current contents of the output table.
    read: Callable[[], DataFrame]
    # Session settings that apply to this stream only.
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(self.writer.trigger(processingTime=trigger_interval))

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        defaults = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_CONF.items()
        }
        with session_settings(self.spark, {**defaults, **self.settings}):
            return writer.start()


def build_checkpointed_writer(
    df: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Build a stream writer that checkpoints its progress and state to `<output>/checkpoints/<name>`."""
    return df.writeStream.option("checkpointLocation", f"{output}/checkpoints/{name}")


def build_foreach_batch_writer(
    df: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that calls `process_batch` with each micro-batch and its ID.

    Spark disables adaptive query execution (AQE) for stateful streams. A micro-batch is a regular DataFrame, so
    AQE is re-enabled to handle skewed keys and avoid writing many small files.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    return build_checkpointed_writer(df, output, name).foreachBatch(process_with_aqe)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"
