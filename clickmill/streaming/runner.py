"""Helpers for starting checkpointed ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.session import session_settings

DEFAULT_TRIGGER = "15 seconds"
# Process all available data and then stop. Intended for scheduled runs.
AVAILABLE_NOW = "available-now"

# Use RocksDB because state keyed by user or event outgrows the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def time_keyed_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that grows with time, not traffic: few partitions, as each writes a file per batch."""
    return {
        "spark.sql.shuffle.partitions": str(
            max(spark.sparkContext.defaultParallelism // 32, 2)
        )
    }


def start_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    mode: str = "update",
    state: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. The last batch may be retried after a failure.

    ``state`` holds state store settings for this query only; the session's settings are preserved.
    """
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )
    with session_settings(df.sparkSession, state or {}):
        return writer.start()
