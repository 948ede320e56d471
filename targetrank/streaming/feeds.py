"""Read incoming files as a stream and apply each micro-batch to the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from targetrank.runtime import create_isolated_session, scratch_scope
from targetrank.schemas import INPUT_SCHEMAS
from targetrank.store import Store

# RocksDB keeps state on executor disks, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    table: str,
    path: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``.

    The stream runs in an isolated session, with ``STATE_SETTINGS`` unless ``spark`` overrides them.
    ``state_partitions`` defaults to the number of shuffle partitions and is fixed for the stream's lifetime.
    """
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    reader = create_isolated_session(
        spark, STATE_SETTINGS, partition_settings
    ).readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, at ``trigger_interval`` or until all available data is processed.

    Checkpoints are stored under ``streams/<name>`` in the store's output. After a restart, Spark
    replays the unfinished batch, so the handler must be idempotent. Scratch data is cleaned up
    after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            batch_handler(batch, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.output}/streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
