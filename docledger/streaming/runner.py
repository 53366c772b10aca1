"""Helpers to start streaming queries and commit each micro-batch to a store exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docledger.schemas import Table
from docledger.session import default_settings, scratch_scope
from docledger.sources.store import Store

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


def start_batch_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and a batch name that is stable across replays.

    `every` is the trigger interval, e.g. "1 minute". Without it, the query stops once caught up.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch names never collide across checkpoints.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.refresh()
        with scratch_scope(store.spark):
            process_batch(batch_df, f"stream {query_id} batch {batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(stream_df.sparkSession, _STATE_DEFAULTS):
        return writer.option("checkpointLocation", checkpoint).start()


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` in one transaction per micro-batch, skipping already committed batches."""

    def commit_once(batch_df: DataFrame, batch_name: str) -> None:
        if store.has_committed(batch_name):
            # Spark only updates its state store if the batch is consumed, so write to a no-op sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_name):
            process_batch(batch_df)

    return start_batch_stream(
        stream_df, store, commit_once, checkpoint, every, output_mode
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    store: Store,
    table: Table,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the changed rows."""
    upsert = partial(store.upsert, table)
    return start_transactional_stream(
        aggregated_df, store, upsert, checkpoint, every, output_mode="update"
    )
