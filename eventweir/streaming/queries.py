"""Start streaming queries with exactly-once batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventweir.sources.store import BatchId, TableStore, Transaction
from eventweir.sources.tables import Table
from eventweir.workspace import session_settings

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]
ZERO_INTERVAL_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_COMMON_QUERY_SETTINGS = {
    # In update mode, a no-data batch can only evict state, which the next batch does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Let AQE coalesce partitions; otherwise a small batch cached after a shuffle keeps every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Payloads and keys are high-cardinality, so the cache would build compression dictionaries only to discard them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# For state that does not grow with input volume. Use few partitions, since each batch commits a file for each.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

# Query settings are applied through the session config, which all threads share.
_START_LOCK = threading.Lock()


def build_large_state_settings(num_partitions: int | None = None) -> dict[str, str]:
    """Return settings for state that grows with the data: off-heap RocksDB with changelog checkpointing.

    `num_partitions` defaults to the session's shuffle partition count and is fixed once a checkpoint exists.
    """
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        **(
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        ),
    }


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    trigger: Trigger | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch's new rows or updated aggregates.

    The checkpoint advances only after `batch_handler` returns, so a failed batch is replayed on restart
    with the same rows and batch ID.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(
            batch_df,
            BatchId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ),
        )

    writer = stream_df.writeStream.outputMode("update").trigger(
        **(trigger or ZERO_INTERVAL_TRIGGER)
    )
    with _START_LOCK, session_settings(
        spark, {**_COMMON_QUERY_SETTINGS, **(settings or {})}
    ):
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=checkpoint_path
        )


def start_transactional_write(
    stream_df: DataFrame,
    store: TableStore,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, Transaction], None] | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Write a stream to `tables` idempotently, with one transaction per micro-batch.

    `write_batch` applies a batch's changes; by default the rows are written unchanged to the first table.
    The checkpoint is kept in the store and named after that table.
    """

    def commit_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if store.has_applied(batch_id):
            # Stateful operators must still process the rows of a replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_id) as transaction:
            if write_batch:
                write_batch(batch_df, transaction)
            else:
                transaction.write(tables[0], batch_df)
        for table in tables:
            store.compact(table)

    return start_foreach_batch(
        stream_df,
        commit_batch,
        get_checkpoint_path(store, tables[0].name),
        settings=settings,
    )


def get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return a checkpoint path under the store root, co-located with the tables whose progress it tracks."""
    return f"{store.root}/_checkpoints/{name}"
