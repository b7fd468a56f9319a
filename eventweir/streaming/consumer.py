"""The consumer: decode each batch, apply it to a sink atomically, and only then commit its offsets."""

from __future__ import annotations

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from eventweir.operators.decode import decode
from eventweir.operators.offsets import Offsets
from eventweir.operators.records import POSITION_KEY, union_by_topic
from eventweir.settings import FlushPolicy, Subscription
from eventweir.sources.brokers import Broker
from eventweir.sources.files import FileSystem
from eventweir.sources.store import BatchId
from eventweir.sources.tables import ERRORS, Table, archive_table
from eventweir.streaming.batch import Batch, cached_batch
from eventweir.streaming.queries import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)
from eventweir.topics import Topic

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]
# Callback that receives one topic's part of a flushed batch, and the exception if the flush failed.
FlushListener = Callable[[Topic, Batch, Exception | None], None]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class Sink(ABC):
    """Base class for sinks. `apply` and `store_progress` must be idempotent, since a job can stop between them.

    Args:
        subscription: The topics to decode. Messages from any other topic are rejected.
        clock: Returns the processing timestamp shared by all rows of a batch.
    """

    def __init__(
        self, subscription: Subscription | None = None, clock: Clock = utc_now
    ) -> None:
        self.subscription = subscription or Subscription()
        self._clock = clock
        self._listeners: list[FlushListener] = [_log_flush]
        self._reached: dict[str, dict[tuple[str, int], int]] = {}

    def watch(self, listener: FlushListener) -> None:
        """Register a listener to be called after every flush, before any exception is re-raised."""
        self._listeners.append(listener)

    def flush(self, messages_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Decode and write one batch of log rows from a streaming or static source. Empty batches are skipped."""
        with self.prepare(messages_df) as batch:
            if batch.count("received"):
                self.write(batch, batch_id)

    def prepare(self, messages_df: DataFrame) -> AbstractContextManager[Batch]:
        """Decode and cache log rows so that `write` can be retried without decoding them again."""
        return cached_batch(decode(messages_df, self.subscription.topics))

    def write(self, batch: Batch, batch_id: BatchId | None = None) -> None:
        """Apply a batch and then store its progress."""
        start_time = time.monotonic()
        try:
            self.apply(batch, lit(self._clock()), batch_id)
            self.store_progress(
                self._progress(batch, batch_id),
                int((time.monotonic() - start_time) * 1000),
                batch_id,
            )
        except Exception as failure:
            self._tell_listeners(batch, failure)
            raise
        self._tell_listeners(batch, None)

    def stored_positions(self) -> DataFrame:
        """Return the topic, partition and offset of every archived and dead-letter record."""
        archives_df = union_by_topic(
            {
                topic: self.read(archive_table(topic))
                for topic in self.subscription.topics
            }
        )
        return archives_df.select(*POSITION_KEY).union(
            self.read(ERRORS).select(*POSITION_KEY)
        )

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the current contents of one of the sink's tables."""

    @abstractmethod
    def committed_offsets(self) -> Offsets:
        """Return the consumer group's most recently committed offsets, even if earlier ones were higher."""

    @abstractmethod
    def apply(self, batch: Batch, batch_ts: Column, batch_id: BatchId | None) -> None:
        """Apply the batch to the sink's tables, atomically per topic."""

    @abstractmethod
    def store_progress(
        self, progress: pa.Table, elapsed_ms: int, batch_id: BatchId | None
    ) -> None:
        """Record the summary of an applied batch, including each partition's `next_offset`."""

    def _progress(self, batch: Batch, batch_id: BatchId | None) -> pa.Table:
        """Return the batch summary with a `next_offset` column.

        Offsets may arrive out of order, so each stream tracks a high-water mark. Only a restart can rewind it.
        """
        max_offsets = self._reached.setdefault(batch_id.writer, {}) if batch_id else {}
        partitions = list(
            zip(
                batch.summary["topic"].to_pylist(),
                batch.summary["partition_no"].to_pylist(),
            )
        )
        for partition, last_offset in zip(
            partitions, batch.summary["last_offset"].to_pylist()
        ):
            max_offsets[partition] = max(
                last_offset, max_offsets.get(partition, last_offset)
            )
        return batch.summary.append_column(
            "next_offset",
            pa.array([max_offsets[p] + 1 for p in partitions], pa.int64()),
        )

    def _tell_listeners(self, batch: Batch, failure: Exception | None) -> None:
        for listener in self._listeners:
            for topic in self.subscription.topics:
                if (topic_batch := batch.of(topic)).count("received"):
                    listener(topic, topic_batch, failure)


def _log_flush(topic: Topic, batch: Batch, failure: Exception | None) -> None:
    if failure:
        logger.error(
            "%s: the flush of %d messages failed: %s",
            topic.name,
            batch.count("received"),
            failure,
        )
    else:
        counts = batch.count("valid"), batch.count("rejected")
        logger.info(
            "%s: flushed %d valid and %d rejected messages", topic.name, *counts
        )


def start_consumer(
    messages_df: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Flush a stream of log rows to the sink, resuming from the checkpoint if there is one.

    No watermark is used: state is kept in the sink's tables, so late events are never dropped.
    """
    return start_foreach_batch(messages_df, sink.flush, checkpoint, trigger)


def consume(
    spark: SparkSession,
    broker: Broker,
    sink: Sink,
    checkpoint: str,
    policy: FlushPolicy,
    available_now: bool = False,
) -> StreamingQuery:
    """Subscribe to the sink's topics on a broker, and flush on the policy's batch size or timeout.

    A new checkpoint starts from the group's committed offsets in the sink, or from the earliest offset for
    partitions without one. To let topics fail and progress independently, call this once per topic, each with
    its own checkpoint.
    """
    offsets = _resolve_starting_offsets(spark, broker, sink, checkpoint)
    messages_df = broker.stream(spark, sink.subscription.topics, policy, offsets)
    polling_trigger = {"processingTime": f"{broker.poll_millis(policy)} milliseconds"}
    return start_consumer(
        messages_df,
        sink,
        checkpoint,
        AVAILABLE_NOW_TRIGGER if available_now else polling_trigger,
    )


def _resolve_starting_offsets(
    spark: SparkSession, broker: Broker, sink: Sink, checkpoint: str
) -> Offsets:
    """Return the checkpoint's starting offsets, persisting them on first use.

    Recomputing them on restart could skip unprocessed records.
    """
    fs = FileSystem(spark, checkpoint)
    path = f"{checkpoint}/starting_offsets.json"
    if not fs.exists(path):
        is_new_checkpoint = not fs.names(f"{checkpoint}/offsets")
        offsets = (
            broker.safe_start(sink.committed_offsets(), sink.stored_positions())
            if is_new_checkpoint
            else {}
        )
        fs.publish_text(path, json.dumps(list(offsets.items())))
    return {
        tuple(partition): offset for partition, offset in json.loads(fs.read_text(path))
    }
