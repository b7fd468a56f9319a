"""The producer: encode typed outbox events as messages and publish them to their topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventweir.operators.encode import encode
from eventweir.operators.records import union_all
from eventweir.sources.brokers import Broker
from eventweir.topics import Topic


def publish(outboxes: Mapping[Topic, DataFrame], broker: Broker) -> None:
    """Publish every row of each topic's outbox. No shuffle is required."""
    broker.publish(_encode_outboxes(outboxes))


def start_producer(
    outboxes: Mapping[Topic, DataFrame], broker: Broker, checkpoint: str
) -> StreamingQuery:
    """Start publishing streaming outboxes, resuming from the checkpoint if there is one."""
    return broker.start_publishing(_encode_outboxes(outboxes), checkpoint)


def _encode_outboxes(outboxes: Mapping[Topic, DataFrame]) -> DataFrame:
    return union_all(
        encode(events_df, topic, "message_no") for topic, events_df in outboxes.items()
    )
