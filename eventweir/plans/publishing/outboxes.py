"""Validate, publish and round-trip typed outbox events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from eventweir.operators.decode import rejected, valid
from eventweir.operators.encode import check_limits
from eventweir.operators.records import union_by_topic, union_all
from eventweir.plans.summaries import current_rows_with_archived
from eventweir.sources.brokers import FolderBroker
from eventweir.sources.replay import Replay, run_replays
from eventweir.sources.store import TableStore
from eventweir.sources.tables import InputTables
from eventweir.streaming.producer import publish, start_producer
from eventweir.streaming.store_sink import StoreSink
from eventweir.threads import run_concurrently
from eventweir.topics import LOGIN, LOGOUT, SESSION_TOPICS, Topic
from eventweir.workspace import resolve_output_folder, write_tables


def publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both outboxes as JSON messages to topic folders, and return the topics' contents."""
    broker = _publish_outboxes(
        InputTables(spark, data_dir), resolve_output_folder(spark, output)
    )
    return broker.read(spark).select("topic", "message_key", "payload")


def publish_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both outboxes to their topics with a mid-stream restart, and return each message's size and hash."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    broker = FolderBroker(f"{folder}/topics")

    def build_replay(topic: Topic) -> Replay:
        outbox = inputs.outbox(topic)
        bounds = (
            outbox.agg(
                percentile_approx("message_no", [1 / 3, 2 / 3], accuracy=100)
            ).first()[0]
            or []
        )
        return Replay(
            outbox,
            sum(((col("message_no") >= bound).cast("int") for bound in bounds), lit(0)),
        )

    def start_query(*outboxes: DataFrame) -> StreamingQuery:
        return start_producer(
            dict(zip(SESSION_TOPICS, outboxes)), broker, f"{folder}/checkpoint"
        )

    with build_replay(LOGIN) as logins, build_replay(LOGOUT) as logouts:
        run_replays([logins, logouts], start_query, batches=1)
        run_replays([logins, logouts], start_query)
    return broker.read(spark).selectExpr(
        "topic",
        "message_no",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS sha1",
    )


def publish_then_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the outboxes, consume the written topics, and return the resulting logins and logouts."""
    folder = resolve_output_folder(spark, output)
    broker = _publish_outboxes(InputTables(spark, data_dir), folder)
    store = TableStore(spark, f"{folder}/store")
    StoreSink(store).flush(broker.read(spark))
    return union_by_topic(
        {topic: current_rows_with_archived(store, topic) for topic in SESSION_TOPICS}
    )


def validate_typed_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write events that meet the state tables' constraints, quarantine the rest, and return each event's result."""
    inputs = InputTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)

    def validate_outbox(topic: Topic) -> DataFrame:
        events = check_limits(inputs.outbox(topic), topic)
        tables = {
            "accepted": valid(events).drop("reason", "bad_column"),
            "quarantined": rejected(events),
        }
        return union_by_topic(
            {topic: union_all(write_tables(tables, f"{folder}/{topic.table}").values())}
        )

    results = union_all(run_concurrently(spark, validate_outbox, SESSION_TOPICS))
    return results.select("topic", "message_no", "reason", "bad_column")


def _publish_outboxes(inputs: InputTables, folder: str) -> FolderBroker:
    broker = FolderBroker(f"{folder}/topics")
    publish({topic: inputs.outbox(topic) for topic in SESSION_TOPICS}, broker)
    return broker
