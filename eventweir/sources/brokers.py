"""Broker backends: a Kafka cluster, or a folder with one subfolder per topic.

Both deliver rows of `(topic, partition_no, log_offset, broker_ts, payload)` and accept the messages produced
by `operators.encode`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from eventweir.operators.offsets import Offsets, offsets_table, filter_from_offsets
from eventweir.operators.records import PARTITION, POSITION_KEY, filter_topics
from eventweir.settings import FlushPolicy
from eventweir.sources.files import FileSystem
from eventweir.topics import Topic

# The Kafka connector's sentinel value for a partition's earliest available offset.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires the `spark-sql-kafka` package."""

    servers: str

    def __post_init__(self) -> None:
        if not self.servers.strip():
            raise ValueError("the list of Kafka servers is required")

    def source_options(
        self, topics: Sequence[Topic], policy: FlushPolicy, start: str = "earliest"
    ) -> dict[str, str]:
        """Return source options that trigger a micro-batch once it is full or the timeout expires."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topic.name for topic in topics),
            "startingOffsets": start,
            "minOffsetsPerTrigger": str(policy.batch_size),
            "maxOffsetsPerTrigger": str(policy.batch_size),
            "maxTriggerDelay": f"{policy.timeout_millis}ms",
        }

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[Topic],
        policy: FlushPolicy,
        offsets: Offsets,
    ) -> DataFrame:
        """Read the topics as one stream starting from `offsets`. An existing checkpoint takes precedence."""
        start = (
            starting_offsets(offsets, self.partition_counts(spark, topics))
            if offsets
            else "earliest"
        )
        # Without minPartitions, a skewed partition that holds most of a batch is decoded by a single task.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_rows(
            reader.options(**self.source_options(topics, policy, start)).load()
        )

    def safe_start(self, committed: Offsets, stored: DataFrame) -> Offsets:
        """Return `committed` unchanged: partitions are delivered in order, so all lower offsets have been read."""
        return committed

    def partition_counts(
        self, spark: SparkSession, topics: Sequence[Topic]
    ) -> dict[str, int]:
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            {"bootstrap.servers": self.servers}
        )
        try:
            descriptions = (
                admin.describeTopics([topic.name for topic in topics])
                .allTopicNames()
                .get()
            )
            return {
                topic.name: descriptions[topic.name].partitions().size()
                for topic in topics
            }
        finally:
            admin.close()

    def poll_millis(self, policy: FlushPolicy) -> int:
        """Return a poll interval of zero, since the source itself waits for a full batch."""
        return 0

    def publish(self, messages: DataFrame) -> None:
        to_kafka_rows(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def start_publishing(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Publish a stream to Kafka with at-least-once delivery."""
        writer = to_kafka_rows(messages).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).start(
            checkpointLocation=checkpoint
        )


def starting_offsets(offsets: Offsets, partition_counts: Mapping[str, int]) -> str:
    """Build the `startingOffsets` JSON, which must list every partition, including those without an offset."""
    offsets_by_topic = {
        topic: {
            partition: offsets.get((topic, partition), _EARLIEST_OFFSET)
            for partition in range(count)
        }
        for topic, count in partition_counts.items()
    }
    return json.dumps(offsets_by_topic)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the log schema, dropping message keys."""
    return df.selectExpr(
        "topic",
        "CAST(`partition` AS bigint) AS partition_no",
        "`offset` AS log_offset",
        "`timestamp` AS broker_ts",
        "CAST(value AS string) AS payload",
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("topic", "message_key AS key", "payload AS value")


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores each topic as Parquet files under `<root>/topic=<name>`.

    `message_no` is used as the offset, so tasks need no coordination to assign offsets, but it must increase
    from one published batch to the next. The partition number is always 0; a topic's files are still written
    and read in parallel.
    """

    root: str

    SCHEMA = (
        "partition_no bigint, log_offset bigint, broker_ts timestamp,"
        " message_no bigint, message_key string, payload string, topic string"
    )
    # Estimated compressed size of a message. Batches consist of whole files, so batch sizes are approximate.
    MESSAGE_BYTES = 40

    def __post_init__(self) -> None:
        if not self.root.strip():
            raise ValueError("the folder of the topics is required")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topics."""
        return spark.read.schema(self.SCHEMA).parquet(self.root)

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[Topic],
        policy: FlushPolicy,
        offsets: Offsets,
    ) -> DataFrame:
        """Read the topics as one stream, oldest files first. The stream may start before anything is published."""
        FileSystem(spark, self.root).make_folder(self.root)
        reader = spark.readStream.option(
            "maxBytesPerTrigger", policy.batch_size * self.MESSAGE_BYTES
        )
        df = filter_from_offsets(
            filter_topics(reader.schema(self.SCHEMA).parquet(self.root), topics),
            offsets,
        )
        return df.select("topic", "partition_no", "log_offset", "broker_ts", "payload")

    def safe_start(self, committed: Offsets, stored: DataFrame) -> Offsets:
        """Return the committed offsets, rewound to the first gap in any published batch only partially in `stored`.

        A published batch's files are read in arbitrary order, so a stream that stops partway can leave gaps.
        """
        spark = stored.sparkSession
        if not committed or not FileSystem(spark, self.root).exists(self.root):
            return committed
        log_with_commits = self.read(spark).join(
            offsets_table(spark, committed), list(PARTITION)
        )
        published_batches = (
            log_with_commits.where("log_offset < committed_offset")
            .join(stored.withColumn("is_stored", lit(True)), list(POSITION_KEY), "left")
            .groupBy(*PARTITION, "broker_ts")
            .agg(
                expr("any(is_stored) AS is_begun"),
                expr("min(if(is_stored, NULL, log_offset)) AS gap"),
            )
        )
        gaps = (
            published_batches.where("is_begun AND gap IS NOT NULL")
            .groupBy(*PARTITION)
            .min("gap")
        )
        return {
            **committed,
            **{(topic, partition): gap for topic, partition, gap in gaps.collect()},
        }

    def poll_millis(self, policy: FlushPolicy) -> int:
        """Return the flush timeout as the poll interval, since a file source cannot signal that a batch is full."""
        return policy.timeout_millis

    def publish(self, messages: DataFrame) -> None:
        self._positioned(messages).write.parquet(
            self.root, mode="append", partitionBy="topic"
        )

    def start_publishing(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Publish a stream with exactly-once delivery. The query must be the folder's only writer."""
        writer = (
            self._positioned(messages)
            .writeStream.format("parquet")
            .partitionBy("topic")
        )
        return writer.start(self.root, checkpointLocation=checkpoint)

    @staticmethod
    def _positioned(messages: DataFrame) -> DataFrame:
        return messages.selectExpr(
            "0L AS partition_no",
            "message_no AS log_offset",
            "current_timestamp() AS broker_ts",
            "*",
        )


Broker = KafkaBroker | FolderBroker
