"""Table definitions, and readers for a directory that stores each input table as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators.records import PARTITION, union_by_topic
from eventweir.topics import SESSION_TOPICS, Topic


@dataclass(frozen=True)
class Table:
    """A table's name, schema and keys.

    Attributes:
        name: The table name in a store or database.
        schema: The columns, as comma-separated `name type` pairs.
        key: The upsert key columns. If empty, the table is append-only.
        id_column: The surrogate id column, whose maximum value the store tracks.
        offsets_within: For a table queried by `log_offset`, the columns that identify a broker partition, with
            the partition number last. The store then clusters files by offset ranges of one or a few partitions.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    id_column: str | None = None
    offsets_within: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


LOG_SCHEMA = "topic string, partition_no bigint, log_offset bigint, broker_ts timestamp, payload string"
COMMITS_SCHEMA = "consumer_group string, topic string, partition_no bigint, next_offset bigint, commit_ts timestamp"

ERRORS = Table(
    "error",
    "error_id bigint, topic string, partition_no bigint, log_offset bigint,"
    " payload string, payload_sha1 binary, error_text string",
    id_column="error_id",
    offsets_within=PARTITION,
)


def state_table(topic: Topic) -> Table:
    """Define the topic's state table, which holds the current row for each key."""
    columns = [
        f"{topic.id_column} bigint",
        *[f"{column} string" for column in topic.attributes],
        f"{topic.time} timestamp, {topic.key} string, insert_date timestamp, update_date timestamp",
    ]
    return Table(
        topic.table,
        ", ".join(columns),
        key=(topic.key, topic.id_column),
        id_column=topic.id_column,
    )


def archive_table(topic: Topic) -> Table:
    """Define the topic's archive table, which holds every accepted raw record."""
    return Table(
        f"{topic.table}_archive",
        "partition_no bigint, log_offset bigint, payload string, payload_sha1 binary, insert_date timestamp",
        offsets_within=("partition_no",),
    )


def outbox_schema(topic: Topic) -> str:
    """Return the schema of the topic's outbox: typed events to be published in `message_no` order."""
    return ", ".join(
        [
            "message_no bigint",
            *[f"{field.column} {field.sql_type}" for field in topic.fields],
        ]
    )


class InputTables:
    """Reads the input tables from one directory using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def log(self) -> DataFrame:
        """Read all records delivered by the broker."""
        return self._read("topic_log", LOG_SCHEMA)

    def commits(self) -> DataFrame:
        """Read the offset commit history of all consumer groups."""
        return self._read("offset_commits", COMMITS_SCHEMA)

    def state(self, topic: Topic) -> DataFrame:
        return self._read(f"stored_{topic.table}s", state_table(topic).schema)

    def archive(self, topic: Topic) -> DataFrame:
        table = archive_table(topic)
        return self._read(table.name, table.schema)

    def errors(self) -> DataFrame:
        return self._read("stored_errors", ERRORS.schema)

    def outbox(self, topic: Topic) -> DataFrame:
        return self._read(f"{topic.table}_outbox", outbox_schema(topic))

    def states(self) -> DataFrame:
        """Union the login and logout state tables, adding a `topic` column."""
        return union_by_topic({topic: self.state(topic) for topic in SESSION_TOPICS})

    def archives(self) -> DataFrame:
        """Union the login and logout archives, adding a `topic` column."""
        return union_by_topic({topic: self.archive(topic) for topic in SESSION_TOPICS})

    def stored_paths(self, *topics: Topic) -> dict[Table, str]:
        """Return the paths of the dead-letter table and the given topics' state and archive tables."""
        paths = {ERRORS: self.path("stored_errors")}
        for topic in topics:
            paths[state_table(topic)] = self.path(f"stored_{topic.table}s")
            paths[archive_table(topic)] = self.path(archive_table(topic).name)
        return paths

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
