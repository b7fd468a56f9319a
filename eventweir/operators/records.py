"""Deduplicate delivered rows into records.

A broker delivers at least once and may reuse an offset after truncation, so neither a row nor a position
uniquely identifies a message. Rows with the same topic, partition, offset and payload fingerprint form one
*record*, whose arrival time is that of its earliest delivery.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventweir.functions.fingerprint import as_hex, fingerprint
from eventweir.operators.decode import decode, valid
from eventweir.topics import SESSION_TOPICS, Topic

PARTITION = ("topic", "partition_no")
POSITION_KEY = (*PARTITION, "log_offset")
RECORD_KEY = (*POSITION_KEY, "payload_sha1")

# The order in which a topic's records reached the broker.
ARRIVAL_ORDER = ("broker_ts", "partition_no", "log_offset")


def filter_topics(
    messages: DataFrame, topics: Sequence[Topic] = SESSION_TOPICS
) -> DataFrame:
    """Filter messages to the given topics."""
    return messages.where(col("topic").isin([topic.name for topic in topics]))


def with_fingerprint(log: DataFrame) -> DataFrame:
    return log.withColumn("payload_sha1", fingerprint("payload"))


def deduplicate_records(df: DataFrame, *payload_columns: str) -> DataFrame:
    """Return one row per record, with its earliest `broker_ts` and the `payload_columns`.

    These columns must be determined by the payload. They are added to the grouping key to keep this a hash aggregation.
    """
    return df.groupBy(*RECORD_KEY, *payload_columns).agg(
        F.min("broker_ts").alias("broker_ts")
    )


def valid_rows(log: DataFrame, topics: Sequence[Topic] = SESSION_TOPICS) -> DataFrame:
    """Decode the given topics and return the valid rows, including redeliveries."""
    return valid(decode(filter_topics(log, topics), topics))


def valid_records(
    log: DataFrame, *columns: str, topics: Sequence[Topic] = SESSION_TOPICS
) -> DataFrame:
    """Return the topics' valid, deduplicated records with the decoded `columns`. Payloads are not shuffled."""
    return deduplicate_records(valid_rows(log, topics), *columns)


def with_hex_hash(df: DataFrame) -> DataFrame:
    """Replace `payload_sha1` with the hex string `sha1`, preserving column order."""
    return df.withColumn("payload_sha1", as_hex("payload_sha1")).withColumnRenamed(
        "payload_sha1", "sha1"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_topic(dfs_by_topic: dict[Topic, DataFrame]) -> DataFrame:
    """Union per-topic DataFrames, adding a leading `topic` column."""
    return union_all(
        df.select(lit(topic.name).alias("topic"), "*")
        for topic, df in dfs_by_topic.items()
    )
