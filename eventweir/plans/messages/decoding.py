"""Decode and route every row in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventweir.functions.clock import utc_day
from eventweir.operators.decode import decode
from eventweir.operators.records import RECORD_KEY, with_hex_hash
from eventweir.operators.routing import add_route_columns
from eventweir.sources.tables import InputTables
from eventweir.topics import SESSION_TOPICS
from eventweir.workspace import resolve_output_folder, write_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log row, returning its fingerprint and either its typed values or its rejection reason."""
    decoded = decode(InputTables(spark, data_dir).log())
    return with_hex_hash(
        decoded.select(*RECORD_KEY, "reason", "email", "event_time", "session_id")
    )


def route_and_split_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the decoded rows partitioned by route and day, and return summary statistics for each partition."""
    decoded = decode(InputTables(spark, data_dir).log()).withColumn(
        "log_day", utc_day("broker_ts")
    )
    # Without this shuffle, every task would open a file for every route and day. Spark splits skewed partitions.
    routed = add_route_columns(decoded, SESSION_TOPICS, "log_day").hint(
        "rebalance", "route", "log_day"
    )
    written = write_table(
        routed, f"{resolve_output_folder(spark, output)}/routes", "route", "log_day"
    )
    return written.groupBy("route", "log_day").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT session_id) AS sessions"),
        expr("max(event_time) AS latest_time"),
    )
