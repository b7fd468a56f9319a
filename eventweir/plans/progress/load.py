"""Broker and store latency metrics, and partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from eventweir.functions.clock import HOUR, micros_between, interval_start, utc_day
from eventweir.functions.fingerprint import utf8_length
from eventweir.operators.decode import decode
from eventweir.operators.ordered import (
    before,
    percentile,
    with_ranks,
    with_running_aggregates,
)
from eventweir.operators.records import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    PARTITION,
    deduplicate_records,
    with_fingerprint,
    filter_topics,
    valid_records,
)
from eventweir.plans.defaults import LOW_LATENCY
from eventweir.settings import FlushPolicy
from eventweir.sources.tables import InputTables
from eventweir.workspace import materialize


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the event-to-broker delay of valid records, per topic and day.

    A record is out of order if its event time is earlier than that of the previous record in its partition.
    """
    records = materialize(
        valid_records(InputTables(spark, data_dir).log(), "event_time").select(
            "topic",
            *ARRIVAL_ORDER,
            "event_time",
            utc_day("broker_ts").alias("log_day"),
            micros_between("event_time", "broker_ts").alias("delay"),
        )
    )
    group_keys = ["topic", "log_day"]
    previous_record = before("max", "struct(broker_ts, log_offset, event_time)")
    with_previous = with_running_aggregates(
        records, PARTITION, ["broker_ts", "log_offset"], previous=previous_record
    )
    counts = with_previous.groupBy(group_keys).agg(
        expr("count(*) AS records"),
        expr("count_if(delay < 0) AS early"),
        expr("count_if(event_time < previous.event_time) AS out_of_order"),
    )
    ranked = with_ranks(records, group_keys, ["delay", "partition_no", "log_offset"])
    percentiles = ranked.groupBy(group_keys).agg(
        *[percentile("delay", p).alias(f"p{p}_us") for p in (50, 95, 99)]
    )
    return counts.join(percentiles, group_keys)


def store_latency(
    spark: SparkSession, data_dir: str, policy: FlushPolicy = LOW_LATENCY
) -> DataFrame:
    """Compute broker-to-archive latency per topic and hour, and count records that exceed the flush timeout."""
    inputs = InputTables(spark, data_dir)
    latencies = (
        deduplicate_records(with_fingerprint(filter_topics(inputs.log())))
        .join(inputs.archives().drop("payload"), list(RECORD_KEY))
        .select(
            *PARTITION,
            "log_offset",
            interval_start("broker_ts", HOUR).alias("hour_start"),
            micros_between("broker_ts", "insert_date").alias("wait"),
        )
    )
    group_keys = ["topic", "hour_start"]
    return (
        with_ranks(
            materialize(latencies), group_keys, ["wait", "partition_no", "log_offset"]
        )
        .groupBy(group_keys)
        .agg(
            expr("count(*) AS records"),
            expr(f"count_if(wait > {policy.timeout_micros}) AS overdue"),
            percentile("wait", 50).alias("p50_us"),
            expr("max(wait) AS max_us"),
        )
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partition's row count with its topic's mean, and report its session with the most valid rows."""
    # Rejected rows are grouped under a null session_id. They count toward the load but cannot be the top session.
    session_stats = (
        decode(InputTables(spark, data_dir).log())
        .groupBy(*PARTITION, "session_id")
        .agg(count("*").alias("messages"), F.sum(utf8_length("payload")).alias("bytes"))
    )
    partition_stats = session_stats.groupBy(*PARTITION).agg(
        expr("sum(messages) AS row_count"),
        expr("sum(bytes) AS payload_bytes"),
        expr(
            "min(struct(-messages, session_id, messages)) FILTER (WHERE session_id IS NOT NULL) AS top"
        ),
    )
    return partition_stats.selectExpr(
        *PARTITION,
        "row_count",
        "payload_bytes",
        "row_count / avg(row_count) OVER (PARTITION BY topic) AS load_ratio",
        "top.session_id AS top_session",
        "coalesce(top.messages, 0) AS top_session_rows",
    )
