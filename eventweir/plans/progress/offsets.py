"""Consumer offset jobs: resuming from commits, consumer lag, rewinds and offset gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from eventweir.operators.joins import lookup_join
from eventweir.operators.offsets import IS_PENDING, committed_offsets, resume
from eventweir.operators.ordered import before, with_running_aggregates
from eventweir.operators.records import (
    PARTITION,
    POSITION_KEY,
    deduplicate_records,
    with_fingerprint,
    filter_topics,
)
from eventweir.plans.defaults import CUTOVER
from eventweir.settings import DEFAULT_GROUP
from eventweir.sources.tables import InputTables
from eventweir.workspace import materialize

_CONSUMER_KEY = ("consumer_group", *PARTITION)


def resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Read the subscribed topics from the group's committed offsets, or from the earliest where it has none."""
    inputs = InputTables(spark, data_dir)
    pending = resume(filter_topics(inputs.log()), inputs.commits(), group)
    return pending.selectExpr(
        *POSITION_KEY, "broker_ts", "payload", "committed_offset AS resumed_from"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending record count and oldest pending timestamp per consumer group and partition.

    A group is considered subscribed to every topic in which it has committed. Lag is a record count rather
    than an offset difference, because offsets have gaps and are reused. Records are pre-aggregated into
    ranges between a partition's committed offsets, so only those aggregates are replicated per group.
    """
    inputs = InputTables(spark, data_dir)
    committed = committed_offsets(inputs.commits())
    boundaries = committed.groupBy(*PARTITION).agg(
        collect_set("committed_offset").alias("stops")
    )
    offset_ranges = (
        lookup_join(
            deduplicate_records(with_fingerprint(inputs.log())),
            boundaries,
            PARTITION,
            "left",
        )
        .groupBy(
            *PARTITION, expr("array_max(filter(stops, stop -> stop <= log_offset))")
        )
        .agg(
            expr("min(log_offset) AS log_offset"),
            expr("max(log_offset) AS last"),
            expr("min(broker_ts) AS since"),
            expr("count(*) AS records"),
        )
    )
    return (
        offset_ranges.join(
            committed.select("consumer_group", "topic").distinct(), "topic"
        )
        .join(committed, list(_CONSUMER_KEY), "left")
        .groupBy(*_CONSUMER_KEY, "committed_offset")
        .agg(
            expr("max(last) + 1 AS end_offset"),
            expr(f"sum(if({IS_PENDING}, records, 0)) AS pending"),
            expr(f"min(since) FILTER (WHERE {IS_PENDING}) AS oldest_pending_ts"),
        )
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the commits that rewound a consumer's offset, and count the records that each one replays.

    Both endpoints of every rewind are sorted together with the partition's offsets. The count is the difference
    between the running totals at those endpoints, so overlapping rewinds cause no row fan-out.
    """
    inputs = InputTables(spark, data_dir)
    commits = with_running_aggregates(
        materialize(inputs.commits().distinct()),
        _CONSUMER_KEY,
        ["commit_ts", "next_offset"],
        previous=before("max", "struct(commit_ts, next_offset)"),
    )
    endpoints = commits.where("next_offset < previous.next_offset").selectExpr(
        *PARTITION,
        "struct(consumer_group, commit_ts, previous.next_offset AS from_offset, next_offset AS to_offset) AS rewind",
        "stack(2, previous.next_offset, 1, next_offset, -1) AS (log_offset, sign)",
        "0L AS records",
        "xxhash64(consumer_group, commit_ts) AS tie",
    )
    offset_counts = (
        with_fingerprint(inputs.log())
        .groupBy(*POSITION_KEY)
        .agg(expr("count(DISTINCT payload_sha1) AS records"), expr("0L AS tie"))
    )
    combined = materialize(
        endpoints.unionByName(offset_counts, allowMissingColumns=True)
    )
    return (
        with_running_aggregates(
            combined,
            PARTITION,
            ["log_offset", "records", "tie"],
            below=before("sum", "records"),
        )
        .where("rewind IS NOT NULL")
        .select(*PARTITION, "rewind.*", "sign", "below")
        .groupBy(*_CONSUMER_KEY, "commit_ts", "from_offset", "to_offset")
        .agg(expr("sum(sign * below) AS replayed"))
    )


def rewind_to_time(
    spark: SparkSession, data_dir: str, since: datetime = CUTOVER
) -> DataFrame:
    """Find the offsets to commit in order to replay every row that arrived at or after `since`.

    Use this to reprocess data after a faulty release. Offsets are not monotonic in time, so `next_offset` is
    the minimum offset of those rows, or the partition's end offset if there are none. `rows_to_read` counts
    all replayed rows, and `earlier_rows` counts those among them that arrived before `since`.
    """
    log = filter_topics(InputTables(spark, data_dir).log()).withColumn(
        "wanted", col("broker_ts") >= since
    )
    next_offset = expr(
        "coalesce(min(log_offset) FILTER (WHERE wanted), max(log_offset) + 1) AS next_offset"
    )
    return (
        lookup_join(
            log, materialize(log.groupBy(*PARTITION).agg(next_offset)), PARTITION
        )
        .groupBy(*PARTITION, "next_offset")
        .agg(
            expr("count_if(log_offset >= next_offset) AS rows_to_read"),
            expr("count_if(log_offset >= next_offset AND NOT wanted) AS earlier_rows"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition, with the broker timestamps before and after each gap."""
    offsets = (
        InputTables(spark, data_dir)
        .log()
        .groupBy(*POSITION_KEY)
        .agg(expr("min(broker_ts) AS first_ts"), expr("max(broker_ts) AS last_ts"))
    )
    return (
        with_running_aggregates(
            materialize(offsets),
            PARTITION,
            ["log_offset"],
            below=before("max", "struct(log_offset, last_ts)"),
        )
        .where("log_offset > below.log_offset + 1")
        .selectExpr(
            *PARTITION,
            "below.log_offset + 1 AS gap_start",
            "log_offset - 1 AS gap_end",
            "log_offset - below.log_offset - 1 AS missing",
            "below.last_ts AS before_ts",
            "first_ts AS after_ts",
        )
    )
