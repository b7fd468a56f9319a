"""Approximate distinct counts, quantiles, heavy hitters and set membership using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from eventweir.functions.clock import micros_between, week_start, utc_day
from eventweir.operators.bloom import build_filter, probe_filter
from eventweir.operators.records import (
    RECORD_KEY,
    with_fingerprint,
    filter_topics,
    valid_rows,
    with_hex_hash,
)
from eventweir.sources.tables import InputTables
from eventweir.workspace import resolve_output_folder, write_table

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size retains about 100,000 values and has a rank error of about 0.01%.
KLL_SIZE = 32_768
QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)

# With this many counters, the count error is at most 0.022% of all rows. A 0.15% threshold therefore
# reports every session with at least 0.2% of the rows and none with less than 0.1%.
HOT_SESSION_COUNTERS = 10_000
HOT_SESSION_MIN_SHARE = 0.0015

# Partial sketches are first merged within this many shards, so no single task has to merge them all.
MERGE_SHARDS = 512


def approx_distinct_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per topic and day, and estimate daily and weekly distinct sessions from them."""
    events = valid_rows(InputTables(spark, data_dir).log()).withColumn(
        "log_day", utc_day("broker_ts")
    )
    # The sketch ignores empty strings, and an empty session id is valid, so ids are hashed first.
    build = f"hll_sketch_agg(xxhash64(session_id), {HLL_PRECISION})"
    daily_sketches = _build_sketches(
        events, ["topic", "log_day"], build, merge="hll_union_agg(sketch)"
    )
    return (
        write_table(
            daily_sketches, f"{resolve_output_folder(spark, output)}/session_sketches"
        )
        .withColumn("log_week", week_start("log_day"))
        .selectExpr(
            "*", "stack(2, 'day', log_day, 'week', log_week) AS (grain, period_start)"
        )
        .groupBy("topic", "grain", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS sessions"),
        )
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of event delay per topic, to help choose the allowed lateness.

    Uses an integer sketch because delays of centuries do occur, and a double cannot represent them exactly.
    """
    events = valid_rows(InputTables(spark, data_dir).log())
    delays = events.withColumn("delay", micros_between("event_time", "broker_ts"))
    build = f"kll_sketch_agg_bigint(delay, {KLL_SIZE})"
    merge = f"kll_merge_agg_bigint(sketch, {KLL_SIZE})"
    quantiles = ", ".join(
        f"{p}, kll_sketch_get_quantile_bigint(sketch, {p / 1000}D)"
        for p in QUANTILES_PER_MILLE
    )
    return (
        _build_sketches(delays, ["topic"], build, merge)
        .selectExpr(
            "topic",
            "row_count",
            f"stack({len(QUANTILES_PER_MILLE)}, {quantiles}) AS (per_mille, delay_us)",
        )
        .select("topic", "per_mille", "row_count", "delay_us")
    )


def approx_hot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter session ids in a single pass, using a fixed number of counters per task."""
    build = f"approx_top_k_accumulate(session_id, {HOT_SESSION_COUNTERS})"
    merge = f"approx_top_k_combine(sketch, {HOT_SESSION_COUNTERS})"
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / HOT_SESSION_MIN_SHARE)})"
    return (
        _build_sketches(
            valid_rows(InputTables(spark, data_dir).log()), [], build, merge
        )
        .selectExpr(
            f"inline_outer({top_k_expr}) AS (session_id, estimated_rows)",
            "row_count AS total_rows",
        )
        .where(f"estimated_rows >= {HOT_SESSION_MIN_SHARE} * total_rows")
    )


def _build_sketches(
    df: DataFrame, group_keys: list[str], build: str, merge: str
) -> DataFrame:
    """Return `row_count` and `sketch` for each non-empty group, using the `build` and `merge` SQL aggregates."""
    partial_sketches = (
        df.withColumn("shard", spark_partition_id() % MERGE_SHARDS)
        .groupBy(*group_keys, "shard")
        .agg(expr("count(*) AS row_count"), expr(f"{build} AS sketch"))
    )
    grouped = partial_sketches.groupBy(*group_keys or [lit("all")])
    return grouped.agg(expr("sum(row_count) AS row_count"), expr(f"{merge} AS sketch"))


def approx_archive_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the archives and probe it with each record, so only likely replays need a lookup."""
    inputs = InputTables(spark, data_dir)
    bloom_filter = write_table(
        build_filter(inputs.archives(), RECORD_KEY),
        f"{resolve_output_folder(spark, output)}/archive_filter",
    )
    record_keys = (
        with_fingerprint(filter_topics(inputs.log())).select(*RECORD_KEY).distinct()
    )
    return with_hex_hash(
        probe_filter(record_keys, RECORD_KEY, bloom_filter, "maybe_archived")
    )
